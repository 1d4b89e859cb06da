import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from freightlens.llm.passages import GRAM, PrefixHashes, drop_repeated, repeated_passages, repeated_spans, repeated_windows, sort_suffixes

from tests.llm.rows import frame, prose


def plain(texts, size=400):
    """Every window of every text."""
    places, marks = defaultdict(list), [bytearray(len(t)) for t in texts]
    for i, t in enumerate(texts):
        for at in range(len(t) - size + 1):
            places[hashlib.blake2b(t[at:at + size], digest_size=12).digest()].append((i, at))
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                marks[i][at:at + size] = b"\x01" * size
    kept = [bytes(b for b, m in zip(t, mark) if not m) for t, mark in zip(texts, marks)]
    spans = [sum(m and not (k and mark[k - 1]) for k, m in enumerate(mark)) for mark in marks]
    return [(k, len(t) - len(k), s) for t, k, s in zip(texts, kept, spans)]


def test_same_bytes_as_a_walk_over_all_windows(spark):
    rng = random.Random(6)
    base = [prose(rng, rng.randrange(1, 400)) for _ in range(60)]
    texts = list(base)
    for _ in range(120):  # passages around the least length, near copies, copies
        source = rng.choice(base)
        at, n = rng.randrange(len(source)), rng.choice([399, 400, 401, 450, 900])
        texts.append(prose(rng, rng.randrange(1, 90)) + source[at:at + n] + prose(rng, rng.randrange(1, 90)))
    for _ in range(40):
        near = list(base[3] + base[4])
        for _ in range(3):
            near[rng.randrange(len(near))] = "#"
        texts.append("".join(near))
    texts += [base[5]] * 3 + ["", None, "x" * 399, "y" * 400, "z" * 401, "ab" * 900, "é" * 300, "é" * 200 + "ñ" * 200, "é" * 200 + "ñ" * 210, "q" * 5000]
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in drop_repeated(frame(spark, texts)).collect()}
    want = plain([(t or "").encode() for t in texts])
    assert [i for i in range(len(texts)) if got[i] != want[i]] == []


class FewHashes(PrefixHashes):
    """Only four hashes for all stretches, so most that are equal belong to different bytes."""

    def plain(self, start, length):
        return super().plain(start, length) % np.uint64(4)


@pytest.mark.parametrize("kind", [PrefixHashes, FewHashes])
def test_suffixes_sort_by_their_bytes_also_with_colliding_hashes(kind):
    rng = random.Random(3)
    text = "".join(rng.choice("ab") for _ in range(700)).encode() + b"abab" * 90 + bytes([255, 0] * 20)
    data, starts = np.frombuffer(text, np.uint8), np.array(rng.sample(range(len(text)), 501))
    lengths = np.minimum(len(text) - starts, 60)
    groups = np.repeat([1, 2, 3], [100, 1, 400])
    order = sort_suffixes(data, starts, lengths, kind(data), groups)
    assert order.tolist() == sorted(range(501), key=lambda i: (groups[i], text[starts[i]:starts[i] + lengths[i]]))


@pytest.mark.parametrize("kind", [PrefixHashes, FewHashes])
def test_windows_around_one_gram_also_with_colliding_hashes(kind, monkeypatch):
    monkeypatch.setattr("freightlens.llm.passages.PrefixHashes", kind)
    rng = random.Random(4)
    passage = prose(rng, 60)[:420].encode()
    noise = lambda n: bytes(rng.randrange(97, 123) for _ in range(n))
    runs = []
    for _ in range(70):
        left, right = rng.randrange(160), rng.randrange(260, 421)
        runs.append(noise(rng.choice([0, left])) + passage[left:right] + noise(rng.choice([0, 420 - right])))
    runs += [passage, passage[10:], b"z" + passage]
    data, bounds = np.frombuffer(b"".join(runs), np.uint8), np.cumsum([0, *map(len, runs)])
    owner = kind(np.frombuffer(passage, np.uint8)).of(np.array([160]), GRAM)
    at = repeated_windows(data, bounds, np.repeat(owner, len(runs)), 300)
    places = defaultdict(list)
    for first, run in zip(bounds.tolist(), runs):
        for k in range(len(run) - 299):
            if passage[160:260] in run[k:k + 300]:
                places[run[k:k + 300]].append(first + k)
    want = {x for found in places.values() if len(found) > 1 for x in found}
    assert want and want <= set(at.tolist()) and all(len(places.get(bytes(data[k:k + 300]), [0, 0])) > 1 for k in at.tolist())


def test_a_text_of_several_megabytes(spark):
    rng = random.Random(12)
    long = "".join(f"{rng.getrandbits(64):x} " for _ in range(200_000))
    texts = [long, "own start " + long[1_500_000:1_500_700] + " own end", long[-5000:] + long[:399]]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in drop_repeated(frame(spark, texts)).collect()}
    assert len(long) > 3 << 20 and got == {0: (5700, 2), 1: (700, 1), 2: (5000, 1)}


def test_a_passage_with_many_surroundings_does_not_need_one_task(spark):
    rng = random.Random(9)
    passage = prose(rng, 120)
    texts = [prose(rng, 60) + passage + prose(rng, 60) for _ in range(60)] + ["q" * 3000, prose(rng, 200)]
    marks = [bytearray(len(t)) for t in texts]
    for span in repeated_spans(frame(spark, texts), task_bytes=2000).collect():
        marks[span.doc_id][span.start:span.stop] = b"\x01" * (span.stop - span.start)
    assert [sum(m) for m in marks] == [removed for _, removed, _ in plain([t.encode() for t in texts])]


def test_repeated_and_missing_ids_and_empty_table(spark):
    text = prose(random.Random(1), 90)
    docs = frame(spark, [text, text, "a" + text, "own"], [None, None, 3, 3]).selectExpr("*", "1 AS kept", "2 AS spans")
    rows = drop_repeated(docs)
    assert rows.columns == ["doc_id", "lang", "source", "n_chars", "spans", "kept", "n_removed", "n_spans"]
    assert sorted(bytes(r.kept) for r in rows.collect()) == [b"", b"", b"a", b"own"]
    assert drop_repeated(docs.limit(0)).count() == 0


def test_documents_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    want = {d.doc_id: (n, s, hashlib.sha256(k).hexdigest()) for d, (k, n, s) in zip(docs, plain([(d.text or "").encode() for d in docs]))}
    assert {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages(spark, f"{data_root}/sf0.001").collect()} == want
