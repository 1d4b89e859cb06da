import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from freightlens.llm.copies import BANDS, _open_pairs, components, copy_classes, drop_near_copies, long_signatures, near_copies, prob_minhash

from tests.llm.rows import frame, prose


def classes(texts):
    """Connected components over all pairs of texts."""
    sets = []
    for t in texts:
        w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    holders = defaultdict(set)
    for i, s in enumerate(sets):
        near = set().union(*(holders[g] for g in s)) if s else {j for j in range(i) if (texts[j] or "") == (texts[i] or "")}
        for j in near:
            if not s or len(s & sets[j]) >= 0.8 * len(s | sets[j]):
                root[find(i)] = find(j)
        for g in s:
            holders[g].add(i)
    return [find(i) for i in range(len(texts))]


def groups(labels):
    out = defaultdict(set)
    for i, label in labels:
        out[label].add(i)
    return {frozenset(g) for g in out.values()}


def edited(rng, text, share):
    return " ".join("new%d" % rng.randrange(10**6) if rng.random() < share else w for w in text.split())


def test_signatures_estimate_the_probability_jaccard_similarity():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 6, 60) * 1.0, rng.integers(0, 6, 60) * 1.0
    want = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in range(60) if a[i] and b[i])
    ids = rng.integers(0, 2**63, (200, 60), dtype=np.uint64)
    agree = []
    for row in ids:
        both = np.concatenate((row[a > 0], row[b > 0]))
        s = prob_minhash(both, np.concatenate((a[a > 0], b[b > 0])), np.array([0, (a > 0).sum(), len(both)]))
        agree.append((s[0] == s[1]).mean())
    assert abs(np.mean(agree) - want) < 0.01


def test_classes_match_all_pairs(spark):
    rng = random.Random(8)
    hub = prose(rng, 150)
    texts = [prose(rng, rng.randrange(5, 300)) for _ in range(150)]
    texts += [edited(rng, t, 0.02) for t in texts[:80]] + texts[:20] + [edited(rng, hub, 0.02) for _ in range(250)] + [hub]
    texts += ["", None, "", "...", "...", "!", "four words are here", "Four words, are HERE"]
    got = copy_classes(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    assert groups((r.doc_id, bytes(r.root)) for r in got) == groups(enumerate(classes(texts)))
    kept = drop_near_copies(frame(spark, texts).selectExpr("*", "1 AS node", "2 AS root"))
    assert kept.columns[-2:] == ["node", "root"]
    assert {r.doc_id for r in kept.collect()} == {min(g) for g in groups(enumerate(classes(texts)))}


def test_a_part_that_repeats_does_not_hide_a_near_copy():
    rng, agree = random.Random(5), []
    for _ in range(30):
        text = prose(rng, 100)
        part = " ".join(text.split()[-20:])
        one, two = (np.array(x, np.int64).view(np.uint64) for x in long_signatures(pa.array([text, " ".join([text] + [part] * 30)])).to_pylist())
        agree.append(np.mean([(one >> np.uint64(i) & np.uint64(3)) == (two >> np.uint64(i) & np.uint64(3)) for i in range(0, 64, 2)]))
    assert abs(np.mean(agree) - (0.96 + 0.04 / 4)) < 0.01  # four shingles of 100 are new, where the part meets itself


def test_texts_that_share_any_band_are_compared(spark):
    # The four texts are much alike; only their made-up bands decide who meets.
    texts = {name: prose(random.Random(4), 400) + " " + name for name in ("hub", "one", "far", "none")}
    node = {name: hashlib.md5(text.encode()).digest() for name, text in texts.items()}
    bands = {name: [(n * BANDS + i) << 32 for i in range(BANDS)] for n, name in enumerate(texts)}
    bands["one"][7] = bands["hub"][7]
    bands["far"][2], bands["far"][14] = bands["hub"][2], bands["hub"][14]
    nodes = spark.createDataFrame([(bytearray(node[name]), b) for name, b in bands.items()], "node binary, bands array<long>")
    shared = nodes.selectExpr("node", "posexplode(bands) AS (place, band)")
    roots = spark.createDataFrame([], "node binary, root binary")
    named = spark.createDataFrame([(bytearray(node[name]), text) for name, text in texts.items()], "node binary, text string")
    met = _open_pairs(named, nodes, shared, roots, 0.8).collect()
    assert {frozenset((bytes(r.a), bytes(r.b))) for r in met} == {frozenset((node["far"], node["hub"])), frozenset((node["hub"], node["one"]))}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    name = lambda i: b"%06d" % i
    links = [(name(i), name(i + 1)) for i in range(300) if i % 50] + [(name(1000), name(1001 + i)) for i in range(300)] + [(name(7), name(7))]
    rng.shuffle(links)
    got = groups((bytes(r.node), bytes(r.root)) for r in components(spark.createDataFrame(links, "a binary, b binary")).collect())
    assert sorted(map(len, got)) == [50] * 6 + [301]


def test_missing_and_repeated_ids_and_empty_table(spark):
    text = "one two three four five six"
    docs = frame(spark, [text, text, text, "other words", None], [4, 4, None, None, 4])
    assert sorted((str(r.doc_id), r.text or "") for r in drop_near_copies(docs).collect()) == [("4", ""), ("4", text), ("None", "other words")]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_over_the_documents_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").collect()
    want = groups((docs[i].doc_id, c) for i, c in enumerate(classes([d.text for d in docs])))
    assert groups((r.doc_id, r.class_id) for r in near_copies(spark, sf_dir).collect()) == want
