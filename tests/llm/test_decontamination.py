import random

import numpy as np
import pyarrow as pa
from freightlens.llm.decontamination import ItemIndex, benchmark_leaks, find_leaks, question_and_answer
from freightlens.llm.words import word_hashes

from tests.llm.rows import frame, prose


def test_wand_finds_what_a_full_scan_finds():
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randrange(5, 30)).replace("1", ""), "") for i in range(300)]
    indexes = [ItemIndex(items, threshold) for threshold in (0.2, 0.6)]
    index = indexes[0]
    for n in range(200):
        text = items[n][1] + " " + prose(rng, 20)
        words = np.unique(word_hashes(pa.array([text]))[0])
        terms = np.flatnonzero(np.isin(index.terms, words)).tolist()
        scores = np.zeros(len(items))
        for t in terms:
            for item, weight in zip(*index.postings[t][:2]):
                scores[item] += weight
        for each in indexes:
            got = dict(each.retrieve(terms))
            assert set(got) == set(np.flatnonzero(scores >= each.threshold)) and n in got
            assert all(abs(scores[i] - s) < 1e-9 for i, s in got.items())


def test_planted_items_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, n), prose(rng, 6)) for i, n in enumerate([5, 12, 25, 60, 300])]
    texts, want = [], set()
    for n in range(150):
        item = items[n % 5]
        edited = f"{item[1]} {item[2]}".upper().replace(" ", "  ").split("  ")
        if n % 3 == 0 and len(edited) > 20:
            edited[7] = "changed"
        texts.append(f"{prose(rng, rng.randrange(200))} {' '.join(edited)}, {prose(rng, rng.randrange(200))}")
        want.add((n, item[0]))
    texts += [prose(rng, 400), None, "", items[2][1]]  # the last has a question without its answer
    table = spark.createDataFrame([*items, (9, None, None), (10, "too short", "")], "item_id long, question string, answer string")
    for size in (1 << 20, 1000):  # one block, and several
        got = find_leaks(frame(spark, texts), table, index_bytes=size).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert find_leaks(frame(spark, texts), table.limit(0)).count() == 0
    assert find_leaks(frame(spark, texts).limit(0), table).count() == 0


def test_an_item_without_its_guessed_answer_is_found(spark, tmp_path):
    rng = random.Random(7)
    question = prose(rng, 40) + "."
    spark.createDataFrame([(1, f"{question} Pick one now.")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"{prose(rng, 50)} {question} {end} {prose(rng, 50)}" for end in ("", "Pick two now.", "Pick one now.")] + [prose(rng, 90)]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(spark, str(tmp_path)).collect()) == [(0, 1), (1, 1), (2, 1)]


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Name the quay?", "Ostrel"), (2, "Ostrel", None), (3, "?", "!"), (4, "the quay", "")],
                                  "item_id long, question string, answer string")
    texts = ["so name the quay: OSTREL, they said", "name the old quay Ostrel", "the quay", "quay", "", None, "Ostrels"]
    got = sorted((r.doc_id, r.item_id) for r in find_leaks(frame(spark, texts), items).collect())
    assert got == [(0, 1), (0, 2), (0, 4), (1, 2), (2, 4)]


def test_documents_with_a_whole_benchmark_text(spark, sf_dir):
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    want = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf_dir).collect()} == want
    assert question_and_answer("Who? Me.\n") == ("Who?", "Me.") and question_and_answer("one") == ("one", "")
