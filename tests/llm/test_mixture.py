import itertools
import random
import re

import numpy as np
import pytest

from freightlens.llm.mixture import fit_budget, knapsack, mix, source_mixture
from tests.llm.rows import frame


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by resharing what is above the cap again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, excess, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while excess > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += excess * weight[s] / total
        excess = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


def check(docs, mixed, most_off):
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = {}
    for r in docs:
        sizes[r.source] = sizes.get(r.source, 0) + words(r.text)
    target = shared_out(sizes)
    assert sorted(r.doc_id for r in mixed) == sorted(r.doc_id for r in docs)
    assert sorted((r.doc_id, r.size) for r in mixed) == sorted((r.doc_id, words(r.text)) for r in docs)
    taken = dict.fromkeys(sizes, 0)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - target[source]) <= most_off, source


def test_knapsack_is_as_near_as_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(1, 30), 4)))
        counts = np.array([rng.randrange(4) for _ in lengths])
        goal = rng.randrange(60)
        best = min((abs(goal - int(lengths @ n)), int(lengths @ n)) for n in itertools.product(*(range(c + 1) for c in counts)))
        taken = knapsack(lengths, counts, goal)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert int(lengths @ taken) == best[1]


def test_every_length_gives_its_part():
    lengths, counts = np.arange(1, 400), np.full(399, 1000)
    total = int(lengths @ counts)
    taken = fit_budget(lengths, counts, total // 3)
    assert int(lengths @ taken) == total // 3
    assert np.abs(taken - 1000 / 3).max() < 30


def test_documents_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = source_mixture(spark, sf_dir).collect()
    check(docs.collect(), mixed, 1)
    again = mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, mixed), key=str)


def test_odd_documents(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "one", "a b\x0bc", "x y z", "word " * 500_000] + ["w " * rng.randrange(1, 60) for _ in range(900)]
    docs = frame(spark, texts, [i // 2 for i in range(len(texts))]).selectExpr(
        "doc_id", "text", "CASE WHEN doc_id % 5 = 0 THEN NULL WHEN doc_id % 3 = 0 THEN 'a' ELSE 'é' END AS source", "1 AS size", "2 AS bucket")
    rows = docs.collect()
    check([r for r in rows if len(r.text or "") < 10**6], mix(docs.where("length(text) < 1000000 OR text IS NULL")).collect(), 1)
    assert len(mix(docs).collect()) == len(rows)
    assert mix(docs.limit(0)).count() == 0
    assert {r.taken for r in mix(docs.where("text = ''")).collect()} == {0}


def test_one_length_for_all_rows_is_cut_at_the_exact_count(spark):
    docs = frame(spark, ["two words"] * 4000 + ["one"] * 10).selectExpr("doc_id", "text", "if(doc_id < 4000, 'a', 'b') AS source")
    mixed = [r for r in mix(docs).collect() if r.source == "a"]
    assert abs(sum(r.taken for r in mixed) - mixed[0].target) <= 1
