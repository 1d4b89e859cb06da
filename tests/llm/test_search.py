import math

import numpy as np
from freightlens.llm.search import nearest_vectors, top_k, whole_vectors


def plain(rows, k=5):
    """Every query against every row, in Python's integers."""
    fine = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, q in fine:
        if i % 50 == 0:
            hits = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in fine if j != i and len(v) == len(q))[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(hits, 1)]
    return sorted(out)


def found(frame):
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in frame.collect())


def test_same_as_brute_force_with_odd_rows_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(700)] + [(1000 + i, [0.5] * 6) for i in range(300)]
    rows += [(5000, None), (5050, []), (5100, [1.0, None] * 3), (5150, [math.nan] * 6), (5200, [math.inf] * 6), (None, [1.0] * 6),
             (5250, [1.0, 2.0]), (5251, [3.0, -1.0]), (100, rng.normal(size=6).tolist()), (5300, [1e6] * 6), (5350, [-3e7] * 6)]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = vectors.where("vec_id % 50 = 0")
    want = plain(rows)
    for shard_rows, query_rows in ((100000, 1000), (90, 7)):
        assert found(top_k(vectors, queries, 5, shard_rows, query_rows)) == want
    assert top_k(vectors.limit(0), queries.limit(0)).count() == 0


def test_over_the_embeddings_table(spark, sf_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()]
    assert found(nearest_vectors(spark, sf_dir)) == plain(rows)
