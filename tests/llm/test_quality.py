import itertools

import numpy as np
from freightlens.llm.quality import FactorisationMachine, document_quality, fit_quality, score_quality
from pyspark.sql import functions as F

from tests.llm.rows import frame


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(0)
    m = FactorisationMachine(slots=30, rank=4)
    m.factors, m.weights, m.bias = rng.normal(size=(30, 4)), rng.normal(size=30), 0.3
    slots, values = np.array([3, 7, 9, 1, 2]), rng.normal(size=5)
    want = [m.bias + sum(m.weights[s] * v for s, v in row) + sum(m.factors[a] @ m.factors[b] * x * y for (a, x), (b, y) in itertools.combinations(row, 2))
            for row in (list(zip(slots, values))[:3], list(zip(slots, values))[3:])]
    assert np.allclose(m.score(slots, values, np.array([0, 3, 5])), 1 / (1 + np.exp(-np.array(want))))


def test_held_out_documents_are_judged_right(spark, data_root):
    path = f"{data_root}/sf0.1"
    got = document_quality(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good = got.quality == 1
    assert (got.predicted == got.quality).mean() > 0.97
    assert got.predicted[good].mean() > 0.985 and got.predicted[~good].mean() < 0.1


def test_missing_values_empty_tables_and_clashing_columns(spark):
    docs = frame(spark, ["", None, "fine words here"]).withColumn("n_chars", F.lit(None).cast("long")).selectExpr("*", "1 AS score", "2 AS copy")
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 0)], "doc_id long, label int")
    for known in (labels, labels.limit(0)):
        rows = score_quality(docs, fit_quality(docs, known))
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy", "score"]
        assert all(0 <= r.score <= 1 for r in rows.collect())
    assert score_quality(docs.limit(0), FactorisationMachine()).count() == 0
