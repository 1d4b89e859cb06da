import zlib
from collections import Counter

from freightlens.llm.shards import document_shards, shuffled_shards

from tests.llm.rows import frame


def layout(rows):
    return sorted((r.shard, r.slot, str(r.doc_id), r.text or "") for r in rows)


def test_all_rows_in_even_gapless_shards_in_the_same_random_order_each_time(spark, tmp_path):
    texts = [f"text {i % 7}" * (i % 50) for i in range(997)] + ["same"] * 500 + [None, ""]
    ids = [*range(997), *[5] * 500, None, 3]
    docs = frame(spark, texts, ids)
    runs = [layout(shuffled_shards(docs.repartition(n), 16, seed=4, bucket_bytes=2000).collect()) for n in (3, 5)]
    assert runs[0] == runs[1] != layout(shuffled_shards(docs, 16, seed=5, bucket_bytes=2000).collect())
    assert Counter(r[2:] for r in runs[0]) == Counter((str(i), t or "") for i, t in zip(ids, texts))
    counts = Counter(r[0] for r in runs[0])
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert [r[1] for r in runs[0]] == [i for s in range(16) for i in range(counts[s])]


def test_a_crowded_bucket_has_one_order_whatever_the_batches(spark):
    copies = frame(spark, [f"text {i}" for i in range(300)] + ["copy " * 40] * 400, [*range(300), *[7] * 400])
    name, runs = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(name)
    for rows in ("7", "10000"):
        spark.conf.set(name, rows)
        runs.append(layout(shuffled_shards(copies, 4, bucket_bytes=30_000).collect()))
    spark.conf.set(name, before)
    assert runs[0] == runs[1] and len(runs[0]) == 700


def test_order_is_random(spark):
    got = layout(shuffled_shards(frame(spark, ["t"] * 4000), 4, bucket_bytes=500).collect())
    order = [int(r[2]) for r in got]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert abs(rising - 2000) < 150 and abs(sum(order[:1000]) / 1000 - 2000) < 200


def test_fewer_rows_than_shards_and_clashing_columns(spark):
    docs = frame(spark, ["a", None, "c"]).selectExpr("*", "1 AS shard", "2 AS place", "3 AS bucket")
    got = shuffled_shards(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "place", "bucket", "shard", "slot"]
    assert [r.slot for r in got.collect()] == [0, 0, 0]
    assert shuffled_shards(docs.limit(0)).count() == 0


def test_documents_table(spark, sf_dir):
    rows = document_shards(spark, sf_dir).collect()
    texts = {d.doc_id: (d.text or "").encode() for d in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len(rows) == 1000 and {r.law for r in rows} == {"rows"} and {r.grown_shard for r in rows} == {None}
