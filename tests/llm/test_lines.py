import hashlib
import random
import re
from collections import defaultdict

from freightlens.llm.lines import drop_lines, keep_bitmaps
from pyspark.sql import functions as F

from tests.llm.rows import frame, prose

ENDS = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$")


def plain(texts, ids, min_docs=5):
    """The rule, line by line."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in ENDS.sub("", line))
    holders = defaultdict(set)
    for i, text in zip(ids, texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    rank = lambda i: (i is not None, i or 0)
    lost = lambda line, i: len(key(line)) >= 40 and len(holders[key(line)]) >= min_docs and i != max(holders[key(line)], key=rank)
    return sorted((str(i), "\n".join(x for x in (text or "").split("\n") if not lost(x, i))) for i, text in zip(ids, texts))


def test_common_lines_go_everywhere_but_in_the_last_document(spark):
    rng = random.Random(5)
    shared = ["A licence line that very many of these pages carry around", "é" * 40, "x" * 39, "short"]
    texts = [prose(rng, 40) + "\n" + "\n".join(rng.sample(["  " + shared[0].upper() + "\t", *shared], 3)) for _ in range(60)]
    texts += ["", None, shared[0], "\n".join([shared[0]] * 4), "\n\n", *[shared[0] + "\r"] * 40]
    ids = [*range(len(texts) - 3), None, 7, 7]
    got = drop_lines(frame(spark, texts, ids))
    assert sorted((str(r.doc_id), r.text or "") for r in got.collect()) == plain(texts, ids)


def test_a_line_in_most_rows_is_judged_over_partition_borders(spark):
    line = "this very common line fills several of the ranges by itself"
    texts = [f"{line}\nown words of document number {i} that nobody else has" for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = drop_lines(frame(spark, texts))
        assert [r.doc_id for r in got.where(F.col("n_dropped") == 0).collect()] == [2999]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table_and_clashing_columns(spark):
    docs = frame(spark, ["a"] * 3).selectExpr("*", "1 AS keep", "2 AS n_dropped", "3 AS text_key", "4 AS rest")
    assert drop_lines(docs.limit(0)).columns == ["doc_id", "text", "lang", "source", "n_chars", "keep", "text_key", "rest", "n_dropped"]
    assert [r.n_dropped for r in drop_lines(docs).collect()] == [0, 0, 0]
    assert keep_bitmaps(docs).count() == 0


def test_over_the_documents_table(spark, sf_dir):
    from freightlens.llm.lines import common_lines

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    want = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in ((int(i), t) for i, t in plain([d.text for d in docs], [d.doc_id for d in docs]))}
    assert {r.doc_id: r.kept_sha256 for r in common_lines(spark, sf_dir).collect()} == want
