import random
import time

import pytest
from pyspark.sql import functions as F

from freightlens.llm.attribution import line_tokens, load, ranks_file, section_tokens

from tests.llm.rows import frame, prose


def plain(text, starts, rule):
    """Token by token and byte by byte."""
    encoder, _ = load(ranks_file())
    text = text or ""
    borders = [len(text[:s].encode()) for s in starts]
    owner_of = lambda byte: max(i for i, b in enumerate(borders) if b <= byte)
    counts, at = [0] * len(starts), 0
    for token in encoder.encode_ordinary(text):
        owners = [owner_of(b) for b in range(at, at + len(encoder.decode_single_token_bytes(token)))]
        at += len(owners)
        counts[{"start": owners[0], "end": owners[-1], "most": max(sorted(set(owners)), key=owners.count)}[rule]] += 1
    return counts


@pytest.mark.parametrize("rule", ["start", "end", "most"])
def test_counts_match_a_token_by_token_walk(spark, rule):
    rng = random.Random(1)
    texts = [prose(rng, 60), "é\nñandú çà\n\n\n  x\n", "\n\n\n", "", None, "one line", "你好\n世界\U0001f600\n" * 5, "a" * 3000 + "\n" + "b c " * 500]
    rows = section_tokens(frame(spark, texts), None, rule).collect()
    for row in rows:
        lines = (row.text or "").split("\n")
        starts = [sum(len(x) + 1 for x in lines[:i]) for i in range(len(lines))]
        text = row.text or ""
        inside = [s for s in starts if s < len(text)] or [0]
        assert row.sections[:len(inside)] == plain(text, inside, rule) and not any(row.sections[len(inside):])


def test_clashing_columns_and_empty_table(spark):
    docs = frame(spark, ["a b"]).selectExpr("*", "1 AS starts", "2 AS copy", "3 AS crossing")
    assert section_tokens(docs).columns[-3:] == ["copy", "sections", "crossing"]
    assert section_tokens(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        section_tokens(docs, None, "both")


def test_given_sections(spark):
    texts = ["é one, two\nthree", "plain text here", None]
    places = F.when(F.col("doc_id") < 2, F.array(F.lit(0), F.lit(3), F.lit(7)))
    for row in section_tokens(frame(spark, texts), places, "end").collect():
        assert row.sections == (plain(row.text, [0, 3, 7], "end") if row.text else [0])


def test_documents_table(spark, sf_dir):
    encoder, _ = load(ranks_file())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for row in line_tokens(spark, sf_dir).collect():
        tokens = [encoder.decode_single_token_bytes(t) for t in encoder.encode_ordinary(texts[row.doc_id])]
        # A token crosses as many borders as line ends lie before its last byte.
        assert row.crossing == sum(t[:-1].count(b"\n") for t in tokens)
        assert row.n_tokens == sum(row.line_tokens) == len(tokens) and len(row.line_tokens) == texts[row.doc_id].count("\n") + 1


def test_a_text_of_a_million_lines_takes_seconds(spark):
    began = time.time()
    row = section_tokens(frame(spark, ["a b\n" * 10**6])).selectExpr("size(sections) AS lines", "aggregate(sections, 0, (x, y) -> x + y) AS n").first()
    assert row.lines == 10**6 + 1 and row.n == 3 * 10**6 and time.time() - began < 60
