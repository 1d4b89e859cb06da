"""Removal of lines that many documents share.

Lines travel as hashes, never as text. They are range-partitioned by hash and sorted by document
and position; one stream over each partition then decides which documents lose a line. The
outcome is a compressed bitmap per document, one bit a line, which ``drop_lines`` applies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from freightlens.llm.tables import documents, pack, text_key, unpack
from freightlens.session import reuse

BLANKS = b" \t\n\x0b\x0c\r"
KEYS = "hi long, lo long, doc_id long, text_key long, n_lines int, lines array<int>"


def line_keys(min_chars: int):
    """Per document and long line key: its 128-bit hash and the numbers of the lines that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, totals, lines = [], [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                found: dict[bytes, list[int]] = {}
                parts = (text or b"").split(b"\n")
                for number, line in enumerate(parts):
                    if len(line) < min_chars:
                        continue
                    key = line.strip(BLANKS).lower()
                    # A code point takes at most four bytes.
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        found.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
                digests += found
                lines += found.values()
                rows += [row] * len(found)
                totals += [len(parts)] * len(found)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc_id").take(rows),
                 batch.column("text_key").take(rows), pa.array(totals, pa.int32()), pa.array(lines, pa.list_(pa.int32()))],
                ["hi", "lo", "doc_id", "text_key", "n_lines", "lines"])

    return run


def _runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the runs of equal keys, each row's run, and whether a row opens a new document in its run."""
    hi, lo = table["hi"].to_numpy(), table["lo"].to_numpy()
    doc, known = table["doc_id"].fill_null(0).to_numpy(), table["doc_id"].is_valid().to_numpy()
    opens = np.ones(len(hi), bool)
    opens[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
    new_doc = opens.copy()
    new_doc[1:] |= (doc[1:] != doc[:-1]) | (known[1:] != known[:-1])
    return np.flatnonzero(opens), np.cumsum(opens) - 1, new_doc


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a sorted partition, with the number of documents that have it."""
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts, _, new_doc = _runs(table)
        counts = np.add.reduceat(new_doc.astype(np.int64), starts)
        for at, n in {0: counts[0], len(starts) - 1: counts[-1]}.items():
            row = table.slice(int(starts[at]), 1).to_pylist()[0]
            key = (row["hi"], row["lo"])
            if last and last["key"] == key:
                last["docs"] += int(n) - (last["end"] == row["doc_id"])
            else:
                last = {"key": key, "docs": int(n), "keeper": row["doc_id"]}
                first = first or last
        last["end"] = table["doc_id"][-1].as_py()
    found = [first] if first is last else [first, last]
    if first:
        yield pa.RecordBatch.from_pylist(
            [{"hi": x["key"][0], "lo": x["key"][1], "docs": x["docs"], "keeper": x["keeper"]} for x in found],
            pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("docs", pa.int64()), ("keeper", pa.int64())]))


def dropped_lines(min_docs: int, spanning: dict):
    """Stream sorted keys; give the rows whose document loses the line.

    Of a key's documents the first in order (the largest id) keeps it. Only the rows of fewer than
    ``min_docs`` documents wait for a verdict. ``spanning`` has the verdicts on keys that reach
    over partition borders.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, state = None, None  # state: (key, keeper) of a run known to be common that goes on
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if waiting is not None:
                table = pa.concat_tables([waiting, table]).combine_chunks()
            starts, run_of, new_doc = _runs(table)
            counts = np.add.reduceat(new_doc.astype(np.int64), starts)
            keepers = table["doc_id"].take(pa.array(starts)).to_pylist()
            common = counts >= min_docs
            key = lambda at: (table["hi"][int(starts[at])].as_py(), table["lo"][int(starts[at])].as_py())
            if state and state[0] == key(0):
                common[0], keepers[0] = True, state[1]
            for at in {0, len(starts) - 1}:
                if key(at) in spanning:
                    docs, keepers[at] = spanning[key(at)]
                    common[at] = docs >= min_docs
            end = table.num_rows
            state = (key(-1), keepers[-1]) if common[-1] else None
            if not common[-1]:
                end = int(starts[-1])
            waiting = table.slice(end) if end < table.num_rows else None
            keeper = pa.array(keepers, pa.int64()).take(pa.array(run_of))
            same = (keeper.fill_null(0).to_numpy() == table["doc_id"].fill_null(0).to_numpy()) & (
                keeper.is_valid().to_numpy(zero_copy_only=False) == table["doc_id"].is_valid().to_numpy())
            drop = common[run_of] & ~same
            drop[end:] = False
            yield from table.filter(pa.array(drop)).select(["doc_id", "text_key", "n_lines", "lines"]).to_batches()

    return run


@F.udf(BinaryType(), useArrow=True)
def _bitmap(n_lines, lines):
    keep = np.ones(n_lines, bool)
    keep[np.concatenate(lines).astype(np.int64)] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines each document keeps: ``doc_id, text_key, n_lines, keep`` (a zlib-packed bitmap).

    A line's key is the line without ASCII white space at its ends, ASCII letters in lower case.
    Keys of ``min_chars`` code points or more that occur in ``min_docs`` documents or more stay
    only in the document with the largest id. Documents that are not listed keep every line.
    Rows with one id are one document; a missing id counts as the smallest.
    """
    keys = docs.select("doc_id", "text", text_key()).mapInArrow(line_keys(min_chars), KEYS)
    order = [F.col("hi"), F.col("lo"), F.col("doc_id").desc()]
    # Ranges cut at (key, document), so that a very common line is spread over partitions.
    ordered = reuse(keys.repartitionByRange(*order).sortWithinPartitions(*order, "text_key"))
    # Two rows a partition at most: what Spark's own range bounds take.
    seen: dict = {}
    for row in ordered.mapInArrow(_edges, "hi long, lo long, docs long, keeper long").collect():
        seen.setdefault((row.hi, row.lo), []).append((row.docs, row.keeper))
    spanning = {k: (sum(d for d, _ in v), max((x for _, x in v if x is not None), default=None))
                for k, v in seen.items() if len(v) > 1}
    lost = ordered.mapInArrow(dropped_lines(min_docs, spanning), "doc_id long, text_key long, n_lines int, lines array<int>")
    return lost.groupBy("doc_id", "text_key").agg(
        F.first("n_lines").alias("n_lines"), _bitmap(F.first("n_lines"), F.collect_list("lines")).alias("keep"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, dropped = [], []
        for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
            gone = 0
            if keep is not None:
                lines = (text or "").split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines)).astype(bool)
                gone = len(lines) - int(bits.sum())
                text = "\n".join(line for line, bit in zip(lines, bits) if bit)
            texts.append(text)
            dropped.append(gone)
        rest = [n for n in batch.schema.names if n not in ("text", "keep")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in rest), pa.array(texts, batch.schema.field("text").type), pa.array(dropped, pa.int32())],
            [*rest, "text", "n_dropped"])


def drop_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with its columns, common lines cut from ``text``, and ``n_dropped``, the lines cut.

    A document that loses all its lines keeps an empty text; a missing text stays missing.
    """
    keep = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "keep")
    rows = pack(docs, "doc_id", "text")
    same = rows["doc_id"].eqNullSafe(keep["_id"]) & (F.xxhash64(rows["text"]) == keep["_key"])
    out = rows.join(keep.hint("shuffle_hash"), same, "left").select("doc_id", "rest", "text", "keep")
    schema = f"doc_id {out.schema['doc_id'].dataType.simpleString()}, rest {out.schema['rest'].dataType.simpleString()}"
    return unpack(out.mapInArrow(_cut, f"{schema}, text string, n_dropped int"), docs, "n_dropped")


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the digest of what stays."""
    docs = documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_lines", F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + F.lit(1))
    return drop_lines(docs).select(
        "doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
