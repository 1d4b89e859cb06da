"""Random order for training data that is larger than memory: scatter, then shuffle each bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.tables import documents, pack, unpack
from freightlens.session import new_work_path

ROWS_OUT = 2000
ROW_BYTES = 64  # counted for a row besides its text


def _shuffled(seed: int, block_bytes: int):
    """Fisher-Yates over a bucket. ``place`` numbers its rows from 0.

    A bucket that outgrows its size, which takes one row repeated in full, goes block by block. A
    block ends with the row that fills it, however the rows arrive.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        room = block_bytes
        for batch in batches:
            filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES)
            start = done = 0
            while (end := int(np.searchsorted(filled, done + room)) + 1) <= len(filled):
                yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
                held, room, start, done = [], block_bytes, end, int(filled[end - 1])
            if start < len(filled):
                held.append(batch.slice(start))
                room -= int(filled[-1]) - done
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for block in blocks(batches):
            if not block.num_rows:
                continue
            rng = np.random.Generator(np.random.PCG64([seed, block["bucket"][0].as_py(), start]))
            order = rng.permutation(block.num_rows)  # numpy's permutation is a Fisher-Yates shuffle
            for at in range(0, len(order), ROWS_OUT):
                part = order[at:at + ROWS_OUT]
                place = pa.array(np.arange(start + at, start + at + len(part)))
                yield from block.take(pa.array(part)).append_column("place", place).combine_chunks().to_batches()
            start += len(order)

    return run


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 17, bucket_bytes: int = 32 << 20,
                    path: str | None = None) -> DataFrame:
    """``docs`` in random order over ``shards`` whose row counts differ by one at most.

    Pass one scatters rows by a seeded hash of id and text into buckets that fit in memory; pass
    two shuffles each bucket and writes it under ``path`` (default: a new folder in the shared
    work folder). The buckets, one after the other, are the random order, which is cut into even
    shards. Adds ``shard`` (from 0) and ``slot`` (place in the shard, from 0). The order depends on
    seed and rows alone, so a task that runs again gives the same rows. Missing ids or texts hash
    like any value; copies spread unless id and text are both equal.
    """
    rows = pack(docs, "doc_id", "text")
    total = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = max(1, -(-total[1] // bucket_bytes))
    spot = F.xxhash64(F.lit(seed), "doc_id", "text")
    scattered = rows.withColumn("spot", spot).withColumn("bucket", F.pmod("spot", F.lit(buckets)).cast("int"))
    scattered = scattered.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("spot", "doc_id").drop("spot")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scattered.schema) + ", place long"
    path = path or new_work_path(docs.sparkSession, "shuffled")
    scattered.mapInArrow(_shuffled(seed, 2 * bucket_bytes), schema).write.parquet(path)

    written = docs.sparkSession.read.schema(schema).parquet(path)
    sizes = written.groupBy("bucket").count()
    # One row a bucket, so this ordered sum stays small.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    n = F.lit(total[0])
    # 16 bytes for each bucket of text: small enough for every task whatever the input.
    placed = written.join(F.broadcast(starts), "bucket").withColumn("position", F.col("start") + F.col("place"))
    placed = placed.withColumn("shard", F.expr(f"position * {shards} div {max(total[0], 1)}").cast("int"))
    first = F.floor((F.col("shard") * n + F.lit(shards - 1)) / F.lit(shards))
    return unpack(placed.withColumn("slot", F.col("position") - first), docs, "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot in a random order of the whole table, counts even by rows."""
    return shuffled_shards(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
