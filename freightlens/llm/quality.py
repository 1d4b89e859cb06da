"""Text quality by a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import documents, pack, read, unpack
from freightlens.llm.words import slices, text_bytes, word_hashes

# The lowest score of a text that counts as good.
ACCEPTED = 0.7
WORD_SLOTS = 1 << 16
BINS = 16
UPPER, DIGIT, SPACE = (np.array([test(chr(b)) and b < 128 for b in range(256)]) for test in (str.isupper, str.isdigit, str.isspace))
SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"-" for b in range(256)])
STATISTICS = 8
SLOTS = WORD_SLOTS + (STATISTICS + 1) * BINS


def _bin(share: np.ndarray) -> np.ndarray:
    """Bins that are finer near 0."""
    return np.clip(np.sqrt(np.clip(share, 0, 1)) * BINS, 0, BINS - 1).astype(np.int64)


def features(texts: pa.Array, declared: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows ``(slots, values, bounds)`` of whole texts.

    Words share unit length between them, by the logarithm of their counts. Each structure
    statistic, and the declared length (metadata; missing: bin 0), switches on one bin.
    """
    data, ends = text_bytes(texts)
    total = np.maximum(np.diff(ends), 1)
    share = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[ends]) / total
    words, bounds = word_hashes(texts)
    n_words, n = np.diff(bounds), len(texts)
    key = (np.repeat(np.arange(n), n_words) << 16) | (words & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
    key, counts = np.unique(key, return_counts=True)
    row = key >> 16
    value = 1 + np.log(counts)
    norm = np.sqrt(np.bincount(row, value * value, n))
    distinct = np.bincount(row, minlength=n)
    top = np.zeros(n)
    np.maximum.at(top, row, counts)
    some = np.maximum(n_words, 1)
    length = lambda x: np.clip(np.log2(np.maximum(x, 1)), 0, BINS - 1).astype(np.int64)
    bins = np.stack([
        _bin(share(UPPER[data])), _bin(share(DIGIT[data])), _bin(share(SPACE[data])), _bin(share(SYMBOL[data])),
        _bin(distinct / some), _bin(top / some), length(n_words), _bin(n_words * 2 / total),
        length(pc.fill_null(declared.cast(pa.float64(), safe=False), 0).to_numpy(zero_copy_only=False))], 1)
    width = bins.shape[1]
    slots = np.concatenate((key & (WORD_SLOTS - 1), (WORD_SLOTS + np.arange(width) * BINS + bins).ravel()))
    values = np.concatenate((value / norm[row], np.ones(bins.size)))
    order = np.argsort(np.concatenate((row, np.repeat(np.arange(n), width))), kind="stable")
    return slots[order].astype(np.int32), values[order].astype(np.float32), np.concatenate(([0], np.cumsum(distinct + width)))


class FactorisationMachine:
    """Logistic factorisation machine of a low rank, fitted by AdaGrad."""

    def __init__(self, slots: int = SLOTS, rank: int = 8, seed: int = 1):
        self.bias = 0.0
        self.weights = np.zeros(slots, np.float32)
        self.factors = np.random.Generator(np.random.PCG64(seed)).normal(0, 0.03, (slots, rank)).astype(np.float32)

    def _sums(self, slots, values, bounds):
        part = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(part, bounds[:-1])
        # All pairs of features at once: half of the squared sum less the sum of squares.
        pairs = 0.5 * (sums**2 - np.add.reduceat(part**2, bounds[:-1])).sum(1)
        return self.bias + np.add.reduceat(self.weights[slots] * values, bounds[:-1]) + pairs, part, sums

    def score(self, slots, values, bounds) -> np.ndarray:
        """Probability of label 1 per row; every row has at least one feature."""
        return 1 / (1 + np.exp(-np.clip(self._sums(slots, values, bounds)[0], -30, 30).astype(np.float64)))

    def fit(self, slots, values, bounds, labels, epochs: int = 8, batch: int = 128, rate: float = 0.1, decay: float = 1e-4, seed: int = 2):
        rng = np.random.Generator(np.random.PCG64(seed))
        squares_w, squares_v = np.full(len(self.weights), 1e-2, np.float32), np.full(self.factors.shape, 1e-2, np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                sizes = bounds[rows + 1] - bounds[rows]
                ends = np.concatenate(([0], np.cumsum(sizes)))
                pick = np.arange(ends[-1]) + np.repeat(bounds[rows] - ends[:-1], sizes)
                s, x = slots[pick], values[pick]
                raw, part, sums = self._sums(s, x, ends)
                error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)).astype(np.float32)
                own = np.repeat(np.arange(len(rows)), sizes)
                used, place = np.unique(s, return_inverse=True)
                grad_w = np.bincount(place, error[own] * x) + decay * self.weights[used]
                each = (error[own] * x)[:, None] * (sums[own] - part)
                grad_v = np.stack([np.bincount(place, each[:, f]) for f in range(each.shape[1])], 1) + decay * self.factors[used]
                squares_w[used] += grad_w**2
                squares_v[used] += grad_v**2
                self.weights[used] -= rate * grad_w / np.sqrt(squares_w[used])
                self.factors[used] -= rate * grad_v / np.sqrt(squares_v[used])
                self.bias -= rate * float(error.sum())
        return self


def held_out(doc_id: str = "doc_id") -> Column:
    """The fixed quarter of documents that no fit may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            slots, values, bounds = features(part.column("text"), part.column("n_chars"))
            offsets = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(offsets, pa.array(slots)), pa.ListArray.from_arrays(offsets, pa.array(values)), part.column("label")],
                ["slots", "values", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents outside the held-out quarter, picked by a hash of the id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others and missing ones are passed over).
    Without any labelled row the machine scores every text 0.5 or close to it.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    picked = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id")).limit(max_rows)
    rows = docs.select("doc_id", "text", "n_chars").join(F.broadcast(picked), "doc_id").drop("doc_id")
    table = rows.mapInArrow(_extracted, "slots array<int>, values array<float>, label int").toArrow().combine_chunks()
    machine = FactorisationMachine()
    if not table.num_rows:
        return machine
    lists = [table[c].combine_chunks() for c in ("slots", "values")]
    lists = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in lists]
    return machine.fit(lists[0].flatten().to_numpy(), lists[1].flatten().to_numpy(), lists[0].offsets.to_numpy().astype(np.int64),
                       table["label"].to_numpy().astype(np.float32))


def _scored(machine: FactorisationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = machine.score(*features(part.column("text"), part.column("n_chars")))
                rest = [n for n in part.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in rest), pa.array(score)], [*rest, "score"])

    return run


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, the probability that a whole text is of good quality.

    Missing and empty texts are scored like any other, by their structure; a missing ``n_chars``
    counts as 0. Only the text and ``n_chars`` enter the score.
    """
    rows = pack(docs, "doc_id", "text", "n_chars").withColumn("copy", F.col("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return unpack(rows.mapInArrow(_scored(machine), f"{schema}, score double").withColumnRenamed("copy", "text"), docs, "score")


def quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read(spark, sf_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was kept out of the fit."""
    docs = documents(spark, sf_dir)
    rows = docs.select("doc_id", "n_chars", "text").mapInArrow(
        _scored(fit_quality(docs, quality_labels(spark, sf_dir))), "doc_id long, n_chars long, score double")
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
