"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a codebook.

The codebooks are learned in rounds of assigning and averaging. Few distances are computed: those from every
part to some fixed pivots, once, and in each round those from the pivots to the entries. Their differences are
lower bounds, which say which entry to try first and which ones can't be nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import read
from freightlens.operators.cleaning import null_safe_join
from freightlens.session import new_work_path, reuse

PIVOTS = 3
LARGEST = 2**63 - 1
ROUNDING = 1e-6  # far above the relative error of a stored root


def whole_components(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(factor * x)``.

    Rows with a missing or empty vector, or a missing or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where((F.size("embedding") > 0) & finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor)).alias("vector"))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (part, row, component); a last part that is too short ends in zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    width = -(-flat.shape[1] // parts)
    flat = np.pad(flat, ((0, 0), (0, width * parts - flat.shape[1])))
    if np.abs(flat.astype(np.float64)).max(initial=0) >= 2**24:
        flat = flat.astype(object)  # Python's integers don't overflow
    return flat.reshape(len(flat), parts, width).swapaxes(0, 1)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between vectors on the last axis."""
    return ((a - b) ** 2).sum(-1)


def far_apart(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Some of the entries, each as far as can be from those before it."""
    chosen = [0]
    nearest = squares(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, squares(entries, entries[chosen[-1]]))
    return entries[chosen]


def roots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from each point to each pivot."""
    return np.sqrt(squares(points[:, None], pivots[None]).astype(np.float64))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest entry, the first of equally near ones, and its squared distance.

    An entry is tried only while its lower bound isn't above the best distance so far; the least bound goes first.
    """
    of_entries = roots(entries, pivots)
    low = np.zeros((len(points), len(entries)))
    for p in range(len(pivots)):
        np.maximum(low, np.abs(to_pivots[:, p, None] - of_entries[None, :, p]), out=low)
    slack = ROUNDING * (to_pivots.max(1, initial=0) + of_entries.max(initial=0))
    low = np.maximum(low - slack[:, None], 0) ** 2
    best = np.zeros(len(points), np.int64)
    error = np.full(len(points), 2**62 if points.dtype != object else 2**200, points.dtype)
    open_ = np.arange(len(points))
    while len(open_):
        bounds = low[open_]
        entry = bounds.argmin(1)
        going = bounds[np.arange(len(open_)), entry] <= error[open_].astype(np.float64)
        open_, entry = open_[going], entry[going]
        found = squares(points[open_], entries[entry])
        better = (found < error[open_]) | ((found == error[open_]) & (entry < best[open_]))
        error[open_[better]], best[open_[better]] = found[better], entry[better]
        low[open_, entry] = np.inf
    return best, error


def _pivoted(pivots: list[np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _parts(batch.column("vector"), len(pivots))
            found = np.concatenate([roots(x, p) for x, p in zip(points, pivots)], axis=1).astype(np.float32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "to_pivots"])
    return run


def _assigned(batch: pa.RecordBatch, books: list[np.ndarray], pivots: list[np.ndarray]) -> Iterator[tuple]:
    """For each part its points, their entries and errors."""
    points = _parts(batch.column("vector"), len(books))
    stored = batch.column("to_pivots").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(books), -1)
    for part, (book, fixed) in enumerate(zip(books, pivots)):
        yield points[part], *nearest_entries(points[part], stored[:, part].astype(np.float64), book, fixed)


def _sums(books: list[np.ndarray], pivots: list[np.ndarray]) -> Callable:
    """One task's sums: a cell for every part, entry and component, and one for the count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, width = books[0].shape
        total = np.zeros((len(books), entries, width + 1), object)
        for batch in batches:
            for part, (points, best, _) in enumerate(_assigned(batch, books, pivots)):
                sums = np.zeros((entries, width + 1), points.dtype)
                np.add.at(sums, best, np.concatenate((points, np.ones((len(points), 1), points.dtype)), axis=1))
                total[part] += sums
        cells = total.ravel()
        used = np.flatnonzero(cells != 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array([int(v) for v in cells[used]], pa.decimal128(38, 0))], names=["cell", "total"])
    return run


def _coded(books: list[np.ndarray], pivots: list[np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assigned(batch, books, pivots))
            digits = np.stack([best for _, best, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            errors = [min(int(e), LARGEST) for e in sum(error.astype(object) for _, _, error in found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([digits[i:i + width] for i in range(0, width * len(batch), width)], pa.string()),
                 pa.array(errors, pa.int64())], names=["vec_id", "label", "code", "error"])
    return run


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, list[np.ndarray]]:
    """The code of every vector (``vec_id, label, code, error``) and the codebook of each part.

    ``vectors`` has ``vec_id``, ``label`` and an integer ``vector``, as ``whole_components`` returns them. The codebooks
    start as the parts of the vectors with the smallest ids and have at most 256 entries; of rows that share an id, the
    smaller vector comes first. An entry that no part is nearest to stays. ``error`` is the squared distance between a
    vector and its code, at most the largest long. Vectors of another length than the first one's are left out. If
    there are no vectors, there are no codes and no codebooks.

    The driver holds only the codebooks; each task sends it one sum for each of their components.
    """
    spark = vectors.sparkSession
    seeds = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    seeds = [s.vector for s in seeds if len(s.vector) == len(seeds[0].vector)]
    key, label = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    if not seeds:
        return vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    books = list(_parts(pa.array(seeds, pa.list_(pa.int64())), parts))
    pivots = [far_apart(book) for book in books]
    path = new_work_path(spark, "vector_parts")
    vectors.where(F.size("vector") == len(seeds[0])).mapInArrow(
        _pivoted(pivots), f"vec_id {key}, label {label}, vector array<long>, to_pivots array<float>").write.parquet(path)
    points = spark.read.parquet(path)
    for _ in range(rounds):
        sums = points.mapInArrow(_sums(books, pivots), "cell long, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total"))
        total = np.zeros(len(books) * len(books[0]) * (books[0].shape[1] + 1), object)
        for row in sums.collect():
            total[row.cell] = int(row.total)
        total = total.reshape(len(books), len(books[0]), -1)
        books = [np.array([[s // t[-1] for s in t[:-1]] if t[-1] else list(entry) for t, entry in zip(part, book)], book.dtype)
                 for part, book in zip(total, books)]
    return points.mapInArrow(_coded(books, pivots), f"vec_id {key}, label {label}, code string, error long"), books


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of the embeddings table, with the error summed over equal labels and a digest of the codebooks."""
    codes, books = compress(whole_components(read(spark, sf_dir, "embeddings")))
    codes = reuse(codes)
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST)).cast("long")
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return null_safe_join(codes, codes.groupBy("label").agg(total.alias("label_error")), ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
