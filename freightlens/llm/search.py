"""Exact top-k by inner product: KD-trees over shards of the vectors, searched best box first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import read
from freightlens.session import reuse

LEAF = 256
FOUND = "query_id long, query_row long, vec_id long, score long"


class KdTree:
    """Median splits along the widest side; every node keeps the tight box of its vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.nodes: list[tuple] = []  # (lowest corner, highest corner, left, right, start, end)
        order = np.arange(len(ids))
        pending = [(0, len(ids), None, 0)]
        while pending:
            start, end, parent, side = pending.pop()
            part = vectors[order[start:end]]
            low, high = part.min(0), part.max(0)
            if parent is not None:
                self.nodes[parent][2 + side] = len(self.nodes)
            self.nodes.append([low, high, -1, -1, start, end])
            if end - start > LEAF and (high > low).any():
                middle = (end - start) // 2
                axis = int(np.argmax(high - low))
                order[start:end] = order[start:end][np.argpartition(part[:, axis], middle)]
                me = len(self.nodes) - 1
                pending += [(start, start + middle, me, 0), (start + middle, end, me, 1)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.lows, self.highs = (np.stack([n[k] for n in self.nodes]) for k in (0, 1))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, floors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its ``k`` best ids and scores here, but for such as lie under its floor.

        A box bounds the inner product by its better corner in every dimension. The kth score so
        far, which starts at the floor brought from other shards, ends the search.
        """
        bounds = np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        for q, (query, own) in enumerate(zip(queries, query_ids)):
            bound, floor = bounds[q], floors[q]
            scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= floor:  # an equal score may have a smaller id
                _, node = heapq.heappop(heap)
                _, _, left, right, start, end = self.nodes[node]
                if left >= 0:
                    for child in (left, right):
                        if bound[child] >= floor:
                            heapq.heappush(heap, (-bound[child], child))
                    continue
                new = self.vectors[start:end] @ query
                keep = (new >= floor) & (self.ids[start:end] != own)
                scores, ids = np.concatenate((scores, new[keep].astype(np.int64))), np.concatenate((ids, self.ids[start:end][keep]))
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
                if len(scores) == k:
                    floor = max(floor, scores[-1])
            yield q, ids, scores


def _matrix(table: pa.Table) -> np.ndarray:
    return pa.concat_arrays(table["vector"].chunks).flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _exact(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Doubles, which multiply fastest, where every sum of products is exact in them; else Python's integers."""
    top = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (queries, vectors)]
    kind = np.float64 if top[0] * top[1] * queries.shape[1] < 2**53 else object
    return queries.astype(kind), vectors.astype(kind)


def _searched(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        """One shard of vectors and one block of queries."""
        parts: list[list] = [[], [], [], []]
        if left.num_rows and right.num_rows:
            queries, vectors = _exact(_matrix(right), _matrix(left))
            floors = right["floor"].fill_null(-(2**62)).to_numpy()
            own, rows = right["vec_id"].to_numpy(), right["row"].to_numpy()
            for q, ids, scores in KdTree(left["vec_id"].to_numpy(), vectors).search(queries, own, k, floors):
                for part, values in zip(parts, (np.full(len(ids), own[q]), np.full(len(ids), rows[q]), ids, scores)):
                    part.append(values)
        names = ["query_id", "query_row", "vec_id", "score"]
        return pa.table({n: pa.array(np.concatenate(p) if p else [], pa.int64()) for n, p in zip(names, parts)})

    return run


def whole_vectors(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id, vector`` with components ``floor(factor * x)``.

    Rows with a missing id or vector, an empty vector, or a missing or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor)).alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 16384, query_rows: int = 4096) -> DataFrame:
    """The ``k`` best inner products of every query: ``query_id, query_row, rank, vec_id, score``.

    Both frames have ``vec_id`` and an integer ``vector``; a query never meets rows of its own id,
    nor vectors of another length. With fewer than ``k`` candidates it gets all; empty tables give no rows. ``query_row`` tells apart queries that share an id. Ties go to
    the smaller ``vec_id``. Vectors are dealt into shards and queries into blocks of bounded size;
    each pair of them is one task's work. The search of a first shard gives every query its kth
    score so far, under which the boxes of the other shards needn't be opened.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    asked = queries.select("vec_id", "vector", F.monotonically_increasing_id().alias("row"))
    asked = reuse(asked).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).withColumn("size", F.size("vector"))
    dealt = vectors.select("vec_id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).alias("shard"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    def searched(left: DataFrame, right: DataFrame) -> DataFrame:
        keys = ("size", "shard", "block")
        left = left.select(*[F.col(c).alias(c) for c in left.columns], every(blocks).alias("block"))  # both sides may stem from one frame
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_searched(k), FOUND)

    first = searched(dealt.where("shard = 0"), asked.withColumns({"shard": F.lit(0).cast("long"), "floor": F.lit(None).cast("long")}))
    floors = first.groupBy("query_row").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    found = first
    if shards > 1:
        rest = F.explode(F.sequence(F.lit(1), F.lit(shards - 1)).cast("array<long>"))
        seeded = asked.join(floors, asked["row"] == floors["query_row"], "left").drop("query_row")
        found = first.unionAll(searched(dealt.where("shard > 0"), seeded.withColumn("shard", rest)))
    order = F.struct((-F.col("score")).alias("down"), F.col("vec_id"))
    best = found.groupBy("query_id", "query_row").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best"))
    return best.select("query_id", "query_row", F.posexplode("best").alias("place", "hit")).select(
        "query_id", "query_row", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.down")).alias("score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products for every vector whose id is divisible by 50, against all others."""
    vectors = whole_vectors(read(spark, sf_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0")).select("query_id", "rank", "vec_id", "score")
