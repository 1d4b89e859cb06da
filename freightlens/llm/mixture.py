"""Mixtures of sources: whole documents chosen so that each source gives its share of the words.

A source whose share is above its size is read more than once. What is left of its budget is a subset-sum
problem over the lengths of its documents: take nearly the same part of every length, then fit the rest
exactly. Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.tables import documents, text_key
from freightlens.operators.cleaning import null_safe_join
from freightlens.session import reuse

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2  # times that a document may be taken
BUCKETS = 1024


def word_count(text: str = "text"):
    """Runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``, ``target``).

    The weights go to the sources in code-point order, null last, and repeat. All targets together are ``share``
    of all words. No target is above ``most`` times its source; what is cut off is shared among the others by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    named = total.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))
    # Sources fill up in order of size by weight. The first one that doesn't fill up sets the level for all after it.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    full = most * F.col("source_size")
    words_left = share * F.sum("source_size").over(every) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = named.withColumns({"level": words_left / weight_left, "turn": F.row_number().over(filling)})
    levelled = levelled.withColumn("open", full > F.col("level") * F.col("weight"))
    final = F.min(F.when(F.col("open"), F.struct("turn", "level"))).over(every)["level"]
    return levelled.withColumn("target", F.when(F.col("open"), final * F.col("weight")).otherwise(full).cast("double")).select(
        "source", "source_size", "target")


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as they can.

    ``lengths`` ascend and are above 0. All of the budget but twice the longest document is spread evenly: each
    length gives the same part of its documents. A bounded knapsack over the documents left fits the rest.
    """
    total = int(lengths @ counts)
    spread = max(0, budget - 2 * int(lengths[-1]))
    taken, seen, spent = np.zeros_like(counts), 0, 0
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        seen += length * count
        taken[i] = min(count, (spread * seen // total - spent) // length)
        spent += int(taken[i]) * length
    return taken + knapsack(lengths, counts - taken, budget - spent)


def knapsack(lengths: np.ndarray, counts: np.ndarray, goal: int) -> np.ndarray:
    """Numbers up to ``counts`` whose total length is nearest to ``goal``, the smaller one of two equally near.

    ``by[s]`` is the first bundle with which a total of ``s`` was reached, so that the way back uses each bundle
    once. Bundles of 1, 2, 4, ... documents of a length stand for any number of them; those of one document come
    first, so that the rest of a budget is spread over many lengths.
    """
    taken = np.zeros_like(counts)
    size = goal + min(goal, int(lengths[-1])) + 1  # any larger total is nearer with one document less
    by = np.full(size, -1, np.int32)
    by[0] = 0
    bundles, left, many, top = [(0, 0)], counts.copy(), 1, 1
    while by[goal] < 0 and (left > 0).any():
        for i in np.flatnonzero(left > 0):
            number = min(many, int(left[i]))
            left[i] -= number
            step = int(lengths[i]) * number
            if step >= size:
                left[i] = 0
                continue
            top = min(size, top + step)
            new = (by[step:top] < 0) & (by[:top - step] >= 0)
            bundles.append((i, number))
            by[step:top][new] = len(bundles) - 1
            if by[goal] >= 0:
                break
        many *= 2
    reached = np.flatnonzero(by >= 0)
    at = int(reached[np.argmin(np.abs(reached - goal))]) if len(reached) else 0
    while at > 0:
        i, many = bundles[by[at]]
        taken[i] += many
        at -= many * int(lengths[i])
    return taken


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    """The budget of one source that whole passes leave over, fitted to its lengths."""
    group = group.sort_values("size", ignore_index=True)
    total, target = int(group["source_size"][0]), float(group["target"][0])
    passes = int(target // total) if total else 0
    sizes, counts = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
    group["passes"] = passes
    group["extra"] = fit_budget(sizes, counts, round(target - passes * total))
    return group[["source", "size", "passes", "extra"]]


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST, seed: int = 7) -> DataFrame:
    """How many words of each document the mixture takes (``taken``), with its source's size and target.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. A document is taken whole, up to
    ``most`` times. Null sources are one source. A document without words takes no part (0). Rows that share an id
    are documents of their own. The choice depends on the seed, the ids and the words alone.

    A source's lengths meet in one task: one row for each different length, whose number grows with the square root
    of the words at most. Documents of one length are ranked in ``BUCKETS`` parts of their hashes.
    """
    sizes = reuse(docs.select("doc_id", "source", word_count().alias("size"), text_key()))
    targets = reuse(source_targets(sizes, weights, share, most))
    drawn = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
    drawn = drawn.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    buckets = drawn.where("size > 0").groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    counts = buckets.groupBy("source", "size").agg(F.sum("n").alias("n"))
    plan = null_safe_join(counts, targets, ["source"], "inner").groupBy("source").applyInPandas(
        _fit, "source string, size long, passes long, extra long")
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = null_safe_join(buckets, plan, ["source", "size"], "inner").withColumn(
        "left", F.col("extra") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).select("source", "size", "bucket", "passes", "left")
    within = Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id", "text_key")
    ranked = null_safe_join(drawn.withColumn("rank", F.row_number().over(within)), cuts, ["source", "size", "bucket"])
    times = F.col("passes") + (F.col("rank") <= F.col("left")).cast("long")
    return null_safe_join(ranked, targets, ["source"]).select(
        "doc_id", "size", "source_size", "target", F.coalesce(F.col("size") * times, F.lit(0)).alias("taken"), "source")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture over the documents table."""
    return mix(documents(spark, sf_dir))
