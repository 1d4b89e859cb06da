"""DataFrame-level helpers: scalar attachment, joins with small sides and skew-safe ranking."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import sized


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The row travels as one struct in one scalar subquery, so its source is read once and no join,
    and no Cartesian product, appears in the plan.
    """
    row = one_row.select(F.struct(*one_row.columns)).scalar()
    fields = [F.col("_row").getField(c).alias(c) for c in one_row.columns]
    return df.withColumn("_row", row).select(*df.columns, *fields)


def stack_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """A report as one table: the rows of every section, named in ``section``; columns that a section lacks are NULL."""
    named = [rows.select(F.lit(name).alias("section"), "*") for name, rows in sections.items()]
    return reduce(lambda above, below: above.unionByName(below, allowMissingColumns=True), named)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``big`` to an aggregated ``small`` side whose keys may be hot on the big side.

    ``small`` is computed once and written, so Spark knows its size in bytes. Under
    ``spark.sql.autoBroadcastJoinThreshold`` it goes to every task, and the big side is never shuffled by a hot key.
    Above it the join shuffles, and adaptive execution splits skewed partitions.
    """
    return big.join(sized(small), on, how)


def rank_within(df: DataFrame, group: Sequence[str], key: Column, out: str, tie: str | None = None,
                method: str = "row_number", ranges: int = 64, accuracy: int = 10000) -> DataFrame:
    """Position of each row within its group by ascending ``key`` (NULL keys last), skew-safe.

    ``method`` is ``row_number`` (0-based, ``tie`` breaks ties) or ``rank`` (1-based, ties share
    the lowest position and leave gaps). A window keyed only by the group would sort a hot group
    in one task. Instead, each group's keys are cut into ``ranges`` at approximate quantiles (an
    aggregate); rows are positioned within (group, range), and each range is offset by the
    sizes of the group's earlier ranges. Equal keys always share a range, so the positions are
    exact whatever the quantiles; the quantiles only decide how evenly the work is spread. An
    empty ``group`` ranks over the whole frame.
    """
    gcols = list(group)
    base = df.withColumn("_key", key)
    quantiles = F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], accuracy).alias("_cuts")
    if gcols:
        bucketed = join_small(base, base.groupBy(*gcols).agg(quantiles), gcols, "inner")
    else:
        bucketed = base.withColumn("_cuts", base.agg(quantiles).scalar())
    bucketed = bucketed.withColumn(
        "_range",
        F.when(F.col("_key").isNull(), F.lit(ranges)).otherwise(
            F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<double>")), lambda c: c < F.col("_key")))
        ),
    ).drop("_cuts")
    sizes = bucketed.groupBy(*gcols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    # At most ranges + 1 rows per group, so this window is small even without a partition key.
    earlier = Window.partitionBy(*gcols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    order = [F.col("_key").asc_nulls_last()] + ([F.col(tie).asc_nulls_first()] if tie else [])
    within = Window.partitionBy(*gcols, "_range").orderBy(*order)
    position = F.row_number().over(within) - 1 if method == "row_number" else F.rank().over(within)
    result = join_small(bucketed, offsets, [*gcols, "_range"], "inner").withColumn(
        out, (F.col("_offset") + position).cast("int")
    )
    return result.drop("_range", "_offset", "_key")
