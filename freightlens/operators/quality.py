"""Data-quality checks over raw records.

All checks of a report are fused into one aggregate (one scan, one job) and then reshaped
into a long metrics table with ``stack``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NULL_COLUMNS = ("shipment_id", "customer_id", "weight", "shipment_date")
DEFAULT_RANGES = {"weight": (0.0, 1000.0), "distance_miles": (0.0, 10000.0)}
DEFAULT_KEYS = ("shipment_id",)
DEFAULT_DATE_COLUMNS = ("shipment_date", "delivery_date", "promised_delivery_date")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _long_table(agg_row: DataFrame, entries: list[tuple[str, str, str]]) -> DataFrame:
    """Turn one aggregated row into (check_type, check_parameter, issue_count) rows."""
    parts = ", ".join(f"'{t}', '{p}', CAST(`{c}` AS BIGINT)" for t, p, c in entries)
    return agg_row.selectExpr(f"stack({len(entries)}, {parts}) AS (check_type, check_parameter, issue_count)")


def quality_metrics(
    df: DataFrame,
    null_columns: Sequence[str] = DEFAULT_NULL_COLUMNS,
    ranges: Mapping[str, tuple[float, float]] = DEFAULT_RANGES,
    key_columns: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Null counts, out-of-range counts and repeated keys as one long table.

    Range checks count non-NULL values strictly below the minimum or above the maximum.
    Repeated keys = rows minus distinct keys, with NULL counting as a key value; the distinct
    count runs as an exact aggregate (``count(DISTINCT struct)``), planned by Spark as a
    two-stage distinct aggregation rather than a shuffle of whole rows.
    """
    aggs, entries = [], []
    for i, c in enumerate(null_columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        entries.append(("null_check", c, f"n{i}"))
    for i, (c, (lo, hi)) in enumerate(ranges.items()):
        aggs.append(F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(f"r{i}"))
        entries.append(("value_range", c, f"r{i}"))
    if key_columns:
        aggs.append(
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in key_columns]))).alias("d0")
        )
        entries.append(("duplicate_check", ",".join(key_columns), "d0"))
    return _long_table(df.agg(*aggs), entries)


def date_checks(df: DataFrame, date_columns: Sequence[str] = DEFAULT_DATE_COLUMNS) -> DataFrame:
    """Per date column, rows NULL or before 1970-01-01 UTC; plus deliveries before shipment."""
    epoch = F.lit(EPOCH)
    aggs = [F.count_if(F.col(c).isNull() | (F.col(c) < epoch)).alias(f"c{i}") for i, c in enumerate(date_columns)]
    aggs.append(F.count_if(F.col("delivery_date") < F.col("shipment_date")).alias("order"))
    entries = [(c, f"c{i}") for i, c in enumerate(date_columns)] + [("delivery_before_shipment", "order")]
    parts = ", ".join(f"'{p}', CAST(`{c}` AS BIGINT)" for p, c in entries)
    return df.agg(*aggs).selectExpr(f"stack({len(entries)}, {parts}) AS (check_parameter, issue_count)")


def orphan_counts(facts: DataFrame, dims: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key has no exact match in ``dims`` (NULL keys are orphans).

    The dimension keys are de-duplicated first, so the join never multiplies facts, and a
    left join with a match flag keeps it a single equi-join that AQE can broadcast or
    skew-split.
    """
    known = dims.select(F.col(key).alias("_k")).distinct().withColumn("_known", F.lit(True))
    flagged = facts.select(F.col(key)).join(known, facts[key] == known["_k"], "left")
    orphan = F.col("_known").isNull()
    return flagged.agg(
        F.count_if(orphan).alias("orphan_events"),
        F.count_distinct(F.when(orphan, F.col(key))).alias("orphan_shipment_ids"),
        F.count(F.lit(1)).alias("total_events"),
    )


def schema_diff(actual: T.StructType, expected: T.StructType) -> dict:
    """Compare two schemas: strict (names, types, order, nullability) and loose (name:type sets)."""
    def pairs(s: T.StructType) -> set[str]:
        return {f"{f.name}:{f.dataType.simpleString()}" for f in s.fields}

    missing = sorted(pairs(expected) - pairs(actual))
    extra = sorted(pairs(actual) - pairs(expected))
    strict = [(f.name, f.dataType, f.nullable) for f in actual.fields] == [
        (f.name, f.dataType, f.nullable) for f in expected.fields
    ]
    return {
        "strict_match": strict,
        "loose_match": not missing and not extra,
        "missing_fields": missing,
        "extra_fields": extra,
    }


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("strict_match", T.BooleanType()),
        T.StructField("loose_match", T.BooleanType()),
        T.StructField("missing_fields", T.ArrayType(T.StringType())),
        T.StructField("extra_fields", T.ArrayType(T.StringType())),
    ]
)


def schema_check(df: DataFrame, expected: T.StructType) -> DataFrame:
    """The schema comparison as a one-row DataFrame (metadata only; no scan of the data)."""
    d = schema_diff(df.schema, expected)
    return df.sparkSession.createDataFrame(
        [(d["strict_match"], d["loose_match"], d["missing_fields"], d["extra_fields"])], SCHEMA_CHECK_SCHEMA
    )
