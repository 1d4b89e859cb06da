"""Daily demand series per origin region and inventory usage per product and warehouse.

Shipments are reduced to (region, day) counts in one pass (one scan, map-side combine). Those
counts are checkpointed, so the calendar bounds, the region list and the gap-free grid all
read the small table instead of re-scanning shipments. The calendar is built with ``sequence``
and ``explode``, never with driver-side loops. Lags use ``lag`` over each region's dense
calendar. That window holds one row per region and day, so its partitions are bounded by the
calendar length, not by shipment volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.frames import attach_row
from freightlens.session import reuse

LAGS = (1, 7, 30)
EPOCH = "1970-01-01 00:00:00+00:00"


def calendar_columns(day: str = "day") -> dict:
    d = F.col(day)
    dow = F.dayofweek(d)
    return {
        "day_of_week": dow,
        "month": F.month(d),
        "year": F.year(d),
        "is_weekend": F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)),
    }


def daily_demand(clean: DataFrame) -> DataFrame:
    """Shipments per origin region and UTC day on a gap-free calendar (zero on quiet days)."""
    valid = clean.filter(
        F.col("origin_region").isNotNull() & (F.col("shipment_date") >= F.lit(EPOCH).cast("timestamp"))
    ).select("origin_region", F.to_date("shipment_date").alias("day"))
    counts = reuse(valid.groupBy("origin_region", "day").agg(F.count(F.lit(1)).alias("daily_shipments")))
    bounds = counts.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    regions = counts.select("origin_region").distinct()
    grid = attach_row(regions, bounds).select(
        "origin_region", F.explode(F.sequence("_first", "_last")).alias("day")
    )
    dense = grid.join(counts, ["origin_region", "day"], "left").withColumn(
        "daily_shipments", F.coalesce(F.col("daily_shipments"), F.lit(0)).cast("bigint")
    )
    return dense.withColumns(calendar_columns()).select(
        "origin_region", "day", "daily_shipments", "day_of_week", "month", "year", "is_weekend"
    )


def _by_day():
    return Window.partitionBy("origin_region").orderBy("day")


def demand_lags(daily: DataFrame) -> DataFrame:
    """Shipments 1, 7 and 30 days earlier; 0 before the calendar starts.

    On the gap-free calendar the n-th previous row is exactly n days earlier.
    """
    return daily.select(
        "origin_region", "day", "daily_shipments",
        *[F.lag("daily_shipments", n, 0).over(_by_day()).cast("bigint").alias(f"shipments_lag_{n}") for n in LAGS],
    )


def demand_horizon(daily: DataFrame, forecast_days: int = 30) -> DataFrame:
    """Feature rows for each region and the next ``forecast_days`` days after the calendar ends.

    A lag reads the region's history when that day is in the calendar, else the region's mean.
    Each region's last ``max(LAGS)`` days are gathered into one map (bounded by the lag length),
    so the horizon is built from one small aggregate, without joins back to the history.
    """
    depth = max(LAGS)
    recent = daily.withColumn("_last", F.max("day").over(Window.partitionBy("origin_region"))).groupBy(
        "origin_region"
    ).agg(
        F.first("_last").alias("_last"),
        F.avg("daily_shipments").alias("_mean"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("day") > F.date_sub("_last", depth), F.struct("day", "daily_shipments")))
        ).alias("_recent"),
    )
    future = recent.select(
        "origin_region", "_mean", "_recent",
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", forecast_days))).alias("day"),
    )
    lags = {
        f"shipments_lag_{n}": F.coalesce(
            F.try_element_at("_recent", F.date_sub("day", n)).cast("double"), F.col("_mean")
        )
        for n in LAGS
    }
    return future.withColumns(lags).withColumns(calendar_columns()).select(
        "origin_region", "day", "day_of_week", "month", "year", "is_weekend",
        *[f"shipments_lag_{n}" for n in LAGS],
    )


def unique_inventory(inventory: DataFrame) -> DataFrame:
    return inventory.dropDuplicates()


def inventory_usage(inventory: DataFrame) -> DataFrame:
    inv = unique_inventory(inventory)
    return inv.groupBy("product_id", "warehouse_id").agg(
        F.avg("daily_usage").alias("avg_daily_usage"),
        F.stddev_samp("daily_usage").alias("usage_stddev"),
        F.count_distinct("date").alias("days_recorded"),
    ).withColumn("usage_stddev", F.when(~F.isnan("usage_stddev"), F.col("usage_stddev")))


def replenishment_orders(inventory: DataFrame, forecast: DataFrame, lead_time_days: int = 7,
                         safety_factor: float = 1.5) -> DataFrame:
    """Stock to order per product and warehouse so current stock covers the safety stock.

    ``forecast`` holds a daily usage forecast per pair (product_id, warehouse_id, predicted_usage).
    Current stock is the latest non-NULL on-hand quantity (the smaller of two rows on one date).
    """
    inv = unique_inventory(inventory).filter(F.col("on_hand_quantity").isNotNull())
    # Latest date first, then the smaller quantity: the minimum of (-date, quantity).
    latest = inv.groupBy("product_id", "warehouse_id").agg(
        F.min_by("on_hand_quantity", F.struct((-F.unix_date("date")).alias("d"), F.col("on_hand_quantity")))
        .alias("current_quantity")
    )
    stock = forecast.withColumn(
        "safety_stock", F.col("predicted_usage") * F.lit(float(lead_time_days) * safety_factor)
    ).join(latest, ["product_id", "warehouse_id"])
    return stock.withColumn("order_quantity", F.col("safety_stock") - F.col("current_quantity")).filter(
        F.col("order_quantity") > 0
    ).select("product_id", "warehouse_id", "safety_stock", "current_quantity", "order_quantity")


def recent_usage_forecast(inventory: DataFrame, days: int = 7) -> DataFrame:
    """A simple per-pair daily forecast: mean non-NULL usage over the pair's latest ``days`` dates."""
    inv = unique_inventory(inventory)
    dates = inv.select("product_id", "warehouse_id", "date").distinct()
    # A pair has at most one row per calendar day, so this window's partitions stay small.
    newest_first = Window.partitionBy("product_id", "warehouse_id").orderBy(F.col("date").desc())
    ranked = dates.withColumn("_r", F.row_number().over(newest_first)).filter(F.col("_r") <= days)
    return inv.join(ranked, ["product_id", "warehouse_id", "date"]).groupBy("product_id", "warehouse_id").agg(
        F.avg("daily_usage").alias("predicted_usage")
    )

