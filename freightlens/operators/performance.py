"""Delivery performance: punctuality, transit time, routes, trends, utilization and weather.

Inputs are enriched shipments (``cleaning.enriched``). Every grouping is a plain hash
aggregate with map-side partial aggregation, so a hot group (one service level holds most
rows) costs no more than a cold one. Top-k outputs use ``orderBy().limit()``, which Spark
plans as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.columns import pair_label
from freightlens.functions.frames import attach_row

ROUTE_METRICS = ("shipment_count", "avg_transit_time", "on_time_rate", "avg_delay_hours")


def on_time_rate(features: DataFrame) -> DataFrame:
    return features.agg(
        (F.sum("is_on_time") / F.count(F.lit(1))).alias("on_time_delivery_rate"),
        F.count(F.lit(1)).alias("shipment_count"),
    )


def service_performance(features: DataFrame) -> DataFrame:
    """Per stored service level: mean transit time, on-time share and volume, most punctual first."""
    return (
        features.groupBy("service_level")
        .agg(
            F.avg("transit_time_hours").alias("avg_transit_time"),
            F.avg("is_on_time").alias("on_time_rate"),
            F.count(F.lit(1)).alias("total_shipments"),
        )
        .orderBy(F.col("on_time_rate").desc(), F.col("service_level").asc_nulls_first())
    )


def route_stats(features: DataFrame) -> DataFrame:
    """Per city pair (NULL a value): volume, transit time, punctuality and delay."""
    return features.groupBy("origin_city", "destination_city").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.avg("transit_time_hours").alias("avg_transit_time"),
        F.avg("is_on_time").alias("on_time_rate"),
        F.avg("delivery_delay_hours").alias("avg_delay_hours"),
    )


def busiest_routes(features: DataFrame, top_n: int = 10) -> DataFrame:
    return (
        route_stats(features)
        .orderBy(
            F.col("shipment_count").desc(),
            F.col("origin_city").asc_nulls_first(),
            F.col("destination_city").asc_nulls_first(),
        )
        .limit(top_n)
    )


def worst_routes(features: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs carrying at least ``min_share`` of all shipments, least punctual first.

    The total is summed from the pair table itself and attached as a scalar subquery, so both
    read the same aggregate (its shuffle is reused) and nothing is collected to the driver.
    """
    pairs = route_stats(features)
    total = pairs.agg(F.sum("shipment_count").alias("_total"))
    return (
        pairs
        .transform(lambda d: attach_row(d, total))
        .filter(F.col("shipment_count") >= F.lit(min_share) * F.col("_total"))
        .drop("_total")
        .orderBy(
            F.col("on_time_rate").asc(),
            F.col("origin_city").asc_nulls_first(),
            F.col("destination_city").asc_nulls_first(),
        )
    )


def top_routes_by_metric(features: DataFrame, metric: str = "on_time_rate", top_n: int = 10) -> DataFrame:
    if metric not in ROUTE_METRICS:
        raise ValueError(f"metric must be one of {ROUTE_METRICS}")
    return (
        route_stats(features)
        .select(
            pair_label("origin_city", "destination_city").alias("label"),
            "origin_city",
            "destination_city",
            F.col(metric).cast("double").alias("metric_value"),
        )
        .orderBy(
            F.col("metric_value").desc_nulls_last(),
            F.col("origin_city").asc_nulls_first(),
            F.col("destination_city").asc_nulls_first(),
        )
        .limit(top_n)
    )


def period_key(period: str):
    ts = F.col("shipment_date")
    if period == "month":
        return F.date_format(ts, "yyyy-MM")
    if period == "week":
        # ISO week-year and week: 2021-01-01 belongs to 2020-53.
        d = F.to_date(ts)
        iso_year = F.year(F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7)))
        return F.format_string("%04d-%02d", iso_year, F.weekofyear(d))
    if period == "day":
        return F.date_format(ts, "yyyy-MM-dd")
    raise ValueError("period must be 'month', 'week' or 'day'")


def performance_trend(features: DataFrame, period: str = "month") -> DataFrame:
    return (
        features.groupBy(period_key(period).alias("period"))
        .agg(
            F.count(F.lit(1)).alias("shipment_volume"),
            F.avg("transit_time_hours").alias("avg_transit_time"),
            F.avg("is_on_time").alias("on_time_rate"),
            F.avg("delivery_delay_hours").alias("avg_delay_hours"),
        )
        .orderBy("period")
    )


def vehicle_utilization(features: DataFrame) -> DataFrame:
    return (
        features.groupBy("vehicle_type")
        .agg(
            F.avg("weight_utilization").alias("avg_weight_utilization"),
            F.avg("volume_utilization").alias("avg_volume_utilization"),
            F.count(F.lit(1)).alias("trips_count"),
        )
        .orderBy(F.col("avg_weight_utilization").desc_nulls_last())
    )


def weather_performance(with_weather: DataFrame) -> DataFrame:
    """By the weather attached to each shipment (``cleaning.attach_weather``), least punctual first."""
    if "weather_condition" not in with_weather.columns:
        raise ValueError("weather_condition column is required")
    return (
        with_weather.groupBy("weather_condition")
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            F.avg("is_on_time").alias("on_time_rate"),
            F.avg("delivery_delay_hours").alias("avg_delay_hours"),
            F.avg("transit_time_hours").alias("avg_transit_time"),
        )
        .orderBy(F.col("on_time_rate").asc())
    )


DEFAULT_CORRELATION_COLUMNS = (
    "distance_miles", "weight", "declared_value", "transit_time_hours", "delivery_delay_hours",
)


def correlation_matrix(features: DataFrame, columns=DEFAULT_CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are non-NULL.

    All pairs are computed in one aggregate from co-moments (``regr_sxx``, ``regr_syy``,
    ``regr_sxy`` ignore rows with a NULL on either side); a constant column or fewer than two
    pairs gives NULL instead of an error. The result is exploded to a long table.
    """
    cols = list(columns)
    aggs, entries = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(b), F.col(a)
            n = F.regr_count(y, x)
            defined = (n >= 2) & (F.regr_sxx(y, x) > 0) & (F.regr_syy(y, x) > 0)
            value = F.lit(1.0) if i == j else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(
                F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
            )))
            # greatest/least skip NULLs, so the clamp stays inside the defined branch.
            aggs += [F.when(defined, value).alias(f"r_{i}_{j}"), n.alias(f"n_{i}_{j}")]
            entries.append((a, b, i, j))
            if i != j:
                entries.append((b, a, i, j))
    row = features.agg(*aggs)
    parts = ", ".join(f"'{a}', '{b}', `r_{i}_{j}`, CAST(`n_{i}_{j}` AS BIGINT)" for a, b, i, j in entries)
    return row.selectExpr(f"stack({len(entries)}, {parts}) AS (column_a, column_b, correlation, n_pairs)")
