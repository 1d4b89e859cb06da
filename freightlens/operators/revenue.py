"""Revenue, profitability, pricing ratios and lane capacity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.columns import safe_div
from freightlens.operators.cleaning import null_safe_join

LANE = ["origin_region", "destination_region"]


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def revenue_by_service(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("service_level")
        .agg(_sum0("revenue").alias("total_revenue"), F.avg("revenue").alias("avg_revenue"),
             F.count(F.lit(1)).alias("shipment_count"))
        .orderBy(F.col("total_revenue").desc())
    )


def revenue_by_lane(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(*LANE)
        .agg(_sum0("revenue").alias("total_revenue"), F.avg("revenue").alias("avg_revenue"),
             F.count(F.lit(1)).alias("shipment_count"))
        .orderBy(F.col("total_revenue").desc(), F.col("origin_region").asc_nulls_first(),
                 F.col("destination_region").asc_nulls_first())
    )


def revenue_by_month(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.year("shipment_date").alias("year"), F.month("shipment_date").alias("month"))
        .agg(_sum0("revenue").alias("monthly_revenue"), F.count(F.lit(1)).alias("shipment_count"))
        .orderBy("year", "month")
    )


def profitability(costed: DataFrame) -> DataFrame:
    """Profit and margin per shipment from revenue and tariff cost (``cost.add_costs`` output)."""
    return costed.select(
        "shipment_id", *LANE, "revenue", "total_cost",
        (F.col("revenue") - F.col("total_cost")).alias("profit"),
        safe_div(F.col("revenue") - F.col("total_cost"), "revenue").alias("profit_margin"),
    )


def high_value_lanes(profit: DataFrame, threshold: float = 0.3) -> DataFrame:
    return (
        profit.groupBy(*LANE)
        .agg(F.avg("profit_margin").alias("avg_profit_margin"), _sum0("revenue").alias("total_revenue"),
             F.count(F.lit(1)).alias("shipment_count"))
        .filter(F.col("avg_profit_margin") >= threshold)
        .orderBy(F.col("total_revenue").desc())
    )


def revenue_report(profit: DataFrame) -> DataFrame:
    return profit.agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit_margin").alias("overall_profit_margin"),
    )


def price_elasticity(clean: DataFrame) -> DataFrame:
    """Shipments per unit of average price by lane and service (a demand-to-price ratio)."""
    return (
        clean.groupBy(*LANE, "service_level")
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("shipment_count"))
        .withColumn("elasticity", safe_div(F.col("shipment_count").cast("double"), "avg_price"))
        .orderBy(F.col("elasticity").desc_nulls_last())
    )


def iso_week_columns(ts: str = "shipment_date") -> dict:
    d = F.to_date(ts)
    return {
        "week_year": F.year(F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7))),
        "week_of_year": F.weekofyear(d),
    }


def lane_week_counts(clean: DataFrame) -> DataFrame:
    return clean.withColumns(iso_week_columns()).groupBy(*LANE, "week_year", "week_of_year").agg(
        F.count(F.lit(1)).alias("shipment_count")
    )


def capacity_utilization(clean: DataFrame, capacity: DataFrame) -> DataFrame:
    """Weekly lane volume against planned capacity (one capacity row per lane-week at most)."""
    counts = lane_week_counts(clean)
    cap = capacity.select(*LANE, "week_year", "week_of_year", F.col("capacity").cast("double"))
    joined = null_safe_join(counts, cap, [*LANE, "week_year", "week_of_year"])
    return joined.withColumn(
        "utilization", safe_div(F.col("shipment_count").cast("double"), "capacity")
    ).select(*LANE, "week_year", "week_of_year", "shipment_count", "capacity", "utilization").orderBy(
        F.col("utilization").desc_nulls_last()
    )


def revenue_subtotals(clean: DataFrame) -> DataFrame:
    """Revenue, volume and customers by origin region, service level and month, with every subtotal.

    ``all_regions``, ``all_services`` and ``all_months`` tell a subtotal from the row of a missing value. Shipments are
    first counted per customer within the finest grouping, so that only those counts are repeated for the eight
    groupings, and a customer still counts once in each subtotal.
    """
    keys = ("origin_region", "service_level", "month")
    per_customer = clean.groupBy("origin_region", "service_level", F.to_date(F.date_trunc("month", "shipment_date")).alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    flags = [(F.grouping(k) == 1).alias(name) for k, name in zip(keys, ("all_regions", "all_services", "all_months"))]
    return per_customer.cube(*keys).agg(
        *flags, F.sum("n").alias("shipment_count"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("customer_id").alias("customer_count"))


# Registers of a distinct-count sketch, as a power of two: 2**14 give a standard error of 0.8%.
SKETCH_SIZE = 14


def lane_days(clean: DataFrame) -> DataFrame:
    """One summary per regional lane and day: the number of shipments, and a sketch of who sent them."""
    return clean.groupBy(*LANE, F.to_date("shipment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("shipment_count"), F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def lane_customers(days: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Shipments and different customers per lane over a span of days (both ends included), from ``lane_days`` alone.

    Sketches of several days merge into that of all their customers, so one who came back counts once.
    """
    return days.filter(F.col("day").between(first_day, last_day)).groupBy(*LANE).agg(
        F.sum("shipment_count").alias("shipment_count"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_count"))
