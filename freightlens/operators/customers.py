"""Customer profiles and scaling, contracts, and satisfaction surveys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.columns import safe_div
from freightlens.functions.frames import attach_row

CUSTOMER_METRICS = (
    "shipment_count", "total_revenue", "avg_revenue", "avg_weight", "service_levels_used", "on_time_rate",
)


def customer_metrics(features: DataFrame) -> DataFrame:
    """Per-customer profile. A marketplace customer holding a large share of rows is still one
    group: the hash aggregate combines map-side, and the exact distinct count of service levels
    is planned as a two-level aggregation on (customer, level), which stays small per customer."""
    return features.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("weight").alias("avg_weight"),
        F.count_distinct("service_level").alias("service_levels_used"),
        F.avg("is_on_time").alias("on_time_rate"),
    )


def customer_scaling(metrics: DataFrame) -> DataFrame:
    """z-scores of the six metrics (mean and sample deviation over non-NULL values).

    The six means and deviations come from one global aggregate, broadcast as one row.
    """
    stats = metrics.agg(
        *[F.avg(m).alias(f"_m_{m}") for m in CUSTOMER_METRICS],
        *[F.stddev_samp(m).alias(f"_s_{m}") for m in CUSTOMER_METRICS],
    )
    joined = attach_row(metrics, stats)
    z = []
    for m in CUSTOMER_METRICS:
        dev = F.col(f"_s_{m}")
        z.append(
            F.when(F.col(m).isNull(), F.lit(None).cast("double"))
            .when(dev.isNull() | (dev == 0) | F.isnan(dev), F.lit(0.0))
            .otherwise((F.col(m) - F.col(f"_m_{m}")) / dev)
            .alias(f"z_{m}")
        )
    return joined.select("customer_id", *z)


def segment_profiles(assigned: DataFrame) -> DataFrame:
    """Average customer profile per cluster (``cluster`` column on customer_metrics rows)."""
    return (
        assigned.groupBy("cluster")
        .agg(
            F.avg("shipment_count").alias("avg_shipments"),
            F.avg("total_revenue").alias("avg_revenue"),
            F.avg("avg_weight").alias("avg_weight"),
            F.avg("service_levels_used").alias("avg_service_levels"),
            F.avg("on_time_rate").alias("avg_on_time_rate"),
            F.count(F.lit(1)).alias("customer_count"),
        )
        .orderBy(F.col("avg_revenue").desc_nulls_last())
    )


def contract_performance(features: DataFrame, contracts: DataFrame) -> DataFrame:
    """How each contract performs; every contract of a customer is paired with all its shipments.

    Shipments are first reduced per (customer, service level), so the join to contracts
    carries a few rows per customer instead of every shipment, whatever the customer's volume.
    """
    per_service = features.groupBy("customer_id", "service_level").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_on_time").alias("_on_time"),
        F.sum("revenue").alias("_revenue"),
    )
    c = contracts.select("customer_id", "contract_id", "min_shipments", "target_discount", "preferred_service")
    joined = per_service.join(c, "customer_id")
    perf = joined.groupBy("customer_id", "contract_id").agg(
        F.sum("_n").alias("actual_shipments"),
        F.first("min_shipments").alias("min_shipments"),
        F.first("target_discount").alias("target_discount"),
        (F.sum("_on_time") / F.sum("_n")).alias("on_time_rate"),
        (F.coalesce(F.sum(F.when(F.col("service_level") == F.col("preferred_service"), F.col("_n"))), F.lit(0))
         / F.sum("_n")).alias("preferred_service_usage"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("total_revenue"),
    )
    met = F.coalesce(F.col("actual_shipments") >= F.col("min_shipments"), F.lit(False))
    return perf.withColumn("met_minimum", met).withColumn(
        "earned_discount",
        F.when(
            F.col("met_minimum") & (F.col("on_time_rate") >= 0.9) & (F.col("preferred_service_usage") >= 0.7),
            F.coalesce(F.col("target_discount"), F.lit(0.0)),
        ).otherwise(F.lit(0.0)),
    )


def weak_contracts(perf: DataFrame) -> DataFrame:
    weak = (~F.col("met_minimum")) | (F.col("on_time_rate") < 0.8) | (F.col("preferred_service_usage") < 0.5)
    return (
        perf.filter(weak)
        .withColumn(
            "recommendation",
            F.when(~F.col("met_minimum"), "renegotiate_minimum")
            .when(F.col("on_time_rate") < 0.8, "adjust_service_expectations")
            .when(F.col("preferred_service_usage") < 0.5, "revise_pricing")
            .otherwise("general_review"),
        )
        .select("customer_id", "contract_id", "actual_shipments", "min_shipments", "on_time_rate",
                "preferred_service_usage", "total_revenue", "recommendation")
        .orderBy(F.col("total_revenue").desc())
    )


def contract_report(perf: DataFrame, contracts: DataFrame) -> DataFrame:
    held = contracts.agg(F.count(F.lit(1)).alias("total_contracts"))
    goals = perf.agg(
        F.count_if(F.col("earned_discount") > 0).alias("contracts_meeting_goals"),
        F.coalesce(F.sum("earned_discount"), F.lit(0.0)).alias("total_discount_value"),
    )
    return attach_row(held, goals)


def feedback_by_service(feedback: DataFrame) -> DataFrame:
    return (
        feedback.groupBy("service_level")
        .agg(
            F.avg("rating").alias("avg_rating"),
            F.avg("delivery_time_vs_expected").alias("avg_time_vs_expected"),
            F.count_if(F.col("complaint")).alias("complaint_count"),
            F.count(F.lit(1)).alias("feedback_count"),
        )
        .orderBy(F.col("avg_rating").desc_nulls_last())
    )


def dissatisfaction_factors(feedback: DataFrame, features: DataFrame) -> DataFrame:
    """Unhappy responses (rating < 3) joined to their shipment, grouped by service and origin region."""
    unhappy = feedback.filter(F.col("rating") < 3).select("shipment_id", "is_damaged", "contact_count")
    ship = features.select("shipment_id", "service_level", "origin_region", "delivery_delay_hours")
    grouped = unhappy.join(ship, "shipment_id").groupBy("service_level", "origin_region").agg(
        F.avg("delivery_delay_hours").alias("avg_delay"),
        F.avg("is_damaged").alias("damage_rate"),
        F.avg("contact_count").alias("avg_contacts"),
        F.count(F.lit(1)).alias("response_count"),
    )
    return grouped.withColumn(
        "recommendation",
        F.when(F.col("avg_delay") > 24, "improve_punctuality")
        .when(F.col("damage_rate") > 0.1, "improve_handling")
        .when(F.col("avg_contacts") > 2, "improve_communication")
        .otherwise("general_review"),
    ).orderBy(F.col("response_count").desc())


def satisfaction_report(feedback: DataFrame) -> DataFrame:
    return feedback.agg(
        F.count(F.lit(1)).alias("feedback_count"),
        F.avg("rating").alias("avg_rating"),
        safe_div(F.count_if(F.col("complaint")).cast("double"), F.count(F.lit(1))).alias("complaint_rate"),
    )


def customer_scorecard(costed: DataFrame, feedback: DataFrame, incidents: DataFrame, claims: DataFrame, contracts: DataFrame,
                       as_of: date = date(2026, 1, 1)) -> DataFrame:
    """Volume, profit, punctuality, surveys, incidents, claims and running contracts of each customer.

    Surveys, incidents and claims are brought to one row per shipment before they meet the shipments, so that
    several of them on one shipment don't raise its revenue.
    """
    surveys = feedback.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("ratings"),
        F.count_if("complaint").alias("complaints"),
    )
    troubles = incidents.groupBy("shipment_id").agg(F.count_distinct("incident_id").alias("incidents"))
    claimed = claims.select("claim_id", "shipment_id", "claim_amount").distinct().groupBy("shipment_id").agg(
        F.sum("claim_amount").alias("claimed"))
    facts = costed.select("shipment_id", "customer_id", "revenue", "is_on_time", (F.col("revenue") - F.col("total_cost")).alias("profit"))
    for per_shipment in (surveys, troubles, claimed):
        facts = facts.join(per_shipment, "shipment_id", "left")
    running = contracts.filter(F.lit(as_of).between(F.col("start_date"), F.col("end_date"))).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("running"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    cards = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shipment_count"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"), F.avg("is_on_time").alias("on_time_rate"),
        total("responses"), total("ratings"), F.sum("rating_sum").alias("rating_sum"), total("complaints"), total("incidents"),
        F.coalesce(F.sum("claimed"), F.lit(0.0)).alias("claimed_amount"),
    )
    return cards.join(running, "customer_id", "left").select(
        "customer_id", "shipment_count", "total_revenue", "total_profit", "on_time_rate", F.col("responses").alias("response_count"),
        safe_div("rating_sum", "ratings").alias("avg_rating"), F.col("complaints").alias("complaint_count"),
        F.col("incidents").alias("incident_count"), "claimed_amount", F.coalesce("running", F.lit(0)).alias("active_contracts"),
    )


def contract_statements(clean: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly shipments and revenue under the contract in force on the ship date, with progress to its minimum.

    Where contracts overlap, the one that started last counts, then the highest id. Shipments are first counted per
    customer and day, which bounds what a large customer brings to the join. Contracts are listed under each month
    that they touch, so the join has an equality on customer and month, and only their first and last month need the
    comparison of dates.
    """
    month = F.trunc("day", "month")
    daily = clean.groupBy("customer_id", F.to_date("shipment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")).withColumn("month", month)
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    terms = contracts.filter(F.col("start_date") <= F.col("end_date")).select(
        "customer_id", F.explode(months).alias("month"), "start_date", "end_date", "contract_id", "min_shipments")
    in_force = F.col("day").between(F.col("start_date"), F.col("end_date"))
    newest = F.max(F.when(in_force, F.struct("start_date", "contract_id", "min_shipments")))
    placed = daily.join(terms, ["customer_id", "month"], "left").groupBy("customer_id", "month", "day", "n", "revenue").agg(newest.alias("c"))
    monthly = placed.groupBy("customer_id", F.col("c.contract_id").alias("contract_id"), "month").agg(
        F.sum("n").alias("shipment_count"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.max("c.min_shipments").alias("min_shipments"))
    so_far = Window.partitionBy("customer_id", "contract_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    to_date = F.when(F.col("contract_id").isNotNull(), F.sum("shipment_count").over(so_far))
    met = F.when(F.col("contract_id").isNotNull(), F.coalesce(F.col("shipments_to_date") >= F.col("min_shipments"), F.lit(False)))
    return monthly.withColumn("shipments_to_date", to_date).select(
        "customer_id", "contract_id", "month", "shipment_count", "total_revenue", "shipments_to_date", "min_shipments", met.alias("met_minimum"))
