"""Jobs for cost, carbon, revenue, contracts, customers and satisfaction.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import carbon, cost, customers, revenue
from freightlens.plans.common import clean, features, table
from freightlens.session import new_work_path


def _costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.add_costs(features(spark, data_dir))


def shipment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff cost of each cleaned shipment, split into its five parts."""
    return cost.shipment_costs(features(spark, data_dir))


def cost_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_by_service(_costs(spark, data_dir))


def cost_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_by_route(_costs(spark, data_dir))


def cost_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_by_vehicle(_costs(spark, data_dir))


def downgrade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.downgrade_candidates(_costs(spark, data_dir))


def underutilized_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.underutilized_loads(_costs(spark, data_dir))


def cost_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_savings(_costs(spark, data_dir))


def cost_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_actions(_costs(spark, data_dir))


def cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_distribution(_costs(spark, data_dir))


def cost_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_quantiles_approx(_costs(spark, data_dir))


def cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline cost figures; breakdown sections are the cost_by_* jobs and cost_actions."""
    return cost.cost_report(_costs(spark, data_dir))


def cost_report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    c = _costs(spark, data_dir)
    return {
        "summary": cost.cost_report(c),
        "by_service": cost.cost_by_service(c),
        "by_vehicle": cost.cost_by_vehicle(c),
        "top_routes": cost.cost_by_route(c).limit(10),
        "actions": cost.cost_actions(c),
    }


def emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return carbon.emissions(clean(spark, data_dir))


def emissions_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    return carbon.emissions_by_lane(carbon.add_emissions(clean(spark, data_dir)))


def emissions_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return carbon.emissions_by_vehicle(carbon.add_emissions(clean(spark, data_dir)))


def mode_shift_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return carbon.mode_shift_savings(clean(spark, data_dir))


def carbon_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return carbon.carbon_actions(clean(spark, data_dir))


def carbon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return carbon.carbon_report(carbon.add_emissions(clean(spark, data_dir)))


def revenue_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_service(clean(spark, data_dir))


def revenue_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_lane(clean(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_month(clean(spark, data_dir))


def _profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.profitability(_costs(spark, data_dir))


def profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profit(spark, data_dir)


def high_value_lanes(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    return revenue.high_value_lanes(_profit(spark, data_dir), threshold)


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_report(_profit(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.price_elasticity(clean(spark, data_dir))


def contract_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = customers.contract_performance(features(spark, data_dir), table(spark, data_dir, "contracts"))
    return perf.select(
        "customer_id", "contract_id", "actual_shipments", "min_shipments", "target_discount", "on_time_rate",
        "preferred_service_usage", "total_revenue", "met_minimum", "earned_discount",
    )


def weak_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.weak_contracts(
        customers.contract_performance(features(spark, data_dir), table(spark, data_dir, "contracts"))
    )


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    contracts = table(spark, data_dir, "contracts")
    perf = customers.contract_performance(features(spark, data_dir), contracts)
    return customers.contract_report(perf, contracts)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_metrics(features(spark, data_dir))


def customer_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_scaling(customers.customer_metrics(features(spark, data_dir)))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profile per segment, with the number of service levels used (capped at 3) as the
    segment label when no clustering is supplied."""
    m = customers.customer_metrics(features(spark, data_dir))
    return customers.segment_profiles(m.withColumn("cluster", F.least(F.col("service_levels_used"), F.lit(3)).cast("int")))


def feedback_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.feedback_by_service(table(spark, data_dir, "feedback"))


def dissatisfaction_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.dissatisfaction_factors(table(spark, data_dir, "feedback"), features(spark, data_dir))


def satisfaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.satisfaction_report(table(spark, data_dir, "feedback"))


def customer_scorecard(spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)) -> DataFrame:
    """What an account manager needs to know about each customer before a renewal."""
    facts = [table(spark, data_dir, name) for name in ("feedback", "incidents", "claims", "contracts")]
    return customers.customer_scorecard(_costs(spark, data_dir), *facts, as_of)


def contract_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of each contract, and of shipments under none."""
    return customers.contract_statements(clean(spark, data_dir), table(spark, data_dir, "contracts"))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, volume and customers by region, service and month with all subtotals."""
    return revenue.revenue_subtotals(clean(spark, data_dir))


def store_lane_days(shipments: DataFrame, path: str) -> None:
    """Summarise cleaned shipments per lane and day into the store at ``path``, one folder a day.

    Days already stored and not among these shipments stay as they are, so a new day is added from its own
    shipments alone.
    """
    days = revenue.lane_days(shipments).repartition("day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def lane_customers(spark: SparkSession, data_dir: str, first_day: date = date(2025, 1, 1), last_day: date = date(2025, 12, 31),
                   store: str | None = None) -> DataFrame:
    """Different customers per lane over a span of days, answered from the stored daily summaries.

    Give the ``store`` of an earlier ``store_lane_days`` to ask it again without reading shipments.
    """
    if store is None:
        store = new_work_path(spark, "lane_days")
        store_lane_days(clean(spark, data_dir), store)
    return revenue.lane_customers(spark.read.parquet(store), first_day, last_day)
