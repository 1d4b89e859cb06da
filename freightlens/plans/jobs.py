"""End-to-end jobs: the nightly batch analysis and the full analysis.

Both validate and check the raw shipments, write the enriched table partitioned by ship year,
and then compute every report section from the written table rather than from the raw input:
the enrichment runs once, and its lineage is cut at a durable copy in the shared work folder,
so a lost executor re-reads files instead of recomputing the cleaning. Each section is written
as its own Parquet table; the job returns one row per written table with its row count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import params
from freightlens.operators import compliance, cost, customers, demand, fleet, revenue, risk
from freightlens.plans import models
from freightlens.plans.common import table
from freightlens.plans.delivery import performance_tables, run_enrichment
from freightlens.session import new_work_path

SUMMARY_SCHEMA = "section string, name string, path string, row_count bigint"


def _enrich(spark: SparkSession, data_dir: str, out: str, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    shipments = table(spark, data_dir, "shipments")
    metrics = run_enrichment(shipments, f"{out}/enriched_shipments", as_of)
    return metrics, spark.read.parquet(f"{out}/enriched_shipments")


def _write_sections(spark: SparkSession, out: str, sections: dict[str, dict[str, DataFrame]]) -> DataFrame:
    rows = []
    for section, tables in sections.items():
        for name, df in tables.items():
            path = f"{out}/{section}/{name}"
            df.write.mode("overwrite").parquet(path)
            rows.append((section, name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _common_sections(spark: SparkSession, data_dir: str, enriched: DataFrame, metrics: DataFrame) -> dict:
    costs = cost.add_costs(enriched)
    maintenance = fleet.maintenance_schedule(models.maintenance_predictions(table(spark, data_dir, "vehicle_readings")))
    return {
        "quality": {"metrics": metrics},
        "performance": performance_tables(enriched, table(spark, data_dir, "weather")),
        "zones": models.zone_report_tables(enriched),
        "cost": {
            "summary": cost.cost_report(costs),
            "by_service": cost.cost_by_service(costs),
            "by_vehicle": cost.cost_by_vehicle(costs),
            "top_routes": cost.cost_by_route(costs).limit(10),
            "actions": cost.cost_actions(costs),
        },
        "maintenance": {"schedule": maintenance, "urgent": fleet.urgent_maintenance(maintenance)},
        "segments": models.segmentation_tables(enriched),
    }


def batch_analysis(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Nightly run: quality, enrichment (stored), performance, zones, transit model, cost,
    maintenance and customer segments. Returns the list of written tables."""
    out = output_dir or new_work_path(spark, "batch_analysis")
    metrics, enriched = _enrich(spark, data_dir, out, as_of)
    sections = _common_sections(spark, data_dir, enriched, metrics)
    sections["transit_model"] = models.transit_report_tables(enriched)
    return _write_sections(spark, out, sections)


def full_analysis(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The batch run without the transit model, plus drivers, fuel, revenue, contracts, demand
    with its forecast, risk with its model, and compliance. Returns the list of written tables."""
    out = output_dir or new_work_path(spark, "full_analysis")
    metrics, enriched = _enrich(spark, data_dir, out, as_of)
    sections = _common_sections(spark, data_dir, enriched, metrics)
    trips = table(spark, data_dir, "trips")
    ranked = fleet.driver_ranking(trips)
    costs = cost.add_costs(enriched)
    profit = revenue.profitability(costs)
    daily = demand.daily_demand(enriched)
    sections["drivers"] = {"ranking": ranked, "training": fleet.driver_training(ranked)}
    sections["fuel"] = {"factors": fleet.fuel_factors(fleet.fuel_metrics(trips))}
    sections["revenue"] = {
        "summary": revenue.revenue_report(profit),
        "by_service": revenue.revenue_by_service(enriched),
        "top_lanes": revenue.revenue_by_lane(enriched).limit(10),
        "by_month": revenue.revenue_by_month(enriched),
        "high_value_lanes": revenue.high_value_lanes(profit).limit(10),
    }
    sections["demand"] = {"daily": daily, "horizon": demand.demand_horizon(daily),
                          "forecast": models.forecast_demand(daily)}
    held = customers.contract_performance(enriched, table(spark, data_dir, "contracts"))
    sections["contracts"] = {"performance": held, "weak": customers.weak_contracts(held)}
    sections["compliance"] = {
        "report": compliance.compliance_report(
            fleet.hours_of_service(trips),
            compliance.weight_violations(enriched),
            compliance.hazmat_violations(enriched, compliance.default_hazmat_rules(spark)),
            compliance.trade_violations(enriched, compliance.default_trade_rules(spark)),
        )
    }
    sections["risk"] = {
        "incident_trends": risk.incident_trends(table(spark, data_dir, "incidents")),
        "incident_summary": risk.incident_report(table(spark, data_dir, "incidents")),
        "claim_patterns": risk.claim_patterns(table(spark, data_dir, "claims")),
        "lane_incidents": risk.incident_training_set(enriched, table(spark, data_dir, "incidents"))
        .join(enriched.select("shipment_id", "origin_region", "destination_region"), "shipment_id")
        .groupBy("origin_region", "destination_region")
        .agg(F.avg("had_incident").alias("incident_rate"), F.count(F.lit(1)).alias("shipment_count")),
        **models.risk_report_tables(enriched),
    }
    return _write_sections(spark, out, sections)
