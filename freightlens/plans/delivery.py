"""Jobs over shipments: quality, cleaning, enrichment and delivery performance.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables as
``<name>.parquet``, and returns a lazy DataFrame; the caller picks the action or sink.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freightlens import params
from freightlens.functions.frames import stack_sections
from freightlens.operators import cleaning, performance, quality
from freightlens.plans.common import features, table
from freightlens.session import new_work_path, reuse, stored_path
from freightlens.sources import io, schemas


def clean_shipments(spark: SparkSession, data_dir: str, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """One row per shipment: repeats and corrections collapsed, missing basics filled."""
    return cleaning.clean_shipments(table(spark, data_dir, "shipments"), as_of)


def shipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived columns of each cleaned shipment."""
    return cleaning.shipment_features(table(spark, data_dir, "shipments"))


def route_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-pair volume, mean weight and mean transit time attached to each cleaned shipment."""
    return cleaning.route_context(table(spark, data_dir, "shipments"))


def weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's reported origin-city weather per shipment, else the shipment's own value."""
    return cleaning.weather_join(table(spark, data_dir, "shipments"), table(spark, data_dir, "weather"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, range and repeated-key counts over raw shipments as a long metrics table."""
    return quality.quality_metrics(table(spark, data_dir, "shipments"))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipments file's schema against the declared one."""
    raw = spark.read.parquet(io.table_path(data_dir, "shipments"))
    return quality.schema_check(raw, schemas.SHIPMENTS)


def date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or pre-1970 timestamps and deliveries before shipment, over raw rows."""
    return quality.date_checks(table(spark, data_dir, "shipments"))


def orphan_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking scans whose shipment id is unknown to the shipments table."""
    return quality.orphan_counts(
        table(spark, data_dir, "tracking_events"), table(spark, data_dir, "shipments"), "shipment_id"
    )


def shipment_enrichment(spark: SparkSession, data_dir: str, output_path: str | None = None,
                        as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Validate, check, clean and enrich raw shipments, store them by ship year, and return the stored table.

    A rerun replaces the table, which lies at ``output_path`` or else always at the same place in the shared folder.
    The declared-schema check runs before any Spark job. The stored table is read back, so
    later consumers start from the written files instead of recomputing the enrichment.
    """
    raw = spark.read.parquet(io.table_path(data_dir, "shipments"))
    io.require_columns(raw, schemas.SHIPMENTS)
    shipments = table(spark, data_dir, "shipments")
    path = output_path or stored_path(spark, "enriched_shipments")
    run_enrichment(shipments, path, as_of)
    return spark.read.parquet(path).select(
        *cleaning.SHIPMENT_COLUMNS, *cleaning.FEATURE_COLUMNS, *cleaning.ROUTE_CONTEXT_COLUMNS
    )


def run_enrichment(shipments: DataFrame, path: str, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Quality metrics over the raw rows, then the enriched table written to ``path``.

    Returns the quality metrics, computed before the write (seven rows, held as a local frame).
    """
    rows = quality.quality_metrics(shipments).collect()
    metrics = shipments.sparkSession.createDataFrame(
        rows, "check_type string, check_parameter string, issue_count bigint"
    )
    io.replace_table(cleaning.enrich_shipments(shipments, as_of), path, "shipment_year")
    return metrics


def json_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Cleaned shipments as one JSON object each (NULL fields omitted), also written as JSON lines."""
    clean = cleaning.clean_shipments(table(spark, data_dir, "shipments"))
    path = output_path or new_work_path(spark, "shipments_json")
    return io.export_json(clean, "shipment_id", path)


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned shipments delivered on or before promise."""
    return performance.on_time_rate(features(spark, data_dir))


def service_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which service level is most punctual: punctuality and transit time per stored level."""
    return performance.service_performance(features(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    return performance.busiest_routes(features(spark, data_dir), top_n)


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.worst_routes(features(spark, data_dir))


def top_routes_by_metric(spark: SparkSession, data_dir: str, metric: str = "on_time_rate",
                         top_n: int = 10) -> DataFrame:
    return performance.top_routes_by_metric(features(spark, data_dir), metric, top_n)


def performance_trend(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    return performance.performance_trend(features(spark, data_dir), period)


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.vehicle_utilization(features(spark, data_dir))


def weather_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    with_weather = cleaning.attach_weather(features(spark, data_dir), table(spark, data_dir, "weather"))
    return performance.weather_performance(with_weather)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.correlation_matrix(features(spark, data_dir))


def performance_tables(features_df: DataFrame, weather: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every section of the delivery performance report, as lazy DataFrames."""
    report = {
        "on_time_rate": performance.on_time_rate(features_df),
        "service_performance": performance.service_performance(features_df),
        "busiest_routes": performance.busiest_routes(features_df),
        "worst_routes": performance.worst_routes(features_df),
        "monthly_trend": performance.performance_trend(features_df, "month"),
        "vehicle_utilization": performance.vehicle_utilization(features_df),
    }
    if weather is not None:
        report["weather_impact"] = performance.weather_performance(cleaning.attach_weather(features_df, weather))
    return report


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery performance: overall rate, services, routes, months, vehicles and weather, by section."""
    return stack_sections(performance_tables(reuse(features(spark, data_dir)), table(spark, data_dir, "weather")))


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address spelling found in shipments, with the place that it means."""
    return cleaning.address_book(clean_shipments(spark, data_dir))
