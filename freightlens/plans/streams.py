"""Jobs for the vehicle status monitor: decoding, trailing KPIs, windowed KPIs and alerts.

``stream_monitor`` and ``stream_alerts`` run the checkpointed stream over the recorded events to
their end, and return the content of its dashboard and alert stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.frames import attach_row
from freightlens.plans.common import table
from freightlens.session import new_work_path, reuse, use_utc
from freightlens.sources import io, schemas
from freightlens.streaming import monitor


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status records decoded into typed events with service level and delay."""
    return monitor.decode_status_events(table(spark, data_dir, "status_events")).select(*monitor.ENRICHED_COLUMNS)


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's service-level KPIs over the trailing five minutes."""
    return monitor.rolling_kpis(monitor.decode_status_events(table(spark, data_dir, "status_events")))


def recorded_events(data_dir: str) -> str:
    """A pattern for the recorded events: a stream takes a single file only if a pattern names it."""
    return f"{io.table_path(data_dir, 'status_events')}*"


def stream_monitor(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every 5-minute KPI window per service level, with baselines: the dashboard store after the run."""
    return monitored(spark, recorded_events(data_dir), output_dir)[0]


def stream_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """KPI windows clearly below their service's baseline, with alert messages: the alert store after the run."""
    return monitored(spark, recorded_events(data_dir), output_dir)[1]


def monitored(spark: SparkSession, source_path: str, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the monitor until all records under ``source_path`` are read; returns (dashboard rows, alert rows).

    The stream stores a window once its watermark has passed. Windows still open at the end of the run are added
    from a folder beside the stores, so a later run over more records, from the same checkpoint, stores each of
    them once when it closes.
    """
    use_utc(spark)
    out = output_dir or new_work_path(spark, "status_monitor")
    _, dashboard, alerts_path, _ = run_stream_monitor(spark, source_path, out)
    still_open = open_windows(spark, source_path, dashboard, f"{out}/open/{uuid.uuid4().hex}")
    return spark.read.parquet(dashboard).unionByName(still_open), spark.read.parquet(alerts_path).unionByName(monitor.alerts(still_open))


def open_windows(spark: SparkSession, source_path: str, dashboard: str, path: str) -> DataFrame:
    """The windows after the last one in the dashboard store, computed from the records since then and written to ``path``.

    All windows up to the last stored one are closed. Records are chosen by the time they came in, which may be as far
    before the event's own time as it may be after it.
    """
    records = spark.read.schema(schemas.STATUS_EVENTS).parquet(source_path)
    last = spark.read.parquet(dashboard).agg(F.max("timestamp").alias("last"))
    since = F.coalesce(last.scalar(), F.timestamp_seconds(F.lit(0)))
    length, lateness = (F.expr(f"INTERVAL {span}") for span in (monitor.WINDOW_LENGTH, monitor.LATENESS))
    recent = monitor.decode_status_events(records.where(F.col("ingest_time") >= since - length - lateness)).where(
        F.col("current_status_time") >= since - length)
    monitor.kpi_windows(monitor.unique_events(recent)).where(F.col("timestamp") > since).write.parquet(path)
    return spark.read.schema(schemas.DASHBOARD).parquet(path)


def run_stream_monitor(spark: SparkSession, source_path: str, output_dir: str | None = None, available_now: bool = True):
    """Run the monitor as a stream over status records stored as Parquet under ``source_path``.

    Returns (queries, dashboard path, alerts path, quarantine path). With ``available_now`` the queries have read all
    records and ended; else they go on. Outputs and checkpoints live under ``output_dir`` (by default a new folder in
    the session's shared work folder). Records that do not decode go to the quarantine store.
    """
    out = output_dir or new_work_path(spark, "status_monitor")
    raw = io.read_stream(spark, "parquet", schema=schemas.STATUS_EVENTS, path=source_path)
    dashboard, alerts_path, quarantine = f"{out}/dashboard", f"{out}/alerts", f"{out}/undecodable"
    queries = [monitor.start_monitor(spark, raw, dashboard, f"{out}/checkpoint", available_now=available_now),
               monitor.start_quarantine(raw, quarantine, f"{out}/checkpoint_undecodable", available_now)]
    while queries[0].isActive and not queries[0].lastProgress:
        time.sleep(0.2)
    if available_now:
        queries[0].awaitTermination()
    queries.append(monitor.start_alerts(spark, dashboard, alerts_path, f"{out}/checkpoint_alerts", available_now))
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries, dashboard, alerts_path, quarantine


def kpi_dashboard_history(spark: SparkSession, data_dir: str, restarts: int = 2, output_dir: str | None = None) -> DataFrame:
    """The dashboard store's rows after the monitor was stopped and restarted, with the run that delivered each.

    The time in which records came in is cut into equal parts, one for each run; a record on a cut belongs to the later
    part. Each run goes on from the checkpoint of the one before. Windows still open at the end count for the last run.
    """
    out = output_dir or new_work_path(spark, "monitor_history")
    source, deliveries, runs = f"{out}/records", f"{out}/deliveries", restarts + 1
    records = table(spark, data_dir, "status_events")
    came = F.unix_micros("ingest_time")
    span = attach_row(records, records.agg(F.min(came).alias("_first"), F.max(came).alias("_last")))
    part = F.least(F.lit(runs), F.coalesce(F.floor(F.try_divide((came - F.col("_first")) * runs, F.col("_last") - F.col("_first"))) + 1, F.lit(runs)))
    numbered = reuse(span.withColumn("_run", part).drop("_first", "_last"))
    for run in range(1, runs + 1):
        numbered.where(F.col("_run") == run).drop("_run").write.mode("append").parquet(source)
        _, dashboard, _, _ = run_stream_monitor(spark, source, f"{out}/monitor")
        files = spark.read.parquet(dashboard).select(F.col("_metadata.file_path").alias("file")).distinct()
        if run > 1:
            files = files.join(spark.read.parquet(deliveries), "file", "left_anti")
        files.write.parquet(f"{deliveries}/run={run}")
    delivered = spark.read.parquet(dashboard).withColumn("file", F.col("_metadata.file_path")).join(spark.read.parquet(deliveries), "file").drop("file")
    still_open = open_windows(spark, source, dashboard, f"{out}/open")
    return delivered.unionByName(still_open.withColumn("run", F.lit(runs)))


def vehicle_activity(spark: SparkSession, data_dir: str, max_gap_seconds: int = 1800, output_dir: str | None = None) -> DataFrame:
    """When each vehicle was reporting: the periods that the stream delivered, and those open at the end of the records."""
    return active_periods(spark, recorded_events(data_dir), max_gap_seconds, output_dir)


def active_periods(spark: SparkSession, source_path: str, max_gap_seconds: int = 1800, output_dir: str | None = None) -> DataFrame:
    """Stream all records under ``source_path`` into the store of finished periods, and return it with the open ones.

    A period is stored once no event can prolong it any more. A later run from the same folder goes on from there.
    Open periods consist of the events after their vehicle's last stored period.
    """
    use_utc(spark)
    out = output_dir or new_work_path(spark, "vehicle_activity")
    raw = io.read_stream(spark, "parquet", schema=schemas.STATUS_EVENTS, path=source_path)
    periods = monitor.activity_periods(monitor.watched_events(raw), max_gap_seconds)
    monitor.ensure_store(spark, f"{out}/periods", periods.schema)
    io.write_stream(periods, "append", "parquet", f"{out}/periods", f"{out}/checkpoint", True).awaitTermination()
    finished = spark.read.schema(periods.schema).parquet(f"{out}/periods")
    records = spark.read.schema(schemas.STATUS_EVENTS).parquet(source_path)
    last = finished.groupBy("vehicle_id").agg(F.max("ended_at").alias("_last"))
    rest = monitor.unique_events(monitor.decode_status_events(records)).join(last, "vehicle_id", "left").where(
        F.col("_last").isNull() | (F.col("current_status_time") > F.col("_last")))
    return finished.unionByName(monitor.activity_periods(rest, max_gap_seconds))
