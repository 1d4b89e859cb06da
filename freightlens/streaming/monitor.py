"""Vehicle status monitoring: decode bus records, per-service KPIs, baselines and alerts.

The same column expressions serve the batch form (``rolling_kpis``, ``kpi_windows``) and the
Structured Streaming query (``start_monitor``):

- ``decode_status_events`` parses the JSON payload under a declared schema; records that do not
  decode are dropped from the event flow (and can be kept aside with ``undecodable_records``).
- ``rolling_kpis`` gives each event its service's KPIs over the trailing five minutes. Only three
  service levels exist, so a window keyed by service alone would put a third of all events in
  one task. Instead events are first reduced to per-(service, second) counts; the trailing sums
  run over those counts in hour-long buckets (each bucket also sees the last five minutes of the
  previous hour), and the result is joined back to the events.
- ``kpi_windows`` is the 5-minute window sliding by 1 minute that the stream maintains with a
  watermark; the dashboard receives each window once the watermark has passed it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens import params
from freightlens.functions.columns import fixed1, lookup
from freightlens.functions.frames import join_small
from freightlens.session import reuse
from freightlens.sources import io
from freightlens.sources.schemas import DASHBOARD, STATUS_PAYLOAD

ENRICHED_COLUMNS = [
    "kafka_partition", "kafka_offset", "vehicle_id", "service_level_id", "service_level",
    "current_status_time", "expected_status_time", "current_delay", "is_delayed",
]
KPI_COLUMNS = [
    "timestamp", "service_level", "on_time_percentage", "baseline_on_time", "avg_delay", "baseline_avg_delay",
    "delayed_count", "total_shipments",
]
ALERT_COLUMNS = [
    "timestamp", "service_level", "on_time_percentage", "baseline_on_time", "avg_delay", "baseline_avg_delay",
    "alert_message",
]
TRAILING_SECONDS = 300
BUCKET_SECONDS = 3600
WINDOW_LENGTH = "5 minutes"
LATENESS = "2 hours"


def _decoded(raw: DataFrame) -> DataFrame:
    msg = F.from_json(F.col("payload"), STATUS_PAYLOAD, {"mode": "PERMISSIVE"})
    return raw.withColumn("_m", msg).withColumns(
        {
            "vehicle_id": F.col("_m.vehicle_id"),
            "service_level_id": F.col("_m.service_level_id"),
            "current_status_time": F.col("_m.current_status_time").try_cast("timestamp"),
            "expected_status_time": F.col("_m.expected_status_time").try_cast("timestamp"),
        }
    )


def _decodes(df: DataFrame):
    return (
        F.col("vehicle_id").isNotNull()
        & F.col("current_status_time").isNotNull()
        & F.col("expected_status_time").isNotNull()
    )


def decode_status_events(raw: DataFrame, service_levels: Mapping[str, str] = params.SERVICE_LEVEL_IDS) -> DataFrame:
    """Typed status events with service level, delay in hours and a delayed flag (> 1 hour)."""
    levels = F.create_map(*[x for k, v in service_levels.items() for x in (F.lit(k), F.lit(v))])
    d = _decoded(raw).filter(_decodes(raw))
    delay = (F.unix_timestamp("current_status_time") - F.unix_timestamp("expected_status_time")) / F.lit(3600.0)
    return d.withColumns(
        {
            "service_level": F.try_element_at(levels, F.col("service_level_id")),
            "current_delay": delay,
        }
    ).withColumn("is_delayed", F.when(F.col("current_delay") > 1, F.lit(1)).otherwise(F.lit(0)))


def undecodable_records(raw: DataFrame) -> DataFrame:
    """Raw records whose payload does not decode into a complete status event."""
    return _decoded(raw).filter(~F.coalesce(_decodes(raw), F.lit(False))).select(*raw.columns)


def rolling_kpis(events: DataFrame, trailing_seconds: int = TRAILING_SECONDS) -> DataFrame:
    """Per event, its service level's KPIs over events with seconds in [t - trailing, t]."""
    # Events are read twice (per-second counts, then the join back); decode and project them once.
    ev = reuse(events.filter(F.col("service_level").isNotNull()).select(
        "kafka_partition", "kafka_offset", "service_level", "current_status_time", "is_delayed", "current_delay",
        F.unix_timestamp("current_status_time").alias("_sec"),
    ))
    per_second = ev.groupBy("service_level", "_sec").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_delayed").alias("_d"), F.sum("current_delay").alias("_s")
    )
    bucket = F.floor(F.col("_sec") / BUCKET_SECONDS)
    own = per_second.withColumns({"_bucket": bucket, "_lookback": F.lit(False)})
    spill = per_second.filter(F.col("_sec") % BUCKET_SECONDS >= BUCKET_SECONDS - trailing_seconds).withColumns(
        {"_bucket": bucket + 1, "_lookback": F.lit(True)}
    )
    frame = Window.partitionBy("service_level", "_bucket").orderBy("_sec").rangeBetween(-trailing_seconds, 0)
    trailing = (
        own.unionByName(spill)
        .withColumns(
            {
                "delayed_count": F.sum("_d").over(frame),
                "total_shipments": F.sum("_n").over(frame),
                "_delay_sum": F.sum("_s").over(frame),
            }
        )
        .filter(~F.col("_lookback"))
        .select(
            "service_level", "_sec", "delayed_count", "total_shipments",
            (1 - F.col("delayed_count") / F.col("total_shipments")).alias("on_time_percentage"),
            (F.col("_delay_sum") / F.col("total_shipments")).alias("avg_delay"),
        )
    )
    # Events of a burst second share one key; the per-second side is size-checked before broadcasting.
    return join_small(ev, trailing, ["service_level", "_sec"], "inner").select(
        "kafka_partition", "kafka_offset", "service_level", "current_status_time",
        F.col("delayed_count").cast("bigint"), F.col("total_shipments").cast("bigint"),
        "on_time_percentage", "avg_delay",
    )


def with_baselines(kpis: DataFrame, baselines: Mapping[str, tuple[float, float]] = params.KPI_BASELINES) -> DataFrame:
    on_time = {k: v[0] for k, v in baselines.items()}
    delay = {k: v[1] for k, v in baselines.items()}
    return kpis.withColumns(
        {
            "baseline_on_time": lookup("service_level", on_time),
            "baseline_avg_delay": lookup("service_level", delay),
        }
    )


def kpi_windows(events: DataFrame, baselines: Mapping[str, tuple[float, float]] = params.KPI_BASELINES,
                length: str = WINDOW_LENGTH, slide: str = "1 minute") -> DataFrame:
    """KPIs per service level and sliding window, stamped with the window end, plus baselines."""
    grouped = events.filter(F.col("service_level").isNotNull()).groupBy(
        F.window("current_status_time", length, slide).alias("w"), "service_level"
    ).agg(F.sum("is_delayed").alias("_d"), F.count(F.lit(1)).alias("_n"), F.avg("current_delay").alias("avg_delay"))
    kpis = grouped.select(
        F.col("w.end").alias("timestamp"),
        "service_level",
        (1 - F.col("_d") / F.col("_n")).alias("on_time_percentage"),
        "avg_delay",
        F.col("_d").cast("int").alias("delayed_count"),
        F.col("_n").cast("int").alias("total_shipments"),
    )
    return with_baselines(kpis, baselines).select(*KPI_COLUMNS)


def unique_events(events: DataFrame) -> DataFrame:
    """Redelivered messages (identical payload) count once.

    Keys include the event time, which identical payloads share, so a stream with a watermark
    can evict de-duplication state once the watermark passes.
    """
    return events.dropDuplicates(["payload", "current_status_time"])


def alerts(kpis: DataFrame, on_time_margin: float = 0.1, delay_margin: float = 0.5) -> DataFrame:
    """KPI rows clearly below their service's baseline, with a readable message."""
    breach = (F.col("on_time_percentage") < F.col("baseline_on_time") - on_time_margin) | (
        F.col("avg_delay") > F.col("baseline_avg_delay") + delay_margin
    )
    message = F.concat(
        F.lit("Service "), F.col("service_level"), F.lit(": on-time "), fixed1(F.col("on_time_percentage") * 100),
        F.lit("% (baseline "), fixed1(F.col("baseline_on_time") * 100), F.lit("%), average delay "),
        fixed1("avg_delay"), F.lit(" h (baseline "), fixed1("baseline_avg_delay"), F.lit(" h)"),
    )
    return kpis.filter(F.coalesce(breach, F.lit(False))).withColumn("alert_message", message).select(*ALERT_COLUMNS)


def activity_periods(events: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Periods in which each vehicle kept reporting; a silence longer than ``max_gap_seconds`` ends one."""
    session = F.session_window("current_status_time", f"{max_gap_seconds} seconds")
    return events.groupBy(session.alias("w"), "vehicle_id").agg(
        F.min("current_status_time").alias("started_at"), F.max("current_status_time").alias("ended_at"),
        F.count(F.lit(1)).alias("event_count"), F.sum("is_delayed").cast("bigint").alias("delayed_count"),
    ).select("vehicle_id", "started_at", "ended_at", "event_count", "delayed_count")


def ensure_store(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the store at ``path`` empty, with its columns, if there is none yet."""
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], schema).write.parquet(path)


def watched_events(raw_stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Decoded events of a stream, each payload once, for events at most ``lateness`` behind the latest one."""
    return unique_events(decode_status_events(raw_stream).withWatermark("current_status_time", lateness))


def start_monitor(spark: SparkSession, raw_stream: DataFrame, dashboard_path: str, checkpoint_path: str,
                  baselines: Mapping[str, tuple[float, float]] = params.KPI_BASELINES, available_now: bool = False):
    """Append the KPI windows of a stream of raw status records to the dashboard store as they close.

    The store keeps a log of the files that belong to it, so a restart from the checkpoint neither loses nor repeats
    windows, and any Spark reader of the folder sees exactly its rows.
    """
    ensure_store(spark, dashboard_path, DASHBOARD)
    return io.write_stream(kpi_windows(watched_events(raw_stream), baselines), "append", "parquet", dashboard_path, checkpoint_path, available_now)


def start_alerts(spark: SparkSession, dashboard_path: str, alerts_path: str, checkpoint_path: str, available_now: bool = False):
    """Append an alert for each window in the dashboard store that breaks its baseline.

    Start it once the monitor has stored its first batch; from then on the store's log says which files count.
    """
    windows = io.read_stream(spark, "parquet", schema=DASHBOARD, path=dashboard_path)
    return io.write_stream(alerts(windows), "append", "parquet", alerts_path, checkpoint_path, available_now)


def start_quarantine(raw_stream: DataFrame, path: str, checkpoint_path: str, available_now: bool = False):
    """Keep the records whose payload does not decode for inspection, instead of failing or losing them."""
    return io.write_stream(undecodable_records(raw_stream), "append", "parquet", path, checkpoint_path, available_now)
