"""The streaming monitor against its batch form, also when it is stopped and started again."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from freightlens.plans import streams
from freightlens.sources import io, schemas
from freightlens.streaming import monitor
from tests.builders import ts


def rows(df):
    return sorted(map(tuple, df.collect()))


def in_parts(spark, sf_dir, source, parts=2):
    """Append the recorded events to ``source`` part by part, as they came in."""
    records = spark.read.parquet(io.table_path(sf_dir, "status_events"))
    cuts = records.selectExpr(f"percentile(unix_micros(ingest_time), array({', '.join(str(i / parts) for i in range(parts + 1))}))").first()[0]
    for n, (low, high) in enumerate(zip(cuts, cuts[1:])):
        top = "<=" if n == parts - 1 else "<"
        records.where(f"unix_micros(ingest_time) >= {low} AND unix_micros(ingest_time) {top} {high}").coalesce(1).write.mode("append").parquet(source)
        yield


def test_every_window_is_stored_once_also_after_restarts(spark, sf_dir, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "monitor")
    for _ in in_parts(spark, sf_dir, source):
        dashboard, raised = streams.monitored(spark, source, out)
        records = spark.read.parquet(source)
        seen = monitor.unique_events(monitor.decode_status_events(records))
        want = {(r.timestamp, r.service_level): r for r in monitor.kpi_windows(seen).collect()}
        got = dashboard.collect()
        assert len(got) == len(want)
        for r in got:
            assert tuple(r)[2:] == pytest.approx(tuple(want[r.timestamp, r.service_level])[2:])
        assert {(r.timestamp, r.service_level): r.alert_message for r in raised.collect()} == {
            (r.timestamp, r.service_level): r.alert_message for r in monitor.alerts(dashboard).collect()}
        stored = spark.read.parquet(f"{out}/dashboard")
        assert stored.columns == schemas.DASHBOARD.names and 0 < stored.count() < len(want)
        assert spark.read.parquet(f"{out}/undecodable").count() == records.count() - monitor.decode_status_events(records).count()
    before = rows(stored)
    streams.monitored(spark, source, out)
    assert rows(spark.read.parquet(f"{out}/dashboard")) == before


def test_an_empty_dashboard_has_its_columns(spark, tmp_path):
    for _ in range(2):
        monitor.ensure_store(spark, str(tmp_path / "new"), schemas.DASHBOARD)
        assert spark.read.parquet(str(tmp_path / "new")).columns == monitor.KPI_COLUMNS and len(monitor.KPI_COLUMNS) == 8


def test_history_names_the_run_that_delivered_each_window(spark, sf_dir):
    got = streams.kpi_dashboard_history(spark, sf_dir).collect()
    want = {(r.timestamp, r.service_level): r for r in streams.stream_monitor(spark, sf_dir).collect()}
    assert Counter((r.timestamp, r.service_level) for r in got) == Counter(want.keys())
    assert all(tuple(r)[2:8] == pytest.approx(tuple(want[r.timestamp, r.service_level])[2:]) for r in got)
    assert {r.run for r in got} == {1, 2, 3}
    records = spark.read.parquet(io.table_path(sf_dir, "status_events"))
    first, last = records.agg(F.min("ingest_time"), F.max("ingest_time")).first()
    for run in (1, 2):
        seen = monitor.decode_status_events(records.where(F.col("ingest_time") < F.lit(first + run * (last - first) / 3)))
        latest = seen.agg(F.max("current_status_time")).first()[0]
        assert max(r.timestamp for r in got if r.run == run) <= latest - timedelta(hours=2)


def periods_by_hand(events, gap):
    """Sort each vehicle's events and cut where the gap is too long."""
    out, by_vehicle = [], {}
    for r in events:
        by_vehicle.setdefault(r.vehicle_id, []).append((r.current_status_time, r.is_delayed))
    for vehicle, seen in by_vehicle.items():
        seen.sort()
        start = 0
        for i in range(1, len(seen) + 1):
            if i == len(seen) or (seen[i][0] - seen[i - 1][0]).total_seconds() > gap:
                out.append((vehicle, seen[start][0], seen[i - 1][0], i - start, sum(d for _, d in seen[start:i])))
                start = i
    return sorted(out)


def test_activity_periods_of_stream_and_batch_agree(spark, sf_dir, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "activity")
    for _ in in_parts(spark, sf_dir, source, 3):
        got = rows(streams.active_periods(spark, source, 1800, out))
        events = monitor.unique_events(monitor.decode_status_events(spark.read.parquet(source)))
        assert got == periods_by_hand(events.collect(), 1800)
    assert spark.read.parquet(f"{out}/periods").count() > 0
    assert rows(streams.vehicle_activity(spark, sf_dir)) == got


def test_a_gap_of_exactly_the_limit_does_not_end_a_period(spark, tmp_path):
    times = [ts(2025, 12, 1, 8), ts(2025, 12, 1, 8, 30), ts(2025, 12, 1, 9, 0, 0, 1), ts(2025, 12, 2, 9)]
    text = [t.strftime("%Y-%m-%dT%H:%M:%S.%fZ") for t in times]
    records = [(0, i, times[0], "V", f'{{"vehicle_id": "V", "current_status_time": "{t}", "expected_status_time": "{t}"}}') for i, t in enumerate(text)]
    source = str(tmp_path / "source")
    spark.createDataFrame(records, schemas.STATUS_EVENTS).write.parquet(source)
    batch = monitor.activity_periods(monitor.decode_status_events(spark.read.parquet(source)))
    stream = streams.active_periods(spark, source, 1800, str(tmp_path / "out"))
    assert [r.event_count for r in batch.orderBy("started_at").collect()] == [2, 1, 1]
    assert rows(stream) == rows(batch) and spark.read.parquet(str(tmp_path / "out/periods")).count() == 2
