"""Physical-plan properties: no Python evaluation, no Cartesian products, pruned scans, and
results that do not depend on how the input is partitioned."""

import pytest

from freightlens.operators import cleaning, performance, tracking
from freightlens.plans import business, delivery, operations, streams
from freightlens.sources import io

JOBS = [
    delivery.service_performance, delivery.route_context, delivery.worst_routes, delivery.weather_performance,
    business.cost_actions, business.customer_scaling, business.contract_report, business.carbon_actions,
    operations.tracking_timeline, operations.illegal_moves, operations.stop_sequence, operations.nearest_hub,
    operations.daily_demand, operations.demand_horizon, operations.driver_ranking, operations.compliance_report,
    streams.rolling_kpis, streams.stream_alerts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian_nodes(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{job.__name__} plans {node}"


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(delivery.service_performance(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "ReadSchema" in scan[0]
    assert "declared_value" not in scan[0] and "commodity_code" not in scan[0]


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    raw = spark.read.parquet(io.table_path(sf_dir, "shipments"))
    a = performance.service_performance(cleaning.enriched(raw))
    b = performance.service_performance(cleaning.enriched(raw.repartition(11, "customer_id")))
    def norm(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    assert norm(a) == norm(b)
    ev = spark.read.parquet(io.table_path(sf_dir, "tracking_events"))
    t1 = tracking.tracking_timeline(ev).select(*tracking.TIMELINE_COLUMNS)
    t2 = tracking.tracking_timeline(ev.repartition(13)).select(*tracking.TIMELINE_COLUMNS)
    assert norm(t1) == norm(t2)


def test_timeline_collapses_replays_before_shuffling(spark, sf_dir):
    plan = _plan(operations.tracking_timeline(spark, sf_dir)).split("== Initial Plan ==")[0]
    lines = plan.splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "event_id" in line)
    below = "\n".join(lines[first_exchange:])
    assert "Aggregate" in below   # partial de-duplication runs before the shuffle by event id


def test_timeline_with_a_huge_copy_group(spark):
    from tests.builders import frame, ts
    rows = [{"event_id": 7, "shipment_id": "A", "event_timestamp": ts(2025, 1, 1), "status": "At facility",
             "location_id": "F1", "elapsed_hours": 0.0}] * 3000
    rows.append({"event_id": 8, "shipment_id": "A", "event_timestamp": ts(2025, 1, 1, 2), "status": "In transit",
                 "location_id": "F2", "elapsed_hours": 2.0})
    out = tracking.tracking_timeline(frame(spark, "tracking_events", rows).repartition(8)).collect()
    assert sorted(r["event_id"] for r in out) == [7, 8]


def test_cleaning_limits_repeats_before_shuffling(spark, sf_dir):
    plan = _plan(delivery.clean_shipments(spark, sf_dir)).split("== Initial Plan ==")[0]
    lines = plan.splitlines()
    exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(shipment_id" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange:])   # map-side limit per shipment id


def test_cleaning_with_a_huge_copy_group(spark):
    from tests.builders import frame, shipment, ts
    rows = [shipment(shipment_id="HOT", weight=3.0)] * 3000 + [shipment(shipment_id="HOT", weight=4.0)]
    rows += [shipment(shipment_id="B", shipment_date=ts(2025, 1, 1))]
    out = cleaning.clean_shipments(frame(spark, "shipments", rows).repartition(8)).collect()
    assert sorted((r["shipment_id"], r["weight"]) for r in out) == [("B", 10.0), ("HOT", 4.0)]
