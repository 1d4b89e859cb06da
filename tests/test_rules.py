"""Business rules on hand-built rows: thresholds, NULLs, ties and the worked examples of each rule."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from freightlens.operators import (
    cleaning, compliance, cost, demand, fleet, performance, quality, tracking,
)
from freightlens.streaming import monitor
from freightlens.sources import schemas
from tests.builders import frame, shipment, ts


def rows(df, order=None):
    return [r.asDict() for r in (df.orderBy(*order) if order else df).collect()]


def test_clean_keeps_latest_correction_and_fills_basics(spark):
    raw = frame(spark, "shipments", [
        shipment(shipment_id="A", weight=5.0, delivery_date=ts(2025, 3, 4)),
        shipment(shipment_id="A", weight=7.0, delivery_date=ts(2025, 3, 5)),   # later correction wins
        shipment(shipment_id="A", weight=None, delivery_date=None),
        shipment(shipment_id="B", weight=None, customer_id=None, shipment_date=None, dimensions=None),
    ])
    out = {r["shipment_id"]: r for r in rows(cleaning.clean_shipments(raw))}
    assert out["A"]["weight"] == 7.0
    assert out["B"]["weight"] == 0.0 and out["B"]["customer_id"] == "UNKNOWN" and out["B"]["dimensions"] == "0x0x0"
    assert out["B"]["shipment_date"].replace(tzinfo=None) == ts(2026, 1, 1).replace(tzinfo=None)


def test_features_parse_addresses_and_flags(spark):
    raw = frame(spark, "shipments", [
        shipment(shipment_id="A", origin_address="  São Paulo ,SP,  BRA ", destination_address="Solo",
                 service_level="Express Saver", delivery_date=ts(2025, 3, 3, 10), promised_delivery_date=ts(2025, 3, 3, 10),
                 distance_miles=None, length=12.0, width=12.0, height=12.0, vehicle_max_volume=0.0),
    ])
    r = rows(cleaning.shipment_features(raw))[0]
    assert (r["origin_city"], r["origin_state"], r["origin_country"]) == ("São Paulo", "SP", "BRA")
    assert (r["destination_city"], r["destination_state"]) == ("Solo", None)
    assert (r["is_express"], r["is_priority"], r["is_standard"]) == (1, 0, 0)
    assert r["transit_time_hours"] == 2.0 and r["is_on_time"] == 1 and r["delivery_delay_hours"] == 0.0
    assert r["distance_bin"] == "International"
    assert r["volume_cubic_feet"] == 1.0 and r["volume_utilization"] is None
    assert r["shipment_day_of_week"] == 2  # 2025-03-03 is a Monday; Sunday is 1


def test_tariff_example(spark):
    raw = frame(spark, "shipments", [shipment(service_level="Express", distance_miles=100.0, weight=20.0,
                                              weather_condition="Snow")])
    r = rows(cost.shipment_costs(cleaning.enriched(raw)))[0]
    assert r["total_cost"] == pytest.approx(37.2)
    assert (r["service_cost"], r["weather_cost"], r["weight_cost"]) == (10.0, 7.0, pytest.approx(0.2))


def test_tariff_null_distance_gives_null_total(spark):
    raw = frame(spark, "shipments", [shipment(distance_miles=None)])
    assert rows(cost.shipment_costs(cleaning.enriched(raw)))[0]["total_cost"] is None


def test_driver_score_example_and_rank_ties(spark):
    trips = frame(spark, "trips", [
        {"trip_id": 1, "driver_id": "d1", "hard_brakes": 5, "hard_accels": 5, "speeding_events": 2,
         "route_efficiency": 1.0, "idle_time": 30.0, "delivery_time_vs_estimate": 0.0, "trip_start": ts(2025, 1, 1)},
        {"trip_id": 2, "driver_id": "d1", "hard_brakes": 5, "hard_accels": 5, "speeding_events": 3,
         "route_efficiency": 1.0, "idle_time": 30.0, "delivery_time_vs_estimate": 0.0, "trip_start": ts(2025, 1, 2)},
        {"trip_id": 2, "driver_id": "d1", "hard_brakes": 5, "hard_accels": 5, "speeding_events": 3,   # replay
         "route_efficiency": 1.0, "idle_time": 30.0, "delivery_time_vs_estimate": 0.0, "trip_start": ts(2025, 1, 2)},
        {"trip_id": 3, "driver_id": "d2", "hard_brakes": 5, "hard_accels": 5, "speeding_events": 2,
         "route_efficiency": 1.0, "idle_time": 30.0, "delivery_time_vs_estimate": 0.0, "trip_start": ts(2025, 1, 1)},
        {"trip_id": 4, "driver_id": "d2", "hard_brakes": 5, "hard_accels": 5, "speeding_events": 3,
         "route_efficiency": 1.0, "idle_time": 30.0, "delivery_time_vs_estimate": 0.0, "trip_start": ts(2025, 1, 2)},
        {"trip_id": 5, "driver_id": "d3", "hard_brakes": 0, "hard_accels": 0, "speeding_events": 0,
         "route_efficiency": 1.0, "idle_time": 0.0, "delivery_time_vs_estimate": None, "trip_start": ts(2025, 1, 1)},
    ])
    out = {r["driver_id"]: r for r in rows(fleet.driver_ranking(trips))}
    assert out["d1"]["safety_score"] == pytest.approx(0.5)
    assert out["d1"]["efficiency_score"] == pytest.approx(0.85)
    assert out["d1"]["composite_score"] == pytest.approx(0.64)
    assert out["d1"]["rank"] == out["d2"]["rank"] == 1   # ties share a rank
    assert out["d3"]["composite_score"] is None and out["d3"]["rank"] == 3   # NULL ranks last, after a gap


def test_hours_of_service_weekly_limit_example(spark):
    trips = frame(spark, "trips", [
        {"trip_id": i, "driver_id": "d", "trip_start": ts(2025, 1, 1 + i, 6), "trip_end": ts(2025, 1, 1 + i, 17)}
        for i in range(6)
    ])
    out = rows(fleet.hours_of_service(trips), ["log_date"])
    assert [r["violation"] for r in out] == [None] * 5 + ["weekly_limit"]
    assert out[-1]["weekly_drive_hours"] == pytest.approx(66.0)


def test_weight_and_hazmat_rules(spark):
    raw = frame(spark, "shipments", [
        shipment(shipment_id="heavy", weight=2100.9, vehicle_max_weight=2000.0),
        shipment(shipment_id="limitless", weight=2100.9, vehicle_max_weight=None),
        shipment(shipment_id="h1", hazmat_class="3", vehicle_type="Small Van", route="interstate"),
        shipment(shipment_id="h2", hazmat_class="3", vehicle_type="Large Truck", route="tunnel"),
        shipment(shipment_id="h3", hazmat_class="3", vehicle_type="Large Truck", route=None),
        shipment(shipment_id="h4", hazmat_class="9", vehicle_type="Small Van", route="tunnel"),
        shipment(shipment_id="h5", hazmat_class="6.1", vehicle_type="Small Van", route="tunnel"),
    ])
    clean = cleaning.clean_shipments(raw)
    w = rows(compliance.weight_violations(clean))
    assert [(r["shipment_id"], r["excess_lb"], r["weight_violation"]) for r in w] == [("heavy", 100, "overweight by 100 lb")]
    hz = {r["shipment_id"]: r["hazmat_violation"] for r in rows(compliance.hazmat_violations(clean, compliance.default_hazmat_rules(spark)))}
    assert hz == {"h1": "vehicle_not_allowed", "h2": "route_not_allowed", "h3": "route_not_allowed", "h4": None, "h5": None}


def _status(spark, events):
    payload = '{{"vehicle_id":"V{i}","service_level_id":"SL-1","current_status_time":"{c}","expected_status_time":"{e}"}}'
    raw = [(0, i, ts(2025, 12, 1), f"V{i}", payload.format(i=i, c=c, e=e)) for i, (c, e) in enumerate(events)]
    return spark.createDataFrame(raw, schemas.STATUS_EVENTS)


def test_rolling_kpis_trailing_frame_example(spark):
    raw = _status(spark, [
        ("2025-12-01T00:00:00Z", "2025-11-30T22:00:00Z"),     # 2 h late: delayed
        ("2025-12-01T00:05:00Z", "2025-12-01T00:05:00Z"),     # 300 s later
        ("2025-12-01T00:05:01Z", "2025-12-01T00:05:01Z"),     # 301 s later
    ])
    out = rows(monitor.rolling_kpis(monitor.decode_status_events(raw)), ["kafka_offset"])
    assert [r["total_shipments"] for r in out] == [1, 2, 2]
    assert [r["delayed_count"] for r in out] == [1, 1, 0]


def test_rolling_kpis_across_bucket_edge(spark):
    # Events either side of an hour boundary still see each other within five minutes.
    raw = _status(spark, [("2025-12-01T00:58:00Z", "2025-12-01T00:58:00Z"), ("2025-12-01T01:02:00Z", "2025-12-01T01:02:00Z")])
    out = rows(monitor.rolling_kpis(monitor.decode_status_events(raw)), ["kafka_offset"])
    assert [r["total_shipments"] for r in out] == [1, 2]


def test_status_decoding_drops_bad_records(spark):
    bad = [(0, 1, ts(2025, 12, 1), "k", '{"vehicle_id":"V1","current_status_time":"2025-12-01T00:00:00Z"'),   # truncated
           (0, 2, ts(2025, 12, 1), "k", None),
           (0, 3, ts(2025, 12, 1), "k", '{"expected_status_time":"2025-12-01T00:00:00Z","current_status_time":"2025-12-01T01:00:00Z","vehicle_id":"V3","service_level_id":"SL-9","extra":"x"}')]
    raw = spark.createDataFrame(bad, schemas.STATUS_EVENTS)
    out = rows(monitor.decode_status_events(raw))
    assert [(r["kafka_offset"], r["service_level"], r["current_delay"], r["is_delayed"]) for r in out] == [(3, None, 1.0, 0)]
    assert monitor.undecodable_records(raw).count() == 2


def test_alert_message_format(spark):
    kpis = spark.createDataFrame(
        [(ts(2025, 12, 1), "Express", 0.87, 0.95, 0.25, 0.5, 1, 8)],
        "timestamp timestamp, service_level string, on_time_percentage double, baseline_on_time double, "
        "avg_delay double, baseline_avg_delay double, delayed_count int, total_shipments int",
    )
    msg = rows(monitor.alerts(kpis))
    assert msg == []
    kpis2 = kpis.withColumn("on_time_percentage", F.lit(0.8))
    (r,) = rows(monitor.alerts(kpis2))
    assert r["alert_message"] == "Service Express: on-time 80.0% (baseline 95.0%), average delay 0.3 h (baseline 0.5 h)"


def test_tracking_replays_and_regressions(spark):
    ev = frame(spark, "tracking_events", [
        {"event_id": 1, "shipment_id": "A", "event_timestamp": ts(2025, 1, 1, 0), "status": "At facility", "location_id": "F1", "elapsed_hours": 0.0},
        {"event_id": 2, "shipment_id": "A", "event_timestamp": ts(2025, 1, 1, 5), "status": "Out for delivery", "location_id": "F1", "elapsed_hours": 5.0},
        {"event_id": 2, "shipment_id": "A", "event_timestamp": ts(2025, 1, 1, 5), "status": "Out for delivery", "location_id": "F1", "elapsed_hours": 5.0},
        {"event_id": 3, "shipment_id": "A", "event_timestamp": ts(2025, 1, 2, 5), "status": "In transit", "location_id": "F2", "elapsed_hours": 29.0},
        {"event_id": 4, "shipment_id": "A", "event_timestamp": ts(2025, 1, 3, 5, 0, 1), "status": "IN TRANSIT", "location_id": "F2", "elapsed_hours": 53.0},
    ])
    tl = rows(tracking.tracking_timeline(ev), ["event_id"])
    assert [r["event_id"] for r in tl] == [1, 2, 3, 4]
    assert tl[2]["prev_status"] == "Out for delivery" and tl[2]["time_since_last_event"] == 24.0
    timeline = tracking.tracking_timeline(ev)
    assert [r["event_id"] for r in rows(tracking.tracking_stalls(timeline))] == [4]   # exactly 24 h is no stall
    assert [r["event_id"] for r in rows(tracking.status_regressions(timeline))] == [3]
    eta = rows(tracking.delivery_eta(ev))[0]
    assert (eta["status"], eta["eta_min_hours"], eta["eta_max_hours"], eta["estimated_hours_remaining"]) == ("IN TRANSIT", 24.0, 72.0, 48.0)


def test_quality_counts_repeats_and_ranges(spark):
    raw = frame(spark, "shipments", [
        shipment(shipment_id="A", weight=1000.0, distance_miles=0.0),
        shipment(shipment_id="A", weight=1000.1, distance_miles=-1.0),
        shipment(shipment_id="B", weight=None, customer_id=None, distance_miles=10001.0),
    ])
    got = {(r["check_type"], r["check_parameter"]): r["issue_count"] for r in rows(quality.quality_metrics(raw))}
    assert got == {("null_check", "shipment_id"): 0, ("null_check", "customer_id"): 1, ("null_check", "weight"): 1,
                   ("null_check", "shipment_date"): 0, ("value_range", "weight"): 1,
                   ("value_range", "distance_miles"): 2, ("duplicate_check", "shipment_id"): 1}


def test_schema_check_reorder_is_loose_not_strict(spark):
    raw = frame(spark, "shipments", [shipment()])
    reordered = raw.select(*reversed(raw.columns))
    r = rows(quality.schema_check(reordered, schemas.SHIPMENTS))[0]
    assert (r["strict_match"], r["loose_match"], r["missing_fields"], r["extra_fields"]) == (False, True, [], [])
    retyped = raw.withColumn("weight", F.col("weight").cast("string"))
    r = rows(quality.schema_check(retyped, schemas.SHIPMENTS))[0]
    assert r["missing_fields"] == ["weight:double"] and r["extra_fields"] == ["weight:string"]


def test_correlation_is_symmetric_and_null_when_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    out = {(r["column_a"], r["column_b"]): r["correlation"] for r in rows(performance.correlation_matrix(df, ["a", "b", "c"]))}
    assert out[("a", "b")] == pytest.approx(out[("b", "a")]) and out[("a", "a")] == 1.0
    assert out[("a", "c")] is None and out[("c", "c")] is None


def test_demand_calendar_is_gap_free(spark):
    raw = frame(spark, "shipments", [
        shipment(shipment_id="1", origin_region="N", shipment_date=ts(2025, 1, 1, 10)),
        shipment(shipment_id="2", origin_region="N", shipment_date=ts(2025, 1, 4, 10)),
        shipment(shipment_id="3", origin_region="S", shipment_date=ts(2025, 1, 2, 10)),
        shipment(shipment_id="4", origin_region="S", shipment_date=ts(1900, 1, 1)),   # placeholder date left out
    ])
    daily = demand.daily_demand(cleaning.clean_shipments(raw))
    got = {(r["origin_region"], r["day"]): r["daily_shipments"] for r in rows(daily)}
    assert len(got) == 8 and got[("N", date(2025, 1, 2))] == 0 and got[("S", date(2025, 1, 2))] == 1
    lags = {(r["origin_region"], r["day"]): r["shipments_lag_1"] for r in rows(demand.demand_lags(daily))}
    assert lags[("N", date(2025, 1, 2))] == 1 and lags[("N", date(2025, 1, 1))] == 0
    horizon = rows(demand.demand_horizon(daily, 3), ["origin_region", "day"])
    assert [r["day"] for r in horizon[:3]] == [date(2025, 1, 5), date(2025, 1, 6), date(2025, 1, 7)]
    assert horizon[0]["shipments_lag_1"] == 1.0 and horizon[1]["shipments_lag_1"] == pytest.approx(0.5)


def test_approximate_cost_percentiles_within_rank_error(spark, sf_dir):
    from freightlens.plans import business

    approx = {r["service_level"]: r for r in business.cost_quantiles_approx(spark, sf_dir).collect()}
    costs = business.shipment_costs(spark, sf_dir).filter(F.col("total_cost").isNotNull()).collect()
    groups = {}
    for r in costs:
        groups.setdefault(r["service_level"], []).append(r["total_cost"])
    assert set(groups) == set(approx)
    for level, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[level]
        assert row["n"] == n
        previous = -math.inf
        for p in (0.25, 0.5, 0.75, 0.9, 0.99):
            v = row[f"p{int(round(p * 100))}"]
            assert v in values and v >= previous
            previous = v
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]   # any rank among equal values
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_hours_of_service_daily_limit_and_rest(spark):
    trips = frame(spark, "trips", [
        {"trip_id": 1, "driver_id": "d", "trip_start": ts(2025, 1, 1, 6), "trip_end": ts(2025, 1, 1, 18)},       # 12 h
        {"trip_id": 2, "driver_id": "d", "trip_start": ts(2025, 1, 2, 3), "trip_end": ts(2025, 1, 2, 8)},        # 9 h rest
        {"trip_id": 3, "driver_id": "d", "trip_start": ts(2025, 1, 3, 8), "trip_end": None},                      # no end
        {"trip_id": 4, "driver_id": "e", "trip_start": ts(2025, 1, 1, 6), "trip_end": ts(2025, 1, 1, 17)},       # exactly 11 h
    ])
    out = {(r["driver_id"], r["log_date"].day): r for r in rows(fleet.hours_of_service(trips))}
    assert out[("d", 1)]["violation"] == "daily_limit"
    assert out[("d", 2)]["violation"] == "insufficient_rest"
    assert out[("d", 3)]["drive_end_time"] is None and out[("d", 3)]["daily_drive_hours"] is None
    assert out[("e", 1)]["violation"] is None


def test_trade_rules(spark):
    raw = frame(spark, "shipments", [
        shipment(shipment_id="lic", origin_address="A, AA, USA", destination_address="B, BB, JPN", has_export_license=None),
        shipment(shipment_id="held", origin_address="A, AA, USA", destination_address="B, BB, JPN", has_export_license=True),
        shipment(shipment_id="bad", origin_address="A, AA, USA", destination_address="B, BB, MEX", commodity_code="9301.10"),
        shipment(shipment_id="norule", origin_address="A, AA, FRA", destination_address="B, BB, ESP", commodity_code="9301.10"),
        shipment(shipment_id="domestic", origin_address="A, AA, USA", destination_address="B, BB, USA"),
    ])
    got = {r["shipment_id"]: (r["export_violation"], r["import_violation"])
           for r in rows(compliance.trade_violations(cleaning.enriched(raw), compliance.default_trade_rules(spark)))}
    assert got == {"lic": (True, False), "held": (False, False), "bad": (False, True), "norule": (False, False)}


def test_contract_discount_thresholds(spark):
    from freightlens.operators import customers

    ships = [shipment(shipment_id=f"a{i}", customer_id="A", service_level="Express",
                      delivery_date=ts(2025, 3, 4), promised_delivery_date=ts(2025, 3, 5 if i < 9 else 3))
             for i in range(10)]                                            # on-time exactly 0.9
    ships += [shipment(shipment_id=f"b{i}", customer_id="B", service_level="Express" if i < 7 else "Standard",
                       delivery_date=ts(2025, 3, 4), promised_delivery_date=ts(2025, 3, 5)) for i in range(10)]  # usage 0.7
    f = cleaning.enriched(frame(spark, "shipments", ships))
    contracts = frame(spark, "contracts", [
        {"contract_id": "KA", "customer_id": "A", "min_shipments": 10, "target_discount": 0.1, "preferred_service": "Express",
         "start_date": date(2025, 1, 1), "end_date": date(2025, 12, 31)},
        {"contract_id": "KB", "customer_id": "B", "min_shipments": 10, "target_discount": 0.2, "preferred_service": "Express",
         "start_date": date(2025, 1, 1), "end_date": date(2025, 12, 31)},
        {"contract_id": "KC", "customer_id": "B", "min_shipments": None, "target_discount": 0.3, "preferred_service": "Express",
         "start_date": date(2025, 1, 1), "end_date": date(2025, 12, 31)},
    ])
    perf = {r["contract_id"]: r for r in rows(customers.contract_performance(f, contracts))}
    assert perf["KA"]["on_time_rate"] == pytest.approx(0.9) and perf["KA"]["earned_discount"] == pytest.approx(0.1)
    assert perf["KB"]["preferred_service_usage"] == pytest.approx(0.7) and perf["KB"]["earned_discount"] == pytest.approx(0.2)
    assert perf["KC"]["met_minimum"] is False and perf["KC"]["earned_discount"] == 0.0
    weak = {r["contract_id"]: r["recommendation"] for r in rows(customers.weak_contracts(customers.contract_performance(f, contracts)))}
    assert weak == {"KC": "renegotiate_minimum"}


def test_maintenance_dates_truncate_toward_zero_and_bound(spark):
    readings = spark.createDataFrame(
        [("v", "Small Van", date(2025, 1, 1), 100.0, 2.5, 10.0),
         ("v", "Small Van", date(2025, 1, 2), 100.0, -2.5, 10.0),
         ("v", "Small Van", date(2025, 1, 3), 100.0, 1e9, 1.0),
         ("v", "Small Van", date(2025, 1, 4), 100.0, 5.0, 0.0)],
        "vehicle_id string, vehicle_type string, date date, current_mileage double, prediction double, avg_daily_mileage double",
    ).withColumn("last_service_date", F.lit(None).cast("date"))
    out = {r["date"].day: r["recommended_service_date"] for r in rows(fleet.maintenance_schedule(readings))}
    assert out == {1: date(2025, 1, 1), 2: date(2025, 1, 2), 3: None, 4: None}
    # 2.5 / 10 and -2.5 / 10 truncate to 0 days; 1e9 days is out of range; zero mileage gives NULL.
