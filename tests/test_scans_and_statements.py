"""Rules of the scan, statement and scorecard jobs on hand-built rows, and their laws on the standard tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from freightlens.operators import cleaning, cost, customers, fleet, revenue, tracking
from freightlens.operators.cost_sql import LANE_CUSTOMERS_EXACT_SQL
from freightlens.plans import business, delivery, jobs, operations
from freightlens.sources import io
from tests.builders import frame, shipment, ts
from tests.oracle import duck_rows


def scan(event_id, shipment_id, at, status, location="F1"):
    return {"event_id": event_id, "shipment_id": shipment_id, "event_timestamp": at, "status": status, "location_id": location, "elapsed_hours": 0.0}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_delivery_finding(spark):
    noon = ts(2025, 3, 5, 12)
    orders = [("match", noon), ("exactly", noon), ("late", noon), ("unseen", noon), ("unscanned", noon), ("open", None), ("unbooked", None)]
    clean = cleaning.clean_shipments(frame(spark, "shipments", [shipment(shipment_id=i, delivery_date=d) for i, d in orders]))
    scans = [scan(1, "match", noon, "Delivered"), scan(1, "match", noon, "Delivered"), scan(2, "match", ts(2025, 3, 6), "Delivered"),
             scan(3, "exactly", ts(2025, 3, 5, 13), "Delivered"), scan(4, "late", ts(2025, 3, 5, 10, 59), "Delivered"),
             scan(5, "unseen", noon, "DELIVERED"), scan(6, "open", noon, None), scan(7, "unbooked", noon, "Delivered"), scan(8, "ghost", noon, "Delivered")]
    found = {r.shipment_id: r for r in tracking.delivery_reconciliation(clean, frame(spark, "tracking_events", scans)).collect()}
    assert {i: r.finding for i, r in found.items()} == {
        "match": "match", "exactly": "match", "late": "time_differs", "unseen": "scan_missing", "unscanned": "no_scans",
        "open": "undelivered", "unbooked": "order_missing", "ghost": "no_shipment"}
    assert found["late"].gap_hours == pytest.approx(-61 / 60) and found["exactly"].gap_hours == 1


def test_backlog_carries_over_days(spark, sf_dir):
    scans = [scan(1, "A", ts(2025, 1, 1, 9), "At facility"), scan(2, "A", ts(2025, 1, 3, 9), "At facility"), scan(3, "A", ts(2025, 1, 3, 15), None, None),
             scan(4, "B", ts(2025, 1, 1, 23), "At facility"), scan(5, "C", ts(2025, 1, 2), "At facility", None)]
    got = [tuple(r) for r in tracking.facility_backlog(frame(spark, "tracking_events", scans * 2)).orderBy("day").collect()]
    assert got == [("F1", date(2025, 1, 1), 2, 0, 2, None), ("F1", date(2025, 1, 3), 1, 2, 1, 27.0)]
    balance = {}
    for r in operations.facility_backlog(spark, sf_dir).orderBy("location_id", "day").collect():
        balance[r.location_id] = balance.get(r.location_id, 0) + r.arrivals - r.departures
        assert r.backlog == balance[r.location_id] >= 0


def test_delay_parts_add_up_to_the_whole_way(spark, sf_dir):
    got = operations.delay_breakdown(spark, sf_dir)
    ends = io.read_table(spark, sf_dir, "tracking_events").groupBy("shipment_id").agg(
        ((F.unix_timestamp(F.max("event_timestamp")) - F.unix_timestamp(F.min("event_timestamp"))) / 3600).alias("way"))
    rows = got.join(ends, "shipment_id").collect()
    assert len(rows) > 100
    for r in rows:
        assert r.facility_hours + r.transit_hours + r.last_mile_hours + r.other_hours == pytest.approx(r.way, abs=1e-6)


def test_a_second_load_leaves_the_same_scans(spark, sf_dir, tmp_path):
    out = str(tmp_path / "tracking")
    first = sorted(map(repr, operations.tracking_load(spark, sf_dir, out).collect()))
    again = sorted(map(repr, operations.tracking_load(spark, sf_dir, out).collect()))
    assert first == again and len(first) == io.read_table(spark, sf_dir, "tracking_events").select("event_id").distinct().count()
    good, bad = spark.read.parquet(f"{out}/scans"), spark.read.parquet(f"{out}/quarantine")
    assert good.count() + bad.count() == len(first) and bad.where("problem IS NULL").count() == 0
    assert {r.problem for r in bad.select("problem").distinct().collect()} == {"unknown_shipment", "unknown_location", "unknown_status"}


def test_enrichment_replaces_its_table_and_no_other(spark, sf_dir, tmp_path):
    a, b = (delivery.shipment_enrichment(spark, sf_dir) for _ in range(2))
    assert a.inputFiles() != b.inputFiles() and b.count() == b.select("shipment_id").distinct().count() == delivery.clean_shipments(spark, sf_dir).count()
    other = str(tmp_path / "other")
    spark.range(3).write.parquet(other)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        delivery.shipment_enrichment(spark, sf_dir, other)
    assert spark.read.parquet(other).count() == 3


def test_several_claims_on_one_shipment_count_its_revenue_once(spark):
    ships = frame(spark, "shipments", [shipment(customer_id=None, revenue=100.0), shipment(shipment_id="S2", customer_id=None, revenue=None)])
    feedback = frame(spark, "feedback", [{"response_id": i, "shipment_id": "S1", "rating": r, "complaint": c, "responded_at": ts(2025, 4, 1)}
                                         for i, (r, c) in enumerate([(5.0, True), (None, None), (0.0, False)])])
    incidents = frame(spark, "incidents", [{"incident_id": i, "shipment_id": "S1", "region": "R", "origin_region": "R", "destination_region": "R",
                                            "reported_at": ts(2025, 4, 1)} for i in (1, 1, 2)])
    claims = frame(spark, "claims", [{"claim_id": i, "shipment_id": "S1", "claim_amount": a, "claim_type": "loss", "status": "open", "filed_at": ts(2025, 4, 1)}
                                     for i, a in (("a", 10.0), ("a", 10.0), ("b", 5.0), ("c", None))])
    day = date(2026, 1, 1)
    contracts = frame(spark, "contracts", [{"contract_id": i, "customer_id": "UNKNOWN", "start_date": s, "end_date": e}
                                           for i, s, e in (("1", day, day), ("2", date(2025, 1, 1), date(2025, 12, 31)))])
    r = customers.customer_scorecard(cost.add_costs(cleaning.enriched(ships)), feedback, incidents, claims, contracts, day).collect()
    assert len(r) == 1
    assert (r[0].customer_id, r[0].shipment_count, r[0].total_revenue, r[0].response_count, r[0].avg_rating, r[0].complaint_count,
            r[0].incident_count, r[0].claimed_amount, r[0].active_contracts) == ("UNKNOWN", 2, 100.0, 3, 2.5, 1, 2, 15.0, 1)


def test_joins_by_time_compare_no_row_with_all_others(spark, sf_dir):
    for job in (business.contract_statements, operations.trip_readiness, operations.delivery_reconciliation):
        text = plan(job(spark, sf_dir))
        assert "NestedLoop" not in text and "Cartesian" not in text and "Python" not in text


def test_overlapping_contracts_share_no_shipment(spark, sf_dir):
    dates = [ts(2025, 1, 10), ts(2025, 1, 20), ts(2025, 2, 5), ts(2025, 6, 1)]
    clean = cleaning.clean_shipments(frame(spark, "shipments", [shipment(shipment_id=str(i), shipment_date=d) for i, d in enumerate(dates)]))
    contracts = frame(spark, "contracts", [
        {"contract_id": i, "customer_id": "C1", "start_date": s, "end_date": e, "min_shipments": m} for i, s, e, m in (
            ("old", date(2025, 1, 1), date(2025, 3, 1), 1), ("new", date(2025, 1, 20), date(2025, 2, 5), 2), ("odd", date(2025, 2, 1), date(2025, 1, 1), 1))])
    got = {(r.contract_id, r.month.month): (r.shipment_count, r.shipments_to_date, r.met_minimum) for r in customers.contract_statements(clean, contracts).collect()}
    assert got == {("old", 1): (1, 1, True), ("new", 1): (1, 1, False), ("new", 2): (1, 2, True), (None, 6): (1, None, None)}
    total = business.contract_statements(spark, sf_dir).agg(F.sum("shipment_count")).first()[0]
    assert total == delivery.clean_shipments(spark, sf_dir).count()


def test_a_reading_of_the_same_day_does_not_count(spark):
    trip = {"trip_id": 1, "vehicle_id": "V", "trip_start": ts(2025, 5, 5, 8), "miles": 50.0, "driver_id": "D"}
    reading = lambda d, mileage, due: {"vehicle_id": "V", "date": date(2025, 5, d), "current_mileage": mileage, "miles_until_next_service": due}
    readings = [reading(5, 900.0, 1.0), reading(2, 500.0, 90.0), reading(3, 600.0, None), reading(3, 600.0, 49.0), reading(3, 500.0, 3.0)]
    got = fleet.trip_readiness(frame(spark, "trips", [trip, trip, {**trip, "trip_id": 2, "vehicle_id": "W"}]), frame(spark, "vehicle_readings", readings))
    assert sorted(tuple(r)[0:2] + tuple(r)[3:] for r in got.collect()) == [(1, "V", date(2025, 5, 3), 2, 49.0, True), (2, "W", None, None, None, None)]


def test_lane_customers_from_daily_summaries(spark, sf_dir, tmp_path):
    def check(got, exact):
        want = {(a, b): (n, c) for a, b, n, c in exact}
        assert {(r.origin_region, r.destination_region): r.shipment_count for r in got} == {k: v[0] for k, v in want.items()}
        for r in got:
            true = want[r.origin_region, r.destination_region][1]
            assert abs(r.customer_count - true) <= max(1, 0.05 * true)

    check(business.lane_customers(spark, sf_dir).collect(), duck_rows(LANE_CUSTOMERS_EXACT_SQL, sf_dir)[1])
    clean, store = business.clean(spark, sf_dir), str(tmp_path / "lanes")
    day = F.to_date("shipment_date")
    business.store_lane_days(clean.where(day < date(2025, 3, 1)), store)
    before = {f for f in spark.read.parquet(store).inputFiles() if "day=2025-02-28" not in f}
    business.store_lane_days(clean.where(day.between(date(2025, 2, 28), date(2025, 3, 10))), store)
    assert before <= set(spark.read.parquet(store).inputFiles())
    some = clean.where(day.between(date(2025, 1, 15), date(2025, 3, 5)))
    exact = some.groupBy(*revenue.LANE).agg(F.count("*"), F.count_distinct("customer_id")).collect()
    check(business.lane_customers(spark, "", date(2025, 1, 15), date(2025, 3, 5), store).collect(), exact)


def test_illegal_moves_take_rules(spark, sf_dir):
    moved = operations.tracking_timeline(spark, sf_dir).where("time_since_last_event IS NOT NULL")
    rules = moved.where("status = 'In transit'").select(F.col("prev_location").alias("from_location"), F.col("location_id").alias("to_location"), "status")
    got = operations.illegal_moves(spark, sf_dir, rules)
    assert got.count() == moved.where("NOT coalesce(status = 'In transit' AND prev_location IS NOT NULL AND location_id IS NOT NULL, false)").count()
    firsts = operations.illegal_moves(spark, sf_dir, rules, include_first=True).count() - got.count()
    assert firsts == moved.sparkSession.read.parquet(io.table_path(sf_dir, "tracking_events")).select("shipment_id").distinct().count()


def test_paths_are_those_of_a_plain_search(spark, sf_dir):
    legs = {}
    for r in operations.tracking_timeline(spark, sf_dir).where("prev_location != location_id").collect():
        legs.setdefault((r.prev_location, r.location_id), []).append(r.time_since_last_event)
    legs = {k: sum(v) / len(v) for k, v in legs.items()}
    places = {p for pair in legs for p in pair}
    best = dict(legs)
    for via in places:
        for a in places:
            for b in places:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), float("inf")), best[a, via] + best[via, b])
    got = operations.network_paths(spark, sf_dir).collect()
    assert {(r.from_location, r.to_location): pytest.approx(r.best_hours) for r in got} == best
    for r in got:
        assert r.direct_hours == (pytest.approx(legs[r.from_location, r.to_location]) if (r.from_location, r.to_location) in legs else None)
        assert len(set(r.path)) == len(r.path) and (r.path[0], r.path[-1]) == (r.from_location, r.to_location)
        assert sum(legs[leg] for leg in zip(r.path, r.path[1:])) == pytest.approx(r.best_hours)


def test_address_spellings_share_a_place(spark, sf_dir):
    spellings = ["Łódź, LD, Poland", "łódź ,ld,  POLAND", "Łódź, LD, Poland", "12 Dock  Rd, Łódź, LD, Poland", "ŁÓDŹ, LD", "lodz, LD, Poland", "Łódź",
                 "Paris, TX, USA", "PARIS, IDF, France", "paris", "Paris, tx", " , ", None, "Nowhere, ZZ"]
    clean = cleaning.clean_shipments(frame(spark, "shipments", [shipment(shipment_id=str(i), origin_address=a, destination_address=None) for i, a in enumerate(spellings)]))
    got = {r.address: (r.place, r.use_count) for r in cleaning.address_book(clean).collect()}
    home = "Łódź, LD, Poland"
    assert got == {home: (home, 2), "łódź ,ld,  POLAND": (home, 1), "12 Dock  Rd, Łódź, LD, Poland": (home, 1), "ŁÓDŹ, LD": (home, 1), "Łódź": (home, 1),
                   "lodz, LD, Poland": ("lodz, LD, Poland", 1), "Paris, TX, USA": ("Paris, TX, USA", 1), "PARIS, IDF, France": ("PARIS, IDF, France", 1),
                   "paris": (None, 1), "Paris, tx": ("Paris, TX, USA", 1), " , ": (None, 1), "Nowhere, ZZ": (None, 1)}
    every = delivery.address_book(spark, sf_dir).agg(F.sum("use_count"), F.count("*"), F.count_distinct("address")).first()
    assert every[0] == delivery.clean_shipments(spark, sf_dir).selectExpr("count(origin_address) + count(destination_address)").first()[0] and every[1] == every[2]


@pytest.mark.parametrize("job, sections", [(jobs.full_analysis, {"drivers", "revenue", "demand", "contracts", "risk", "compliance"})])
def test_end_to_end_jobs_write_every_section(spark, data_root, tmp_path, job, sections):
    path = f"{data_root}/sf0.001"
    written = {(r.section, r.name): r for r in job(spark, path, str(tmp_path / "out")).collect()}
    assert {"quality", "performance", "zones", "cost", "maintenance", "segments"} | sections <= {section for section, _ in written}
    assert all(spark.read.parquet(r.path).count() == r.row_count for r in written.values())
    late = lambda df: {r.service_level: (r.total_shipments, round(r.on_time_rate, 9)) for r in df.collect()}
    assert late(spark.read.parquet(written["performance", "service_performance"].path)) == late(delivery.service_performance(spark, path))
    if "contracts" in sections:
        held = spark.read.parquet(written["contracts", "performance"].path).select("contract_id", "actual_shipments")
        want = business.contract_performance(spark, path).select("contract_id", "actual_shipments")
        assert sorted(map(repr, held.collect())) == sorted(map(repr, want.collect()))
