"""Vehicle loads and upserts by their laws."""

import numpy as np
from pyspark.sql import functions as F

from freightlens.operators import cleaning, loads
from freightlens.plans import operations, upserts
from freightlens.sources import io
from tests.builders import frame, shipment, ts


def check_plan(plan, shipments, weight=2000.0, volume=500.0):
    facts = {r.shipment_id: (r.weight, r.volume_cubic_feet) for r in shipments.collect()}
    groups = {}
    rows = plan.collect()
    assert sorted(r.shipment_id for r in rows) == sorted(facts)
    for r in rows:
        w, v = facts[r.shipment_id]
        assert (r.load_no is not None) == (w is not None and v is not None and 0 < w <= weight and 0 < v <= volume)
        if r.load_no:
            total = groups.setdefault((r.depart_day, r.origin_region, r.destination_region), {}).setdefault(r.load_no, np.zeros(2))
            total += (w, v)
    for found in groups.values():
        assert sorted(found) == list(range(1, len(found) + 1))
        totals = np.array(list(found.values()))
        assert (totals <= np.array([weight, volume]) + 1e-6).all()
        for i in range(len(totals)):
            assert not ((totals[i] + np.delete(totals, i, 0)) <= np.array([weight, volume]) - 1e-6).all(1).any()
    return groups


def test_no_two_loads_fit_into_one_vehicle(spark, sf_dir, odd_dir, monkeypatch):
    for path in (sf_dir, odd_dir):
        check_plan(operations.load_plan(spark, path), cleaning.enriched(io.read_table(spark, path, "shipments")))
    monkeypatch.setattr(loads, "PACKED_AT_ONCE", 40)  # one busy lane in many parts
    rng = np.random.default_rng(1)
    rows = [shipment(shipment_id=str(i), weight=float(w), length=float(s), width=40.0, height=40.0, origin_region=None)
            for i, (w, s) in enumerate(zip(rng.integers(1, 900, 500), rng.integers(1, 200, 500)))]
    shipments = cleaning.enriched(frame(spark, "shipments", rows))
    assert len(check_plan(loads.load_plan(shipments), shipments)) == 1


def stored(spark, store):
    return sorted(map(repr, upserts.stored_shipments(spark, store).collect()))


def test_upserts_keep_the_best_record_and_leave_other_years_alone(spark, tmp_path):
    store, noon = str(tmp_path / "store"), ts(2024, 5, 5, 12)
    old = [shipment(shipment_id="same", delivery_date=noon), shipment(shipment_id="fix", weight=None), shipment(shipment_id="worse", weight=5.0),
           shipment(shipment_id="moves", shipment_date=ts(2023, 1, 1)), shipment(shipment_id="stays", shipment_date=ts(2022, 1, 1))]
    night = [old[0], old[0], {**old[1], "weight": -1.0}, {**old[2], "weight": None}, {**old[3], "shipment_date": ts(2025, 2, 2)}, shipment(shipment_id="new", weight=None)]
    upserts.create_store(frame(spark, "shipments", old), store)
    untouched = [f for f in spark.read.parquet(store).inputFiles() if "2022" in f]
    log = {r.shipment_id: (r.action, r.old_weight, r.new_weight) for r in upserts.upsert_shipments(frame(spark, "shipments", night), store).collect()}
    assert log == {"same": ("unchanged", 10.0, 10.0), "fix": ("updated", 0.0, -1.0), "worse": ("unchanged", 5.0, 5.0),
                   "moves": ("updated", 10.0, 10.0), "new": ("inserted", None, 0.0)}
    want = sorted(map(repr, cleaning.clean_shipments(frame(spark, "shipments", old + night)).collect()))
    files = set(spark.read.parquet(store).inputFiles())
    assert stored(spark, store) == want and untouched and set(untouched) <= files
    again = upserts.upsert_shipments(frame(spark, "shipments", night), store)
    assert {r.action for r in again.select("action").distinct().collect()} == {"unchanged"}
    assert set(spark.read.parquet(store).inputFiles()) == files and stored(spark, store) == want
