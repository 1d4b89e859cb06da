"""Small hand-built input tables for rule tests. All rows are made up for the tests."""

from datetime import date, datetime, timezone

from freightlens.sources import schemas


def ts(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.TABLES[table]
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def shipment(**kw) -> dict:
    base = {
        "shipment_id": "S1", "customer_id": "C1", "service_level": "Standard", "weight": 10.0,
        "origin_address": "Alpha, AA, USA", "destination_address": "Beta, BB, USA",
        "shipment_date": ts(2025, 3, 3, 8), "distance_miles": 100.0, "vehicle_type": "Small Van",
        "weather_condition": "clear",
    }
    base.update(kw)
    return base


__all__ = ["date", "frame", "shipment", "ts"]
