"""Readers and writers: declared-schema checks, CSV and JSON round trips, JSON export, partitioned writes."""

import json
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from freightlens.operators import cleaning
from freightlens.plans import delivery
from freightlens.sources import io, schemas


def test_require_columns_rejects_missing_and_retyped(spark, sf_dir):
    raw = spark.read.parquet(io.table_path(sf_dir, "shipments"))
    io.require_columns(raw, schemas.SHIPMENTS)
    with pytest.raises(io.SchemaMismatch):
        io.require_columns(raw.drop("weight"), schemas.SHIPMENTS)
    with pytest.raises(io.SchemaMismatch):
        io.require_columns(raw.withColumn("weight", F.col("weight").cast("string")), schemas.SHIPMENTS)


def test_csv_and_json_round_trips(spark, sf_dir, tmp_path):
    trips = io.read_table(spark, sf_dir, "trips")
    csv_path, json_path = str(tmp_path / "trips_csv"), str(tmp_path / "trips_json")
    fmt = {"timestampFormat": io.ISO_MICROS}
    trips.write.options(**fmt).option("header", True).csv(csv_path)
    trips.write.options(**fmt).json(json_path)
    back_csv = io.read_csv(spark, csv_path, schema=schemas.TRIPS, options=fmt)
    back_json = io.read_json(spark, json_path, schema=schemas.TRIPS, options=fmt)
    for back in (back_csv, back_json):
        assert back.schema == trips.schema
        assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_json_export_round_trip(spark, sf_dir, tmp_path):
    out = str(tmp_path / "json")
    exported = delivery.json_export(spark, sf_dir, output_path=out)
    clean = {r["shipment_id"]: r.asDict() for r in cleaning.clean_shipments(io.read_table(spark, sf_dir, "shipments")).collect()}
    rows = exported.collect()
    assert len(rows) == len(clean)
    written = spark.read.text(out).count()
    assert written == len(clean)
    for r in rows:
        obj = json.loads(r["json"])
        src = clean[r["shipment_id"]]
        assert set(obj) == {k for k, v in src.items() if v is not None}
        for k, v in obj.items():
            expected = src[k]
            if isinstance(expected, datetime):
                got = datetime.fromisoformat(v)
                assert got.tzinfo is not None
                want = expected if expected.tzinfo else expected.replace(tzinfo=timezone.utc)
                assert got == want
            elif isinstance(expected, float):
                assert math.isclose(float(v), expected, rel_tol=0, abs_tol=0)
            else:
                assert v == expected


def test_partitioned_parquet_write(spark, sf_dir, tmp_path):
    out = str(tmp_path / "by_year")
    df = cleaning.enrich_shipments(io.read_table(spark, sf_dir, "shipments"))
    io.replace_table(df, out, "shipment_year")
    back = spark.read.parquet(out)
    assert back.count() == df.count()
    assert back.filter(F.col("shipment_year") == 1900).count() == df.filter(F.col("shipment_year") == 1900).count()
