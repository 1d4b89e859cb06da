"""Nightly upsert of shipment records into the stored clean shipments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import params
from freightlens.operators import cleaning
from freightlens.session import reuse

# Cleaning fills these in, but records rank by what was sent.
SENT = {"sent_date": "shipment_date", "sent_weight": "weight"}


def _rank(of: str = "") -> Column:
    """Orders the records of a shipment as cleaning does; missing values are lowest."""
    return F.struct(*[F.col(f"{of}{c}").alias(c) for c in ("sent_date", "delivery_date", "sent_weight")])


def best_records(records: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The cleaned record of each shipment, with the values sent and its ship year."""
    sent = records.withColumns({name: F.col(c) for name, c in SENT.items()})
    return cleaning.clean_shipments(sent, as_of).withColumn("ship_year", F.year("shipment_date"))


def stored_shipments(spark: SparkSession, store: str) -> DataFrame:
    """The clean shipments in the store."""
    return spark.read.parquet(store).select(*cleaning.SHIPMENT_COLUMNS)


def create_store(records: DataFrame, store: str, as_of: datetime = params.DEFAULT_AS_OF) -> None:
    """Store clean shipments by ship year in a new folder."""
    best_records(records, as_of).write.partitionBy("ship_year").parquet(store)


def upsert_shipments(arriving: DataFrame, store: str, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Load new and corrected records into the store, and return what each shipment's records changed.

    A record replaces the stored one only if it ranks above it, so loading the same records again changes nothing. Only
    the ship years that gain or lose a record are written anew, from a checkpoint, as they are read from the same place.
    """
    spark = arriving.sparkSession
    stored = spark.read.parquet(store)
    new = best_records(arriving, as_of)
    old = stored.select(F.col("shipment_id").alias("_id"), *[F.col(c).alias(f"old_{c}") for c in ("sent_date", "sent_weight", "delivery_date", "weight", "ship_year")])
    met = new.join(old, F.col("shipment_id") == F.col("_id"), "left")
    action = F.when(F.col("_id").isNull(), "inserted").when(_rank() > F.struct(
        F.col("old_sent_date"), F.col("old_delivery_date"), F.col("old_sent_weight")), "updated").otherwise("unchanged")
    met = reuse(met.withColumn("action", action))
    changed = met.filter("action != 'unchanged'")
    years = [r.year for r in changed.select(F.explode(F.array("ship_year", "old_ship_year")).alias("year")).distinct().collect() if r.year is not None]
    kept = stored.filter(F.col("ship_year").isin(years)).join(changed.select("shipment_id"), "shipment_id", "left_anti")
    content = reuse(kept.unionByName(changed.select(*stored.columns)))
    for year in years:  # a year that lost its last record becomes empty, which a write of all years at once would skip
        content.filter(F.col("ship_year") == year).drop("ship_year").write.mode("overwrite").parquet(f"{store}/ship_year={year}")
    newest = lambda c: F.when(F.col("action") == "unchanged", F.col(f"old_{c}")).otherwise(F.col(c)).alias(f"new_{c}")
    return met.select("shipment_id", "action", "old_delivery_date", newest("delivery_date"), "old_weight", newest("weight"))
