"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import cleaning
from freightlens.session import use_utc
from freightlens.sources.io import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_shipments(table(spark, data_dir, "shipments"))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned shipments with every derived feature column."""
    return cleaning.enriched(table(spark, data_dir, "shipments"))
