"""Input tables and the identity of a document row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read(spark, sf_dir, "documents")


def text_key(text: str = "text") -> Column:
    """Tells apart rows that share a ``doc_id``; rows equal in both are copies of one another."""
    return F.xxhash64(text).alias("text_key")


def pack(docs: DataFrame, *named: str) -> DataFrame:
    """The named columns, and all others as one struct ``rest`` that no added column can clash with."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in named]
    return docs.select(*named, (F.struct(*others) if others else F.lit(None).cast("int")).alias("rest"))


def unpack(packed: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` again, then the added ones, which replace columns of the same name."""
    columns = [F.col(c) if c in packed.columns and c != "rest" else F.col("rest").getField(c).alias(c)
               for c in docs.columns if c not in added]
    return packed.select(*columns, *added)
