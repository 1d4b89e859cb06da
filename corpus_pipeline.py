"""From raw documents to token ids: the training-data operators as one chain of stages.

Each stage takes the documents that the one before it kept, as a written table, and its decision
takes effect. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.bpe import encode_documents
from freightlens.llm.copies import drop_near_copies
from freightlens.llm.decontamination import benchmark_items, find_leaks
from freightlens.llm.lines import drop_lines
from freightlens.llm.quality import ACCEPTED, fit_quality, quality_labels, score_quality
from freightlens.session import new_work_path


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    machine = fit_quality(docs, quality_labels(spark, sf_dir))
    return score_quality(docs, machine).where(F.col("score") >= ACCEPTED).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents share; a document that had nothing else goes."""
    cut = drop_lines(docs).where("n_dropped = 0 OR trim(text) != ''")
    return cut.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; rows that share an id go together."""
    leaks = find_leaks(docs, benchmark_items(spark, sf_dir)).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_documents(docs.select("doc_id", "text")).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_text),
    ("common lines", own_lines),
    ("near copies", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
