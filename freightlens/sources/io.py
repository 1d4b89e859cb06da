"""Readers and writers.

Batch tables are read under their declared schemas so that a drifting upstream file fails
loudly (see :func:`require_columns`) instead of silently changing types. Every reader is lazy:
filters and projections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.sources import schemas


# ISO-8601 timestamps with microseconds and a zone offset, for text formats.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class SchemaMismatch(ValueError):
    """Raised when a table lacks a declared column or stores it under another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (Parquet) under its declared schema.

    The declared schema is checked against the file's own schema first, by name and type,
    so a missing or retyped column fails before any job runs.
    """
    declared = schemas.TABLES[name]
    raw = spark.read.parquet(table_path(data_dir, name))
    require_columns(raw, declared)
    return raw.select(*[F.col(f.name) for f in declared.fields])


def require_columns(df: DataFrame, expected: T.StructType) -> None:
    """Fail unless every expected (name, type) pair is present; order and nullability are ignored."""
    actual = {(f.name, f.dataType.simpleString()) for f in df.schema.fields}
    wanted = {(f.name, f.dataType.simpleString()) for f in expected.fields}
    missing = sorted(wanted - actual)
    if missing:
        extra = sorted(actual - wanted)
        raise SchemaMismatch(f"missing or mistyped columns {missing}; unexpected {extra}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    infer_schema: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """CSV scan with a header; declare ``schema`` in production instead of inferring.

    ``options`` passes reader options such as ``timestampFormat``.
    """
    reader = spark.read.option("header", header).option("inferSchema", infer_schema and schema is None)
    reader = reader.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False,
              options: dict[str, str] | None = None) -> DataFrame:
    """JSON-lines (default) or multi-line JSON scan; ``options`` passes reader options."""
    reader = spark.read.option("multiLine", multi_line).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """JDBC scan; pass a numeric ``partition_column`` with bounds to read in parallel slices."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def read_stream(spark: SparkSession, source_format: str, options: dict[str, str] | None = None,
                schema: T.StructType | None = None, path: str | None = None) -> DataFrame:
    """Any streaming source (Kafka, files, rate) with options; file sources need a schema."""
    reader = spark.readStream.format(source_format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def write_stream(df: DataFrame, output_mode: str, sink_format: str, path: str | None = None,
                 checkpoint: str | None = None, trigger_available_now: bool = False):
    """Start a streaming sink with the given mode, format, path and checkpoint folder."""
    writer = df.writeStream.outputMode(output_mode).format(sink_format)
    if checkpoint is not None:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path is not None else writer.start()


def replace_table(df: DataFrame, path: str, partition_by: str | None = None, max_records_per_file: int = 5_000_000) -> None:
    """Store ``df`` as Parquet at ``path`` in place of the table that an earlier run left there.

    Only a table with the same columns is replaced. If the folder holds anything else, the write fails.

    There is no shuffle by the partition column: with few values (ship years) that would send each value's rows to
    one task. Each task writes at most one file per value it holds, split at ``max_records_per_file`` rows.
    """
    try:
        replaces = set(df.sparkSession.read.parquet(path).columns) == set(df.columns)
    except AnalysisException as e:
        replaces = e.getCondition() == "UNABLE_TO_INFER_SCHEMA"  # a folder without any file
    writer = df.write.mode("overwrite" if replaces else "errorifexists").option("maxRecordsPerFile", max_records_per_file)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def export_json(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write one JSON object per row as newline-delimited files, and return them as read back, keyed by ``key``.

    NULL fields are omitted. Timestamps are ISO-8601 with a zone offset.
    """
    fields = F.struct(*[F.col(c) for c in df.columns])
    df.select(F.to_json(fields, {"timestampFormat": ISO_MICROS, "ignoreNullFields": "true"})).write.mode("overwrite").text(path)
    lines = df.sparkSession.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").cast(df.schema[key].dataType).alias(key), F.col("value").alias("json"))
