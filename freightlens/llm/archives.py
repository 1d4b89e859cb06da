"""Conversion of legacy ARC web archives to WARC, and reading of both.

Archives are read whole, one file a row, so they should have the usual size of some hundred
megabytes at most. Inside a task, records stream out of the (compressed) file one by one.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import reuse

# Fields after the URL in a record's header line, by version of the archive.
ARC_FIELDS = {
    1: ["ip", "date", "content_type", "length"],
    2: ["ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
ARC_RECORD = "archive string, position long, url string, ip string, date string, content_type string, truncated boolean, http binary, payload binary"
WARC_RECORD = "record_id string, type string, url string, date string, digest string, refers_to string, http binary, payload binary"
BATCH_BYTES = 4 << 20


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Response headers, with the empty line that ends them, and payload; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    for line_end in (b"\r\n\r\n", b"\n\n"):
        head, found, body = block.partition(line_end)
        if found:
            return head + found, body
    return block, b""


def arc_records(file: io.BufferedIOBase, archive: str) -> Iterator[dict]:
    """The records of one ARC file, its version block first. A record cut off by the file's end is marked."""
    version = 1
    while line := file.readline():
        if not line.strip():
            continue
        position = file.tell() - len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        block_of_version = text.startswith("filedesc:")
        # The version block's own line is of version 1, unless it has more fields.
        names = ARC_FIELDS[(2 if text.count(" ") >= len(ARC_FIELDS[2]) else 1) if block_of_version else version]
        url, *values = text.rsplit(" ", len(names))
        if len(values) < len(names) or not values[-1].isdigit():
            raise ValueError(f"{archive}: no record header at byte {position}: {text[:100]!r}")
        fields = dict(zip(names, values))
        block = file.read(int(fields["length"]))
        http, payload = split_http(block)
        if block_of_version:
            version = int(block.split(b" ", 1)[0])
        yield {"archive": archive, "position": position, "url": url, "ip": fields["ip"], "date": fields["date"],
               "content_type": fields["content_type"], "truncated": len(block) < int(fields["length"]), "http": http, "payload": payload}


def warc_records(file: io.BufferedIOBase, archive: str) -> Iterator[dict]:
    """The records of one WARC file."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{archive}: no record at byte {file.tell() - len(line)}")
        head = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        http, payload = split_http(file.read(int(head["content-length"])))
        yield {"record_id": head["warc-record-id"], "type": head["warc-type"], "url": head.get("warc-target-uri"), "date": head["warc-date"],
               "digest": head.get("warc-payload-digest"), "refers_to": head.get("warc-refers-to"), "http": http, "payload": payload}


def _read(spark: SparkSession, path: str, records: Callable, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                raw = pa.BufferReader(content.as_buffer())
                packed = content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b"
                held, size = [], 0
                for record in records(gzip.GzipFile(fileobj=raw) if packed else io.BufferedReader(raw), name.rpartition("/")[2]):
                    held.append(record)
                    size += len(record["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, fields)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, fields)

    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files (plain or gzip) in a folder."""
    return _read(spark, path, arc_records, ARC_RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files (plain or gzip) in a folder."""
    return _read(spark, path, warc_records, WARC_RECORD)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is missing."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _warc_fields(arc: DataFrame) -> DataFrame:
    """Identifier, timestamp and digest that stand for what an ARC record has.

    The identifier comes from archive name and position, so a second conversion gives the same. A
    date without its 14 digits becomes the epoch.
    """
    hexed = F.md5(F.concat_ws("|", "archive", "position").cast("binary"))
    date = F.when(F.col("date").rlike("^[0-9]{14}$"), F.regexp_replace("date", "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z"))
    return arc.withColumns({
        "record_id": F.concat(F.lit("<urn:uuid:"), F.regexp_replace(hexed, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">")),
        "warc_date": F.coalesce(date, F.lit("1970-01-01T00:00:00Z")),
        "digest": F.sha2("payload", 256)})


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, first: Column | None = None, min_bytes: int = 100) -> None:
    """Write the ARC files of one folder as WARC files (gzip) into another, new one.

    Version blocks become ``warcinfo`` records. Of captures with equal payloads of ``min_bytes`` or
    more, the lowest by ``first`` (a column over the ARC records; default: the earliest date) stays
    a ``response``; the others become ``revisit`` records, which keep their response headers and
    refer to it. Missing values of ``first`` come last.
    """
    rows = _warc_fields(read_arc(spark, arc_path)).withColumn("info", F.col("url").startswith("filedesc:"))
    first = F.col("date") if first is None else first
    shared = rows.where(~F.col("info") & (F.length("payload") >= min_bytes)).groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(first.isNull(), first, "record_id", "url", "warc_date")).alias("origin")).where("copies > 1")
    shared = shared.select(F.col("digest").alias("shared_digest"), "origin.record_id", "origin.url", "origin.warc_date").toDF(
        "shared_digest", "origin_id", "origin_url", "origin_date")
    large = ~rows["info"] & (F.length(rows["payload"]) >= min_bytes)
    joined = rows.join(shared, (rows["digest"] == shared["shared_digest"]) & large, "left")
    revisit = F.coalesce(F.col("origin_id") != F.col("record_id"), F.lit(False))
    block = F.concat("http", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(F.col("info"), "warcinfo").when(revisit, "revisit").otherwise("response")
    origin = lambda column: F.when(revisit, F.col(column))
    content = F.when(F.col("info"), "text/plain").when(F.length("http") > 0, "application/http; msgtype=response").otherwise(F.col("content_type"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), _header("WARC-Type", kind), _header("WARC-Record-ID", F.col("record_id")), _header("WARC-Date", F.col("warc_date")),
        _header("WARC-Target-URI", F.when(~F.col("info"), F.col("url"))), _header("WARC-IP-Address", F.when(~F.col("info"), F.col("ip"))),
        _header("WARC-Payload-Digest", F.when(~F.col("info"), F.concat(F.lit("sha256:"), "digest"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", origin("origin_id")), _header("WARC-Refers-To-Target-URI", origin("origin_url")),
        _header("WARC-Refers-To-Date", origin("origin_date")), _header("WARC-Truncated", F.when(F.col("truncated"), "length")),
        _header("Content-Type", content), _header("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # A string column holds any bytes; the separator is what must follow every record.
    write_records(joined.select(F.concat(head.cast("binary"), block).cast("string").alias("value")), warc_path, "\r\n\r\n")


def write_records(records: DataFrame, path: str, separator: str) -> None:
    """Write one string column as gzip files of records, each followed by the separator."""
    records.write.options(lineSep=separator, compression="gzip", **{"zlib.compress.level": "BEST_SPEED"}).text(path)


def captures(warc: DataFrame, key_header: str) -> DataFrame:
    """Per response or revisit: the value of one HTTP header, payload size and digest, and what it revisits by that value.

    A revisit takes its size from the response that it refers to.
    """
    key = F.regexp_extract(F.col("http").cast("string"), rf"(?im)^{key_header}: *([^\r\n]*)", 1)
    rows = reuse(warc.where(F.col("type").isin("response", "revisit")).select(
        "record_id", "type", "refers_to", F.when(key != "", key).alias("key"), F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "response", F.sha2("payload", 256)).otherwise(F.regexp_replace("digest", "^sha256:", "")).alias("payload_digest")))
    targets = rows.select("refers_to").where("refers_to IS NOT NULL").distinct().withColumnRenamed("refers_to", "record_id")
    origins = rows.where("type = 'response'").join(targets, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("origin_key"), F.col("payload_bytes").alias("origin_bytes"))
    return rows.join(origins, "refers_to", "left").select(
        "key", F.coalesce("origin_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"), "origin_key")
