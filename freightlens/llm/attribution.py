"""Token counts of the sections of a document, from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import documents, pack, unpack
from freightlens.llm.words import slices

# How the rank file's vocabulary splits text into pieces before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "end", "most")


@lru_cache(maxsize=2)
def load(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the number of bytes of every token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def ranks_file(path: str | None = None) -> bytes:
    """The rank file's content; tasks get that, so that only this process needs the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def owners(token_ends: np.ndarray, section_starts: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token: an interval join of two sorted lists of byte spans.

    Sections follow each other without gaps, as tokens do. ``start`` gives a token to the section
    of its first byte, ``end`` to that of its last, ``most`` to the one with most of its bytes
    (of equals, the first).
    """
    token_starts = np.concatenate(([0], token_ends))[:len(token_ends)]
    first = np.searchsorted(section_starts, token_starts, "right") - 1
    last = np.searchsorted(section_starts, token_ends - 1, "right") - 1
    if rule == "start":
        return first
    if rule == "end":
        return last
    owner, ends = first.copy(), np.append(section_starts[1:], token_ends[-1] if len(token_ends) else 0)
    best = np.minimum(ends[first], token_ends) - token_starts
    for t in np.flatnonzero(last > first):
        for s in range(first[t] + 1, last[t] + 1):
            share = min(ends[s], token_ends[t]) - section_starts[s]
            if share > best[t]:
                owner[t], best[t] = s, share
    return owner


def section_bytes(text: str, starts: list[int] | None) -> np.ndarray:
    """Where the sections of a text start in its UTF-8 bytes; without ``starts`` (characters) each line is a section."""
    if starts is None:
        return np.append(0, np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord("\n")) + 1)
    places = np.array(starts or [0], np.int64)
    if text.isascii():
        return places
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[places]


def counted(ranks: bytes, rule: str, lines: bool):
    """Add ``sections`` (token counts in order) and ``crossing`` (tokens over a border) to rows with text and char ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = load(ranks)
        for batch in batches:
            for part in slices(batch):
                counts, crossing = [], []
                for text, places in zip(part.column("text").to_pylist(), part.column("starts").to_pylist()):
                    starts = section_bytes(text or "", None if lines else places or [0])
                    ends = np.cumsum(sizes[encoder.encode_to_numpy(text or "", disallowed_special=())])
                    counts.append(np.bincount(owners(ends, starts, rule), minlength=len(starts)))
                    crossing.append(int((~np.isin(starts[1:], ends) & (starts[1:] < (ends[-1] if len(ends) else 0))).sum()))
                rest = [n for n in part.schema.names if n not in ("text", "starts")]
                offsets = np.cumsum([0, *map(len, counts)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(counts).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in rest), lists, pa.array(crossing, pa.int32())], [*rest, "sections", "crossing"])

    return run


def section_tokens(docs: DataFrame, starts: Column | None = None, rule: str = "start", path: str | None = None) -> DataFrame:
    """``docs`` with ``sections``, the token count of each section, and ``crossing``, tokens over a border.

    ``starts`` gives the character positions, rising from 0, at which a text's sections start
    (missing: one section). Without it the sections are the lines, each with the line end after it. Each text is encoded once and whole, so the counts add up to the
    document's tokens whatever the sections. ``rule`` says who gets a token that crosses a border:
    the section of its ``start``, of its ``end``, or with ``most`` of it. Missing texts count as empty. Rows that share
    an id are counted on their own. Time grows with a text's length, however many lines or sections it has.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    rows = pack(docs, "doc_id", "text").select("doc_id", "rest", F.col("text").alias("copy"), "text", (F.lit(None).cast("array<int>") if starts is None else starts).alias("starts"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("text", "starts"))
    out = rows.mapInArrow(counted(ranks_file(path), rule, starts is None), f"{schema}, sections array<int>, crossing int")
    return unpack(out.withColumnRenamed("copy", "text"), docs, "sections", "crossing")


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its tokens, the token count of every line, and the tokens that cross a line's border.

    A token belongs to the line that holds its first byte.
    """
    counts = section_tokens(documents(spark, sf_dir).select("doc_id", "text"))
    total = F.aggregate("sections", F.lit(0).cast("long"), lambda a, n: a + n)
    return counts.select("doc_id", total.alias("n_tokens"), F.col("sections").alias("line_tokens"), "crossing")
