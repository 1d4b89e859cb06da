"""Removal of every passage of some length that occurs more than once, byte by byte.

Each window of that length belongs to the smallest hash among its shorter grams, which equal
windows share wherever they stand. Neighbouring windows of one owner form a run. Runs that are
equal as a whole are settled by counting their digests. What is left goes through a suffix merge
sort: binary search over polynomial prefix hashes finds the common extension of two suffixes, the
byte after it decides, and bytes confirm every match. Where one owner has too many bytes for one
task, as with a passage in a large share of the texts, its runs are cut into single windows, which
are then counted like whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import documents, pack, text_key, unpack
from freightlens.llm.words import BASE, BYTE_CODES, mix, powers, slices, text_bytes
from freightlens.session import reuse

GRAM = 100
BLOCK_BYTES = 2 << 20
DIGESTS = 1 << 16
INVERSE = pow(BASE, -1, 2**64)


class PrefixHashes:
    """Polynomial hashes of any stretch of some bytes from one pass over them."""

    def __init__(self, data: np.ndarray):
        self.shift = np.full(len(data) + 1, INVERSE, np.uint64)
        self.shift[0] = 1
        np.multiply.accumulate(self.shift, out=self.shift)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(len(data)), out=self.sums[1:])

    def plain(self, start: np.ndarray, length) -> np.ndarray:
        """Enough to tell whether stretches are equal; ``of`` also spreads the values evenly."""
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return mix(self.plain(start, length))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row, in two passes over blocks of that width."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=2**64 - 1).reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1:width - 1 + n])


def _runs(size: int):
    """Runs of windows with one owner: per text, lists of ``key`` (the owner), ``whole`` (digest of the run's bytes), ``start`` and ``stop``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, bounds = text_bytes(part.column("text"))
                if len(data) < size:
                    continue
                hashes = PrefixHashes(data)
                grams = hashes.of(np.arange(len(data) - GRAM + 1), GRAM)
                owner = _least(grams, size - GRAM + 1)
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))[:len(owner)]
                inside = np.arange(len(owner)) + size <= bounds[1:][row]
                breaks = np.flatnonzero((owner[1:] != owner[:-1]) | ~inside[1:] | ~inside[:-1]) + 1
                starts = np.concatenate(([0], breaks))
                ends = np.append(breaks, len(owner)) + size - 1
                # A run that goes on after its owner's place has that owner twice, so it may repeat within itself.
                again = np.zeros(len(owner), bool)
                again[:-1] = (grams[:len(owner) - 1] == owner[:-1]) & (owner[1:] == owner[:-1])
                again = np.logical_or.reduceat(again, starts)
                starts, ends, again = (x[inside[starts]] for x in (starts, ends, again))
                of = row[starts]
                offsets = pa.array(np.searchsorted(of, np.arange(part.num_rows + 1)), pa.int32())
                raw = data.tobytes()
                whole = [blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist())]
                lists = [owner[starts].view(np.int64), np.frombuffer(b"".join(whole), np.int64),
                         (starts - bounds[of]).astype(np.int32), (ends - bounds[of]).astype(np.int32), again]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists)],
                    ["doc_id", "text_key", "key", "whole", "start", "stop", "again"])

    return run


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run that is still open."""
    for batch in batches:
        for part in slices(batch):
            rows, out = [], []
            for row, (text, runs) in enumerate(zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("runs").to_pylist())):
                rows += [row] * len(runs)
                out += [{**run, "text": text[run["start"]:run["stop"]]} for run in runs]
            take = pa.array(rows, pa.int64())
            column = lambda name, kind: pa.array([x[name] for x in out], kind)
            yield pa.RecordBatch.from_arrays(
                [column("key", pa.int64()), part.column("doc_id").take(take), part.column("text_key").take(take),
                 column("start", pa.int32()), column("settled", pa.bool_()), column("text", pa.binary())],
                ["key", "doc_id", "text_key", "start", "settled", "bytes"])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks of sorted rows that never part rows of one key."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.nbytes > BLOCK_BYTES:
            keys = held["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the stretches at ``a`` and ``b`` share, ``most`` at the utmost, by binary search over prefix hashes."""
    low, high = np.where(hashes.plain(a, most) == hashes.plain(b, most), most, 0), most.copy()
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live] + 1) // 2
        same = hashes.plain(a[live], middle) == hashes.plain(b[live], middle)
        low[live[same]], high[live[~same]] = middle[same], middle[~same] - 1
    return low


def sort_suffixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: PrefixHashes, groups: np.ndarray) -> np.ndarray:
    """The order of the suffixes at ``starts``, cut to ``lengths``, by their bytes: a merge sort, ties in the given order.

    The suffixes come by group, and only those of one group are compared by their bytes.

    Two suffixes compare by the byte after their common extension. The finished order is checked
    against the bytes; if equal hashes of different bytes have misled it, the bytes are sorted themselves.
    """
    n = len(starts)

    def compare(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Above 0 where suffix ``a`` is greater than ``b``, below where it is less, else 0; and their common extension."""
        sign, shared = np.where(groups[a] > groups[b], 1, -1), np.zeros(len(a), np.int64)
        near = np.flatnonzero(groups[a] == groups[b])
        a, b = a[near], b[near]
        common = common_extension(hashes, starts[a], starts[b], np.minimum(lengths[a], lengths[b]))
        byte = lambda x: np.where(common < lengths[x], data[np.minimum(starts[x] + common, len(data) - 1)].astype(np.int16), -1)
        sign[near], shared[near] = byte(a) - byte(b), common
        return sign, shared

    order, width = np.arange(n), 1
    while width < n:
        # Two sorted runs that already follow each other stay as they are.
        second = np.arange(width, n, 2 * width)
        unsorted = np.zeros(-(-n // (2 * width)), bool)
        unsorted[:len(second)] = compare(order[second - 1], order[second])[0] > 0
        slot = np.flatnonzero(np.repeat(unsorted, 2 * width)[:n])
        run = slot // width
        first = np.minimum((run ^ 1) * width, n)
        low, high = first.copy(), np.minimum(first + width, n)
        while len(live := np.flatnonzero(low < high)):  # how many of the other run go before this suffix
            middle = (low[live] + high[live]) // 2
            sign = compare(order[slot[live]], order[middle])[0]
            before = np.where(run[live] % 2 == 0, sign > 0, sign >= 0)  # the first run's suffix goes first if equal
            low[live[before]], high[live[~before]] = middle[before] + 1, middle[~before]
        merged = order.copy()
        merged[run // 2 * 2 * width + slot - run * width + low - first] = order[slot]
        order, width = merged, 2 * width

    raw = data.tobytes()
    sign, shared = compare(order[:-1], order[1:])
    pairs = zip(starts[order[:-1]].tolist(), starts[order[1:]].tolist(), shared.tolist())
    if (sign > 0).any() or any(raw[a:a + m] != raw[b:b + m] for a, b, m in pairs):
        stop = starts + lengths
        order = np.array(sorted(range(n), key=lambda i: (groups[i], raw[starts[i]:stop[i]])), np.int64)
    return order


def repeated_windows(data: np.ndarray, bounds: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """Positions whose next ``size`` bytes, within their run, also start at another position.

    ``bounds`` are those of the runs, ``owners`` the hashes of the grams that own them, one owner's runs together. Equal
    windows have the first place of that gram at the same distance, so the suffixes from all these
    places are sorted, and then grow to the left byte by byte: their order by one more byte is
    that byte's, then the order they had.
    """
    hashes = PrefixHashes(data)
    row = np.repeat(np.arange(len(owners)), np.diff(bounds))
    grams = hashes.of(np.arange(max(len(data) - GRAM + 1, 0)), GRAM)
    place = np.flatnonzero((grams == owners[row[:len(grams)]]) & (np.arange(len(grams)) + GRAM <= bounds[1:][row[:len(grams)]]))
    of = row[place]
    follows = np.concatenate(([False], of[1:] == of[:-1]))
    earliest = np.where(follows, np.roll(place, 1) + 1, bounds[of])  # a window before that has an earlier place of the gram
    end = bounds[of + 1]
    order = sort_suffixes(data, place, np.minimum(end - place, size), hashes, owners.view(np.int64)[of])
    found, raw = np.zeros(len(data), bool), data.tobytes()
    partner = np.full(len(place), -1)
    for back in range(size - GRAM + 1):
        order = order[place[order] - back >= earliest[order]]
        if back:
            order = order[np.argsort(data[place[order] - back], kind="stable")]
        whole = order[place[order] - back + size <= end[order]]
        at = place[whole] - back
        prefix = hashes.plain(at, size)
        equal = np.flatnonzero(prefix[1:] == prefix[:-1])
        left, right = whole[equal], whole[equal + 1]
        # A pair that was equal one byte further right needs only its new byte compared.
        known = (partner[left] == right) & (data[at[equal]] == data[at[equal + 1]])
        for k in np.flatnonzero(~known).tolist():
            a, b = int(at[equal[k]]), int(at[equal[k] + 1])
            known[k] = raw[a:a + size] == raw[b:b + size]
        partner[:] = -1
        partner[left[known]] = right[known]
        found[at[equal[known]]] = found[at[equal[known] + 1]] = True
    return np.flatnonzero(found)


def _sorted_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_keys(batches):
            texts = block["bytes"].cast(pa.large_binary()).combine_chunks()
            texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
            bounds = bounds - bounds[0]
            at = repeated_windows(data, bounds, block["key"].to_numpy().view(np.uint64), size)
            row = np.searchsorted(bounds, at, "right") - 1
            opens = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(row) != 0)))) if len(at) else np.zeros(0, np.int64)
            closes = np.append(opens[1:], len(at)) - 1 if len(at) else opens
            of = row[opens]
            spans = block.take(pa.array(of)).select(["doc_id", "text_key"])
            first = block["start"].to_numpy()[of] - bounds[of]
            spans = spans.append_column("start", pa.array((first + at[opens]).astype(np.int32))).append_column(
                "stop", pa.array((first + at[closes] + size).astype(np.int32)))
            yield from spans.filter(pa.array(~block["settled"].to_numpy()[of])).combine_chunks().to_batches()

    return run


def _digests(size: int):
    """Every window of each run, with a digest that only equal bytes share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, digests = [], [], []

            def block() -> pa.RecordBatch:
                of = batch.select(["doc_id", "text_key", "settled"]).take(pa.array(rows, pa.int64()))
                return pa.RecordBatch.from_arrays([*of.columns, pa.array(starts, pa.int32()), pa.array(digests, pa.binary())],
                                                  ["doc_id", "text_key", "settled", "start", "digest"])

            for row, (data, start) in enumerate(zip(batch.column("bytes").to_pylist(), batch.column("start").to_pylist())):
                for at in range(len(data) - size + 1):
                    rows.append(row)
                    starts.append(start + at)
                    digests.append(blake2b(data[at:at + size], digest_size=16).digest())
                    if len(rows) == DIGESTS:
                        yield block()
                        rows, starts, digests = [], [], []
            yield block()

    return run


def _contexts_of(kinds: DataFrame, texts: DataFrame) -> DataFrame:
    """The bytes of the first run of each kind."""
    listed = kinds.groupBy(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")).agg(
        F.collect_list(F.struct("key", "first.start", "first.stop", (F.col("copies") > 1).alias("settled"))).alias("runs"))
    found = texts.join(listed.hint("shuffle_hash"), texts["doc_id"].eqNullSafe(listed["_id"]) & (texts["text_key"] == listed["_key"]))
    return found.select("doc_id", "text_key", "text", "runs").mapInArrow(
        _contexts, "key long, doc_id long, text_key long, start int, settled boolean, bytes binary")


def repeated_spans(docs: DataFrame, size: int = 400, task_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, text_key, start, stop``: byte spans, some of which overlap, of all that occurs more than once.

    Runs of one owner meet in one task only up to ``task_bytes``.
    """
    texts = docs.select("doc_id", "text", text_key())
    columns = ["key", "whole", "start", "stop", "again"]
    packed = reuse(texts.mapInArrow(
        _runs(size), "doc_id long, text_key long, key array<long>, whole array<long>, start array<int>, stop array<int>, again array<boolean>"))
    runs = packed.select("doc_id", "text_key", F.inline(F.arrays_zip(*columns)))
    place = F.struct("doc_id", "text_key", "start", "stop")
    kinds = runs.groupBy("key", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"), F.max("again").alias("again"))
    kinds = reuse(kinds)
    settled = runs.join(kinds.where("copies > 1").select("key", "whole"), ["key", "whole"], "left_semi").select("doc_id", "text_key", "start", "stop")
    # Runs that differ as a whole may share windows; one run of each kind is enough for the others to meet.
    mixed = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("key", F.lit(True).alias("mixed"))
    still_open = kinds.join(mixed, "key", "left").where("mixed OR (again AND copies = 1)")
    length = F.col("first.stop") - F.col("first.start")
    crowded = reuse(still_open.groupBy("key").agg(F.sum(length).alias("n_bytes")).where(F.col("n_bytes") > task_bytes).select("key"))
    spans = "doc_id long, text_key long, start int, stop int"
    if crowded.isEmpty():
        few = still_open
    else:
        few = still_open.join(crowded, "key", "left_anti")
        windows = _contexts_of(still_open.join(crowded, "key", "left_semi"), texts).mapInArrow(
            _digests(size), "doc_id long, text_key long, settled boolean, start int, digest binary")
        repeated = windows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
        settled = settled.unionAll(windows.where("NOT settled").join(repeated, "digest", "left_semi").select(
            "doc_id", "text_key", "start", (F.col("start") + size).alias("stop")))
    return settled.unionAll(_contexts_of(few, texts).repartition("key").sortWithinPartitions("key").mapInArrow(_sorted_windows(size), spans))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            kept, removed, runs = [], [], []
            for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans").to_pylist()):
                text, merged = text or b"", []
                for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                borders = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
                removed.append(sum(b - a for a, b in merged))
                runs.append(len(merged))
            rest = [n for n in part.schema.names if n not in ("spans", "text")]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in rest), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                [*rest, "kept", "n_removed", "n_spans"])


def drop_repeated(docs: DataFrame, size: int = 400) -> DataFrame:
    """``docs`` with ``kept``, the text's UTF-8 bytes outside all repeated passages of ``size`` bytes or more.

    Every place of a repeated passage is removed, also two in one document; matches never reach
    from one document into the next. Also adds ``n_removed`` (bytes) and ``n_spans`` (removed runs).
    ``kept`` replaces the text, which it may cut inside a character. A missing text counts as empty.
    Rows that share an id are documents of their own; an empty table gives no rows.
    """
    spans = repeated_spans(docs, size).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    # Dealt out as in repeated_spans, so that Spark can use that shuffle of the texts again.
    rows = pack(docs, "doc_id", "text").withColumn("text_key", text_key())
    joined = rows.join(spans.hint("shuffle_hash"), rows["doc_id"].eqNullSafe(spans["_id"]) & (rows["text_key"] == spans["_key"]), "left")
    out = joined.select("doc_id", "rest", "text", "spans")
    schema = f"doc_id {out.schema['doc_id'].dataType.simpleString()}, rest {out.schema['rest'].dataType.simpleString()}"
    return unpack(out.mapInArrow(_cut, f"{schema}, kept binary, n_removed long, n_spans long"), docs.drop("text"), "kept", "n_removed", "n_spans")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeated, and the digest of what stays."""
    return drop_repeated(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
