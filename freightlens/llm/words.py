"""Vectorised words of whole texts: one 64-bit hash per word, computed on Arrow buffers.

A word is a longest run of ASCII letters, ASCII digits and non-ASCII characters of the
lower-cased text. Hashes are equal for equal words and differ otherwise but for chance
(about 2**-60 a pair).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (one multiply-xorshift round each way)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of BASE modulo 2**64."""
    out = np.full(n, BASE, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array (null: empty) and each text's bounds in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text, to bound working memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text the bounds of its words among them."""
    data, bounds = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    inside = WORD_BYTE[data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside.copy()
    edges = bounds[:-1][bounds[:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    at = np.flatnonzero(inside)
    length = np.diff(np.append(np.searchsorted(at, starts), len(at)))
    first = np.cumsum(length) - length
    place = np.arange(len(at)) - np.repeat(first, length)
    codes = BYTE_CODES[data[at]] * powers(int(length.max()))[place]
    return mix(np.add.reduceat(codes, first)), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text that each belongs to.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    value = np.zeros(len(words), np.uint64)
    left = bounds[1:][text] - np.arange(len(words))
    for k in range(width):
        nxt = np.concatenate((words[k:], np.zeros(min(k, len(words)), np.uint64)))
        value = value * np.uint64(BASE) + np.where(left > k, nxt, np.uint64(k + 1))
    keep = (left >= width) | ((counts[text] < width) & (left == counts[text]))
    return mix(value[keep]), text[keep]
