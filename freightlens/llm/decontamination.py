"""Benchmark items inside training text: BM25 retrieval with block-max WAND, then verification.

The items are the indexed side and every passage of the corpus is a query. Scores are divided by
the item's score against itself, so one threshold suits short and long items.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import documents, read
from freightlens.llm.words import shingles, slices, word_hashes

BLOCK = 32
GRAM = 3
LAST_SENTENCE = regex.compile(r"(?s)^(.*[.!?:\n])\s*(\S.*)$")
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def question_and_answer(text: str) -> tuple[str, str]:
    """An item without an answer column: its last sentence or line answers what stands before it."""
    match = LAST_SENTENCE.match(text.strip())
    return match.groups() if match else (text, "")


def runs_of(text: str) -> tuple[int, set[int]]:
    """All three-word runs of a question or answer; a shorter text is one run of its own length."""
    words, bounds = word_hashes(pa.array([text]))
    size = min(GRAM, len(words))
    return size, set(shingles(words, bounds, size)[0].tolist()) if size else set()


class ItemIndex:
    """Inverted BM25 index of items of similar length, with the best weight per posting and per block."""

    def __init__(self, items: list[tuple], threshold: float, k1: float = 1.2, b: float = 0.75):
        self.threshold = threshold
        self.ids = [item_id for item_id, *_ in items]
        words, bounds = word_hashes(pa.array([f"{q}\n{a}" for _, q, a, *_ in items], pa.string()))
        lengths = np.diff(bounds)
        self.longest = int(lengths.max())
        key, counts = np.unique(np.stack([words, np.repeat(np.arange(len(items)), lengths).astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, term, df = np.unique(key[0], return_inverse=True, return_counts=True)
        item = key[1].astype(np.int64)
        idf = np.log(1 + (len(items) - df + 0.5) / (df + 0.5))[term]
        weight = idf * counts * (k1 + 1) / (counts + k1 * (1 - b + b * lengths[item] / lengths.mean()))
        weight /= np.bincount(item, weight, len(items))[item]
        self.best = np.zeros(len(self.terms))
        np.maximum.at(self.best, term, weight)
        self.postings = []
        for start, end in zip(np.cumsum(df) - df, np.cumsum(df)):
            blocks = [(int(item[min(at + BLOCK, end) - 1]), float(weight[at:min(at + BLOCK, end)].max())) for at in range(start, end, BLOCK)]
            self.postings.append((item[start:end].tolist(), weight[start:end].tolist(), blocks))
        # An item's commonest terms reach half the threshold at most; the others, its telling terms, must bring the rest.
        order = np.lexsort((-df[term], item))
        running = np.cumsum(weight[order]) - np.arange(len(items))[item[order]]  # items weigh 1 in all
        telling = running > threshold / 2
        common = np.bincount(item[order], weight[order] * ~telling, len(items))
        self.needed = threshold - common - 1e-9
        order = order[telling]
        order = order[np.argsort(term[order], kind="stable")]
        self.telling = item[order], weight[order], np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        self.grams = [(runs_of(q), runs_of(a)) for _, q, a, *_ in items]
        # Where the answer is only a guess, the item as a whole tells a leak too.
        self.whole = {at: runs_of(f"{q}\n{a}") for at, (_, q, a, *guessed) in enumerate(items) if any(guessed)}

    def retrieve(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that score the threshold or more for a query of distinct terms."""
        threshold = self.threshold
        cursors = [[self.postings[t][0][0], t, 0] for t in terms]  # next item, term, place in the posting list
        heapq.heapify(cursors)
        found = []
        while cursors:
            # The pivot is the first item at which the bounds of the terms up to it reach the threshold.
            ordered, bound, pivot = sorted(cursors), 0.0, None
            for at, (item, term, _) in enumerate(ordered):
                bound += self.best[term]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return found
            upto = at + 1
            while upto < len(ordered) and ordered[upto][0] == pivot:
                upto += 1
            near, blocks_end, block_bound = ordered[:upto], None, 0.0
            for _, term, place in near:
                block = next(((end, best) for end, best in self.postings[term][2][place // BLOCK:] if end >= pivot), None)
                if block:
                    block_bound += block[1]
                    blocks_end = block[0] if blocks_end is None else min(blocks_end, block[0])
            target = pivot
            if block_bound < threshold:  # no item up to the nearest block end can do
                beyond = ordered[upto][0] if upto < len(ordered) else blocks_end + 1
                target = max(pivot + 1, min(blocks_end + 1, beyond))
            elif ordered[0][0] == pivot:
                score = sum(self.postings[term][1][place] for _, term, place in near)
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            cursors = ordered[upto:]
            for item, term, place in near:
                items = self.postings[term][0]
                while place < len(items) and items[place] < target:
                    place += 1
                if place < len(items):
                    cursors.append([items[place], term, place])
        return found


class ShortItems:
    """Items of one number of words, found where all these words stand in a row."""

    def __init__(self, words: int, items: list[tuple]):
        self.words = words
        runs = shingles(*word_hashes(pa.array([f"{q}\n{a}" for _, q, a, *_ in items], pa.string())), words)[0]
        order = np.argsort(runs, kind="stable")
        self.runs, self.ids = runs[order], [items[i][0] for i in order]

    def found(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """``(text, item_id)`` of every item that a text holds."""
        runs, row = shingles(words, bounds, self.words)
        first, last = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, "right")
        return {(int(row[at]), self.ids[i]) for at in np.flatnonzero(last > first) for i in range(first[at], last[at])}


def _leaks(indexes: list[ItemIndex], short: list[ShortItems], overlap: float):
    """Search windows of twice the longest item, one item's length apart: each copy of an item lies whole in one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, bounds = word_hashes(part.column("text"))
                best: dict[tuple[int, int], tuple] = {key: (1.0, 1.0, 1.0) for items in short for key in items.found(words, bounds)}
                for index in indexes:
                    for row, start, end, terms in _windows(index, words, bounds):
                        grams = {n: set(shingles(words[start:end], np.array([0, end - start]), n)[0].tolist()) for n in range(1, GRAM + 1)}
                        for item, score in index.retrieve(terms):
                            share = lambda runs: len(runs[1] & grams[runs[0]]) / len(runs[1]) if runs[1] else 1.0
                            question, answer = map(share, index.grams[item])
                            if min(question, answer) >= overlap or item in index.whole and share(index.whole[item]) >= overlap:
                                key = (row, index.ids[item])
                                best[key] = max(best.get(key, ()), (score, question, answer))
                ids = part.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([r for r, _ in best], pa.int64())), pa.array([i for _, i in best], pa.int64()),
                     *(pa.array([v[k] for v in best.values()], pa.float64()) for k in range(3))],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def _windows(index: ItemIndex, words: np.ndarray, bounds: np.ndarray):
    """The windows with enough telling terms of some item: ``(text, start, end, terms)``."""
    items, weights, spans = index.telling
    step = index.longest
    place = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    member = index.terms[place] == words
    at = np.flatnonzero(member & (np.diff(spans) > 0)[place])
    row = np.searchsorted(bounds, at, "right") - 1
    firsts = np.cumsum(np.concatenate(([0], np.diff(bounds) // step + 2)))[:-1]  # numbers of windows, two spare a text
    window = firsts[row] + (at - bounds[row]) // step + 1
    # A word lies in the window that starts with its step and in the one that starts a step before.
    key = np.unique(np.concatenate((window, window - 1)) * len(index.terms) + np.tile(place[at], 2))
    window, term = key // len(index.terms), key % len(index.terms)
    many = spans[term + 1] - spans[term]
    posting = np.arange(many.sum()) + np.repeat(spans[term] - (np.cumsum(many) - many), many)
    pair, of = np.unique(np.repeat(window, many) * len(index.ids) + items[posting], return_inverse=True)
    enough = np.bincount(of, weights[posting], len(pair)) >= index.needed[pair % len(index.ids)]
    for window in np.unique(pair[enough] // len(index.ids)):
        row = int(np.searchsorted(firsts, window, "right") - 1)
        first = int(window - firsts[row]) - 1
        start, end = int(bounds[row]) + max(0, first) * step, min(int(bounds[row + 1]), int(bounds[row]) + (first + 2) * step)
        yield row, start, end, np.unique(place[start:end][member[start:end]]).tolist()


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6,
               min_words: int = 5, index_bytes: int = 16 << 20) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, item_id``, score and overlaps of the best passage.

    ``items`` has ``item_id, question, answer`` (missing ones count as empty; an item without an
    answer is judged by its question). Every passage of every whole text is a query, and every
    item that scores ``threshold`` or more is then held against the passage: of its question's and
    of its answer's three-word runs, ``overlap`` must occur there. Where the optional column
    ``guessed`` says that the answer is only a guess, ``overlap`` of the runs of the whole item will
    do as well. Items under ``min_words`` words
    have too few runs for that; a leak must hold all their words in a row. An index goes to every task, so items are
    indexed in blocks of ``index_bytes`` of text; each block is searched in turn, whatever their number.
    """
    spark = docs.sparkSession
    guessed = F.coalesce("guessed", F.lit(False)) if "guessed" in items.columns else F.lit(False)
    text = items.select("item_id", F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"),
                        guessed.alias("guessed")).distinct()
    size = F.octet_length("question") + F.octet_length("answer")
    total = text.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    blocks = -(-total // index_bytes)
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        rows = text.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)) == block).collect()
        by_length: dict[int, list] = {}
        short: dict[int, list] = {}
        for r in sorted(rows, key=lambda r: (r.item_id is None, r.item_id or 0, r.question)):
            words = len(word_hashes(pa.array([f"{r.question}\n{r.answer}"]))[0])
            if words:
                group = by_length if words >= min_words else short
                group.setdefault(words.bit_length() if words >= min_words else words, []).append((r.item_id, r.question, r.answer, r.guessed))
        if by_length or short:
            indexes = [ItemIndex(group, threshold) for _, group in sorted(by_length.items())]
            rows_of = _leaks(indexes, [ShortItems(*group) for group in sorted(short.items())], overlap)
            found = found.unionAll(docs.select("doc_id", "text").mapInArrow(rows_of, FOUND))
    return found


def benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark's items; its table has no answers, so they are guessed."""
    parts = F.udf(question_and_answer, "question string, answer string", useArrow=False)
    return read(spark, sf_dir, "benchmark").where(F.col("text").isNotNull()).select("item_id", parts("text").alias("qa")).select(
        "item_id", "qa.*", F.lit(True).alias("guessed"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document and benchmark item found in it, over all documents."""
    return find_leaks(documents(spark, sf_dir), benchmark_items(spark, sf_dir))
