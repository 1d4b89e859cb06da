"""Repair of damaged conversations: the cheapest edits that make speakers alternate again.

A repaired conversation has an optional system turn, then user and assistant turns in pairs. Each turn is
kept (K), given another speaker (R) or deleted (D), and empty turns may be inserted (I). The edits of a
conversation, in order, are its audit. Among the cheapest edits the audit that is first in ASCII order wins.

One whole number carries both: its high digits are the cost, its low digits the audit's letters at fixed
places, with zeros after the end. So the smallest number is the answer, and the search is an ordinary
shortest path over (turn, last speaker).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.session import reuse

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials of the speakers that may come next
LETTERS = " DIKR"  # a letter's digit is its place here; 0 is the padding
STRETCH = 32  # turns between two shortenings of the numbers
WIDTH = 3 * STRETCH + 8  # letters that a number has room for
COST = 3 * WIDTH  # bits below the cost


def _digits(letters: str) -> int:
    return sum(LETTERS.index(letter) << (COST - 3 * (i + 1)) for i, letter in enumerate(letters))


class Repair:
    """Shortest path over the turns of one conversation, which are added one by one.

    ``paths`` holds for each last speaker the smallest number, how many letters it has, how many of them only
    decide its order, and the letters taken out of it before. After every ``STRETCH`` turns all letters are taken
    out but those that decide the order of two paths. So a step takes the same time in a conversation of any length.
    """

    def __init__(self):
        self.paths = {"": (0, 0, 0, None)}
        self.turns = 0

    @staticmethod
    def _edit(best: dict, path: tuple, letter: str, cost: int, speaker: str) -> None:
        number, used, marks, taken = path
        number += (cost << COST) + (LETTERS.index(letter) << (COST - 3 * (used + 1)))
        if speaker not in best or number < best[speaker][0]:
            best[speaker] = (number, used + 1, marks, taken)

    def _insert(self) -> dict:
        best = dict(self.paths)
        for last, path in self.paths.items():
            if last != "u":
                self._edit(best, path, "I", INSERT, "u")
        if "u" in best:
            self._edit(best, best["u"], "I", INSERT, "a")
        return best

    def add(self, initial: str, fault: str | None) -> None:
        best: dict = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for last, path in self._insert().items():
            self._edit(best, path, "D", DELETE, last)
            if fault not in ("blank", "duplicate"):
                if initial and initial in FOLLOWS[last]:
                    self._edit(best, path, "K", extra, initial)
                self._edit(best, path, "R", REROLE + extra, "a" if last == "u" else "u")
        self.paths = best
        self.turns += 1
        if self.turns % STRETCH == 0:
            self._shorten()

    @staticmethod
    def _letters(path: tuple) -> str:
        return "".join(LETTERS[path[0] >> (COST - 3 * (i + 1)) & 7] for i in range(path[1]))

    def _shorten(self) -> None:
        words = {last: self._letters(path) for last, path in self.paths.items()}
        forks = {len(commonprefix((a, b))) for a in words.values() for b in words.values()}
        for last, (number, _, marks, taken) in self.paths.items():
            word = words[last]
            # A path that goes on where another one ends keeps all letters from there on.
            end = min((len(w) for w in words.values() if w != word and word.startswith(w)), default=len(word))
            kept = "".join(word[i] for i in sorted(forks) if i < end) + word[end:]
            self.paths[last] = ((number >> COST << COST) + _digits(kept), len(kept), len(kept), (taken, word[marks:]))

    def finish(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair."""
        ends = self._insert()
        number, used, marks, taken = min(ends[last] for last in ("", "a") if last in ends)
        parts = [self._letters((number, used))[marks:]]
        while taken:
            taken, letters = taken
            parts.append(letters)
        return number >> COST, "".join(reversed(parts))


def _in_order(turns: DataFrame, *first) -> DataFrame:
    """Each conversation in one partition, by turn (nulls first), then by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in order with the first of their faults."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    return _in_order(turns.repartition("conv_id").withColumn("fault", fault)).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")


PLAN = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string"}


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def end() -> tuple:
        gaps = 0 if high is None else high - low + 1 - distinct
        return (conv, gaps, *faults.values(), illegal, *repair.finish())

    repair = None
    for batch in batches:
        done = []
        for key, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or key != conv:
                if repair:
                    done.append(end())
                conv, repair, before, illegal, faults = key, Repair(), None, 0, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                low, high, distinct = None, None, 0
            if turn is not None and turn != high:
                low, high, distinct = (turn if low is None else low), turn, distinct + 1
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            repair.add(initial, fault)
        yield _batch(done, ["conv_id", *PLAN], [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()])
        key_type = batch.schema.field("conv_id").type
    if repair:
        yield _batch([end()], ["conv_id", *PLAN], [key_type, *[pa.int64()] * 6, pa.string()])


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


def _key(turns: DataFrame) -> str:
    return f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation its faults and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, a null role or text counts
    as a space. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose speakers may not follow each other.
    Each turn counts under its first fault: ``blank``, ``duplicate`` (same role and text earlier in the conversation)
    or ``truncated`` (no final stop). Repeated rows are duplicates. Turns of equal number go by role, then by text.
    Without turns there are no rows. A conversation is read in order by one task, which keeps only its audit in memory.
    """
    columns = ", ".join(f"{name} {kind}" for name, kind in PLAN.items())
    return _marked(_filled(turns)).mapInArrow(_plan, f"{_key(turns)}, {columns}")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the audit that comes before a conversation's turns."""
    audit, at, place, last = "", 0, 0, ""

    def put(role: str, text: str) -> None:
        nonlocal place, last
        done.append((conv, place, role, text))
        place, last = place + 1, role[:1]

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            put("assistant" if last == "u" else "user", "")
            at += 1

    conv, key_type = None, None
    for batch in batches:
        done: list[tuple] = []
        key_type = batch.schema.field("conv_id").type
        for key, role, text, plan in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
            if plan is not None:
                insert()
                conv, audit, at, place, last = key, plan, 0, 0, ""
                continue
            insert()
            edit = audit[at]
            at += 1
            if edit != "D":
                put(role if edit == "K" else "assistant" if last == "u" else "user", text)
        yield _batch(done, ["conv_id", "place", "role", "text"], [key_type, pa.int64(), pa.string(), pa.string()])
    if key_type:
        done = []
        insert()
        yield _batch(done, ["conv_id", "place", "role", "text"], [key_type, pa.int64(), pa.string(), pa.string()])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair (``conv_id``, ``place`` from 0, ``role``, ``text``), each conversation in order in one partition.

    ``plans`` is what ``plan_repairs`` returned for the same turns.
    """
    rows = _filled(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = plans.select("conv_id", "audit")
    both = rows.unionByName(audits, allowMissingColumns=True)
    return _in_order(both, F.col("audit").isNull()).mapInArrow(_apply, f"{_key(turns)}, place long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, key_type = None, None, None
    for batch in batches:
        done = []
        key_type = batch.schema.field("conv_id").type
        for key, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
        yield _batch(done, ["conv_id", "repaired_sha256"], [key_type, pa.string()])
    if digest:
        yield _batch([(conv, digest.hexdigest())], ["conv_id", "repaired_sha256"], [key_type, pa.string()])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text (``role:text`` lines) for every id in ``conversations``.

    An id without turns has zeros, an empty audit and the digest of an empty text.
    """
    plans = reuse(plan_repairs(turns))
    digests = repaired_turns(turns, plans).mapInArrow(_digests, f"{_key(turns)}, repaired_sha256 string")
    ids = conversations.select("conv_id").distinct()
    for found in (plans, digests):
        found = found.withColumnRenamed("conv_id", "_id")
        ids = ids.join(found, ids["conv_id"].eqNullSafe(found["_id"]), "left").drop("_id")
    empty = {name: "" if kind == "string" else 0 for name, kind in PLAN.items()}
    return ids.fillna(empty | {"repaired_sha256": hashlib.sha256().hexdigest()}, [*PLAN, "repaired_sha256"])
