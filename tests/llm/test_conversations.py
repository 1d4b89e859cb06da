import hashlib
import random
import re
from functools import cache

import pytest

from freightlens.llm.conversations import Repair, plan_repairs, repair_report, repaired_turns


def brute_force(turns):
    """Cheapest (cost, audit) over all edits; ``turns`` are (initial, fault)."""
    @cache
    def best(i, out, inserts):
        found = []
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", out):
                found.append((0, ""))
        else:
            initial, fault = turns[i]
            extra = 3 if fault == "truncated" else 0
            found.append((4, "D", best(i + 1, out, inserts)))
            if fault not in ("blank", "duplicate"):
                found.append((extra, "K", best(i + 1, out + (initial or "?"), inserts)))
                found += [(3 + extra, "R", best(i + 1, out + r, inserts)) for r in "ua"]
        if inserts:
            found += [(3, "I", best(i, out + r, inserts - 1)) for r in "ua"]
        sums = [f if len(f) == 2 else (f[0] + f[2][0], f[1] + f[2][1]) for f in found if len(f) == 2 or f[2]]
        return min(sums, default=None)
    return best(0, "", 4)


def test_cheapest_edits_are_those_of_brute_force():
    rng = random.Random(5)
    for n in [0, 1, 2, 3, 4, 5] * 50:
        turns = [(rng.choice(["s", "u", "a", "u", "a", " ", ""]), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(n)]
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        assert repair.finish() == brute_force(tuple(turns)), turns


def plain_path(turns):
    """The same shortest path with whole audits as strings, one for each (last speaker, audit length)."""
    def put(paths, last, cost, audit):
        key = last, len(audit)
        paths[key] = min(paths.get(key, (cost, audit)), (cost, audit))

    def inserted(paths):
        out = dict(paths)
        for _ in range(2):
            for (last, _), (cost, audit) in list(out.items()):
                put(out, "a" if last == "u" else "u", cost + 3, audit + "I")
        return out

    paths = {("", 0): (0, "")}
    for initial, fault in turns:
        after = {}
        for (last, _), (cost, audit) in inserted(paths).items():
            extra = 3 * (fault == "truncated")
            put(after, last, cost + 4, audit + "D")
            if fault not in ("blank", "duplicate"):
                if initial + last in ("s", "u", "us", "au", "ua"):
                    put(after, initial, cost + extra, audit + "K")
                put(after, "a" if last == "u" else "u", cost + 3 + extra, audit + "R")
        low = min(after.values())[0]
        paths = {k: v for k, v in after.items() if v[0] <= low + 20}
    return min(v for (last, _), v in inserted(paths).items() if last in ("", "a"))


@pytest.mark.parametrize("speakers", ["u", "a", "ua", "uaa", "sua", "s"])
def test_long_conversations_need_no_longer_numbers(speakers):
    rng = random.Random(len(speakers))
    turns = [(rng.choice(speakers), rng.choice([None] * 5 + ["duplicate", "truncated", "blank"])) for _ in range(300)]
    for given in (turns, [(speakers[0], None)] * 150, [(speakers[-1], None)] + [("u", "duplicate")] * 200 + turns[:40]):
        repair = Repair()
        for turn in given:
            repair.add(*turn)
        assert repair.finish() == plain_path(given)
        assert all(path[0].bit_length() < 400 for path in repair.paths.values())


def rows(spark, data, schema="conv_id long, turn long, role string, text string"):
    return spark.createDataFrame(data, schema)


def test_odd_conversations(spark):
    # Made-up chats.
    turns = rows(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "And"), (1, 5, "assistant", "Yes!  \n"),
        (2, None, "assistant", "I start."), (2, 3, None, None), (2, 4, "user", ""),
        (3, 0, "system", "Be kind."), (4, 0, "user", "a.\t"), (4, 0, "user", "B?")])
    ids = rows(spark, [(i, 0, None, None) for i in (1, 2, 3, 4, 9, 9)])
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 1, 1, 7, "KKDKK", sha("user:Hi.", "assistant:Hello.", "user:And", "assistant:Yes!  \n")),
        2: (0, 2, 0, 0, 2, 11, "IKDD", sha("user:", "assistant:I start.")),
        3: (0, 0, 0, 0, 0, 4, "D", sha()),
        4: (0, 0, 0, 0, 1, 3, "KR", sha("user:B?", "assistant:a.\t")),
        9: (0, 0, 0, 0, 0, 0, "", sha())}
    plans = plan_repairs(turns)
    kept = [tuple(r) for r in repaired_turns(turns, plans).where("conv_id = 2").collect()]
    assert kept == [(2, 0, "user", ""), (2, 1, "assistant", "I start.")]
    assert plan_repairs(turns.limit(0)).count() == 0 == repaired_turns(turns.limit(0), plans.limit(0)).count()


def test_a_very_long_text_and_further_columns(spark):
    long = "word " * 600_000
    turns = rows(spark, [(1, 0, "user", long + "."), (1, 1, "assistant", long)]).selectExpr("*", "1 AS audit", "'x' AS fault", "2 AS place")
    row = repair_report(turns, turns).first()
    assert (row.cost, row.audit, row.truncated) == (3, "KK", 1)
    assert row.repaired_sha256 == hashlib.sha256(f"user:{long}.\nassistant:{long}".encode()).hexdigest()
