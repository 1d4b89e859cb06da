"""Small document tables, all made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "harbour lantern quiet river stone maple copper signal winter garden orbit velvet cedar ember".split()


def prose(rng: random.Random, words: int, per_line: int = 12) -> str:
    picked = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words)]
    return "\n".join(" ".join(picked[i:i + per_line]) for i in range(0, words, per_line))


def frame(spark, texts, ids=None, schema=SCHEMA):
    """A documents table of the given texts, numbered from 0 unless ids are given."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in zip(ids, texts)], schema)
