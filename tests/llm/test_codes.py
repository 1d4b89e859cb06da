import hashlib
import math

import numpy as np
import pytest

from freightlens.llm import codes


def brute_force(rows, parts=16, entries=64, rounds=2):
    """The same codes in Python's integers, every part against every entry; ``rows`` are (vec_id, vector, label)."""
    cut = lambda v: [v[i:i + len(v) // parts] for i in range(0, len(v), len(v) // parts)]
    fine = [(i, cut([math.floor(256 * float(x)) for x in v]), label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    fine.sort(key=lambda r: r[:2])
    books = [[r[1][p] for r in fine[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign(part, book):
        return min((far(part, entry), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in fine:
                groups.setdefault(assign(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    out, by_label = [], {}
    for i, v, label in fine:
        found = [assign(part, book) for part, book in zip(v, books)]
        error = sum(f[0] for f in found)
        by_label[label] = by_label.get(label, 0) + error
        out.append((i, "".join(f"{f[1]:02x}" for f in found), error, label))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, code, error, by_label[label], digest) for i, code, error, label in out]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_over_the_embeddings_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    assert sorted(map(tuple, codes.vector_codes(spark, path).collect())) == sorted(brute_force(rows))


def test_nearest_entry_is_that_of_brute_force_also_with_ties_and_large_numbers():
    rng = np.random.default_rng(2)
    for scale in (2, 30, 10**9):
        entries = rng.integers(-scale, scale, (40, 4))
        points = np.concatenate((rng.integers(-scale, scale, (500, 4)), entries))
        if scale > 2**24:
            entries, points = entries.astype(object), points.astype(object)
        pivots = codes.far_apart(entries)
        stored = codes.roots(points, pivots).astype(np.float32).astype(np.float64)
        best, error = codes.nearest_entries(points, stored, entries, pivots)
        every = codes.squares(points[:, None], entries[None])
        assert (best == np.array([list(row).index(min(row)) for row in every])).all() and (error == every.min(1)).all()


def test_odd_vectors(spark):
    rows = [(2, [0.5, -0.1, 3.0], 1), (1, [0.5, 0.5, 0.5], None), (1, [0.5, 0.5, 0.5], None), (None, [1e30, 0.0, 0.0], 1), (3, None, 1),
            (4, [None, 1.0, 1.0], 1), (5, [math.nan] * 3, 1), (6, [math.inf] * 3, 1), (7, [], 1), (8, [1.0], 1)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<double>, label int, code int, error string")
    found, books = codes.compress(codes.whole_components(table), parts=2, entries=2)
    got = sorted(((r.vec_id, r.label, r.code) for r in found.collect()), key=str)
    assert [g[0] for g in got] == [1, 1, 2, None] and got[0] == got[1]
    assert len(books) == 2 and books[0].shape == (2, 2)
    none, books = codes.compress(codes.whole_components(table.where("vec_id = 3")))
    assert none.count() == 0 and books == []
