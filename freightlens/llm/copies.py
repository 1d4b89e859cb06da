"""Near copies among documents: ProbMinHash signatures, banding, exact verification, classes.

Texts are the nodes of a graph, known by their MD5 digest; equal texts are one node from the
start. Each node is first compared with one other that shares bands of its signature. Nodes whose bands
still hold several classes get a second, much longer signature. Of those, all pairs of different classes
are candidates that share a band, unless the long signatures put their similarity clearly below the
threshold. A candidate pair is a link if the Jaccard similarity of the two sets of five-word shingles,
taken from the whole texts, reaches the threshold. A class is a connected component of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import documents
from freightlens.llm.words import BASE, mix, shingles, slices, word_hashes
from freightlens.session import reuse

WIDTH = 5
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
# The long signature keeps two bits of each register. Registers that differ agree in them by chance in a quarter of cases.
LONG_REGISTERS = 960
LOW_BITS = 0x5555555555555555
# How far, in standard errors, the estimate of a long signature may fall short of the threshold.
ERRORS = 4


def _uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper bits of hashes."""
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 1) / 2**53


def prob_minhash(ids: np.ndarray, weights: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signatures of weighted sets, one row each; every set has an element.

    Each element sends a Poisson process of arrivals, at a rate equal to its weight, to random
    registers; a register keeps the element that arrives first. Two sets agree in a register with
    the probability Jaccard similarity. Arrivals are drawn up to a horizon by which all registers
    are likely filled; sets for which that fails draw again up to a later one.
    """
    n = len(bounds) - 1
    signature = np.zeros((n, registers), np.uint64)
    rates = np.add.reduceat(weights, bounds[:-1])
    owner = np.repeat(np.arange(n), np.diff(bounds))
    horizon, open_sets = registers * (np.log(registers) + 3) / rates, np.ones(n, bool)
    while open_sets.any():
        live = np.flatnonzero(open_sets[owner])
        time, step = np.zeros(len(live)), 0
        first, winner = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
        while len(live):
            step += 1
            seed = ids[live] + np.uint64(step * BASE % 2**64)
            time = time - np.log(_uniform(seed)) / weights[live]
            early = time <= horizon[owner[live]]
            live, time, seed = live[early], time[early], seed[early]
            slot = owner[live] * registers + (mix(seed ^ np.uint64(BASE)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, slot, time)
            won = first[slot] == time
            winner[slot[won]] = ids[live[won]]
        full = open_sets & np.isfinite(first.reshape(n, -1)).all(1)
        signature[full] = winner.reshape(n, -1)[full]
        open_sets &= ~full
        horizon *= 2
    return signature


def _lists(rows: np.ndarray, filled: np.ndarray, n: int) -> pa.ListArray:
    """``n`` lists: the rows at the places ``filled``, empty ones elsewhere."""
    sizes = np.zeros(n + 1, np.int32)
    sizes[filled + 1] = rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(rows.ravel()))


def _signatures(texts: pa.Array, registers: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the texts that have words, and their signatures.

    Every distinct shingle weighs 1, so that signatures estimate the similarity of sets that links are judged by.
    """
    grams, owner = shingles(*word_hashes(texts), WIDTH)
    key = np.unique((owner.astype(np.uint64) << np.uint64(44)) | (grams >> np.uint64(20)))
    filled, starts = np.unique((key >> np.uint64(44)).astype(np.int64), return_index=True)
    if not len(filled):
        return filled, np.zeros((0, registers), np.uint64)
    return filled, prob_minhash(mix(key & np.uint64(2**44 - 1)), np.ones(len(key)), np.append(starts, len(key)), registers)


def band_hashes(texts: pa.Array) -> pa.ListArray:
    """The band hashes of whole texts; none for a text without words."""
    filled, signature = _signatures(texts, REGISTERS)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(filled), BANDS)).copy()
    for r in range(ROWS):
        bands = mix(bands * np.uint64(BASE) + signature[:, r::ROWS])
    return _lists(bands.view(np.int64), filled, len(texts))


def long_signatures(texts: pa.Array) -> pa.ListArray:
    """Two bits of each of ``LONG_REGISTERS`` registers, 32 registers to a number."""
    filled, signature = _signatures(texts, LONG_REGISTERS)
    pairs = (signature & np.uint64(3)).reshape(len(filled), -1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    return _lists(np.bitwise_or.reduce(pairs, axis=2).view(np.int64), filled, len(texts))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("node"), band_hashes(part.column("text"))], ["doc_id", "node", "bands"])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_arrays([part.column("node"), long_signatures(part.column("text"))], ["node", "signature"])


def _similar(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                sets = []
                for side in ("text_a", "text_b"):
                    grams, owner = shingles(*word_hashes(part.column(side)), WIDTH)
                    cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
                    sets.append([np.unique(grams[s:e]) for s, e in zip(cuts, cuts[1:])])
                keep = []
                for a, b in zip(*sets):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(common > 0 and common >= threshold * (len(a) + len(b) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def node_of(text: str = "text") -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))).alias("node")


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` of nodes whose whole texts (``node, text``) are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(threshold), "a binary, b binary")


@contextmanager
def plain_plans(spark: SparkSession) -> Iterator[None]:
    """Don't infer filters from earlier steps: over many checkpointed joins their number explodes."""
    setting = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: equal roots where a path of links leads.

    Each round points every node at the one with most links among itself and its neighbours (of
    equals, at random), then replaces nodes by what they point at, which leaves a fraction of them.
    """
    with plain_plans(links.sparkSession):
        edges, levels = reuse(links.select("a", "b").where("a != b")), []
        while not edges.isEmpty():
            both = edges.unionAll(edges.select("b", "a"))
            degree = both.groupBy("b").agg((-F.count(F.lit(1))).alias("links"))
            own = both.select("a", F.col("a").alias("b")).distinct()
            rank = F.struct("links", F.xxhash64(F.lit(len(levels)), "b").alias("random"), "b")
            near = both.unionAll(own).join(degree, "b").groupBy("a").agg(F.min(rank).alias("best"))
            parents = reuse(near.select(F.col("a").alias("node"), F.col("best.b").alias("root")))
            levels.append(parents)
            edges = edges.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b").where("pa != pb")
            edges = reuse(edges.select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct())
        if not levels:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
        roots = levels.pop()
        while levels:
            below = levels.pop()
            roots = below.join(roots.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        return reuse(roots)


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Each node with the pivot it shares most bands with.

    A band's pivot is the member with most company over all its bands: the text that the others are
    copies of shares more of its bands with them than they do among each other.
    """
    company = shared.groupBy("node").agg(F.sum("members").alias("company"))
    pivots = shared.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).getField("node").alias("pivot"))
    votes = shared.join(pivots, "band").where("node != pivot").groupBy("node", "pivot").count()
    return votes.groupBy("node").agg(F.max(F.struct("count", "pivot")).getField("pivot").alias("b")).select(F.col("node").alias("a"), "b")


def _open_pairs(texts: DataFrame, nodes: DataFrame, shared: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Candidates that no path of links joins yet: all pairs of different classes that share a band.

    Of each band's members, all but those of its largest class meet the members of other classes, so a large group of
    copies costs no more than its size. Two nodes meet only if the part of equal registers in their long signatures,
    which estimates their similarity, is at most ``ERRORS`` standard errors too small.
    """
    members = shared.select("node", "place", "band").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = members.groupBy("band", "root").count()
    largest = classes.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("count", "root")).getField("root").alias("largest")).where("n > 1")
    members = reuse(members.join(largest.drop("n"), "band"))
    long = texts.join(members.select("node").distinct(), "node", "left_semi").mapInArrow(_signed, "node binary, signature array<long>")
    prints = nodes.select("node", F.transform("bands", lambda b: F.shiftright(b, 32).cast("int")).alias("prints"))
    members = reuse(members.join(long, "node").join(prints, "node"))
    small = members.where("root != largest").select("band", F.col("node").alias("b"), F.col("root").alias("root_b"), F.col("prints").alias("prints_b"),
                                                     F.col("signature").alias("signature_b"))
    # A pair that shares several bands meets at the first of them only.
    first = F.array_position(F.zip_with("prints", "prints_b", lambda x, y: x == y), True) - 1 == F.col("place")
    unlike = (F.col("root") != F.col("root_b")) & ((F.col("root") == F.col("largest")) | (F.col("node") < F.col("b")))

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOW_BITS)))

    chance = 0.75 * (1 - threshold)  # of two bits that differ, at the threshold
    most = LONG_REGISTERS * chance + ERRORS * (LONG_REGISTERS * chance * (1 - chance)) ** 0.5
    alike = F.aggregate(F.zip_with("signature", "signature_b", differing), F.lit(0), lambda total, n: total + n) <= most
    met = members.join(small, (members["band"] == small["band"]) & unlike & first & alike)
    return met.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def copy_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, node, root`` per row of ``docs``: equal roots for rows of one class.

    A missing text counts as empty. Texts without words are in one class only if they are equal;
    texts of fewer than five words are one shingle.
    """
    with plain_plans(docs.sparkSession):
        sketches = reuse(docs.select("doc_id", node_of(), "text").mapInArrow(_hashed, "doc_id long, node binary, bands array<long>"))
        nodes = sketches.groupBy("node").agg(F.first("bands").alias("bands"))
        bands = nodes.select("node", F.posexplode("bands").alias("place", "band"))
        shared = reuse(bands.join(bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "band"))
        # Only texts that share a band are read again, so only they are kept at hand.
        texts = docs.select(node_of(), "text").join(shared.select("node").distinct(), "node", "left_semi")
        texts = reuse(texts.groupBy("node").agg(F.first("text").alias("text")))
        links = reuse(verified(reuse(_first_pairs(shared)), texts, threshold))
        more = verified(reuse(_open_pairs(texts, nodes, shared, components(links), threshold)), texts, threshold)
        roots = components(links.unionAll(more))
    return sketches.select("doc_id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: that with the smallest id (missing ids count as largest)."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    kept = copy_classes(docs, threshold).groupBy("root").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.node").alias("_node"))
    # Rows equal in id and text are copies, of which one stays.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), node_of())
    found = packed.join(kept, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("node") == F.col("_node")))
    return found.groupBy("_id", "_node").agg(F.first("row").alias("row")).select("row.*")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of exact and near copies, named by its smallest ``doc_id``, and the class's size."""
    found = copy_classes(documents(spark, sf_dir))
    classes = found.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return found.join(classes, "root").select("doc_id", "class_id", "class_size")
