"""Sets of word n-grams joined by Jaccard similarity with signature trees.

Documents with equal sets are one class. Classes are first dealt into groups
that no link leaves: two sets as similar as asked agree in most of their
smallest hashes, so they also agree in one of twenty fixed choices of four of
them, and whatever such an agreement connects, directly or in a chain, is one
group. A task then joins whole groups through a tree over their sets. A node
holds the OR of its sets' token bitmaps and the range of their sizes; a pair
of nodes is opened only if the bits they have in common leave room for the
overlap that the smallest sets below them need. Pairs of sets that remain are
compared exactly, unless links found before connect them already.

A group too large for a task is dealt into blocks. Each meets the first one,
which connects nearly all of a large group of near copies. Then blocks are cut
anew by component and size, and only those pairs of blocks meet that can still
hold a link between two components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.llm.common import stored
from neighbourly.llm.shingles import mix, shingle_sets
from neighbourly.operators.graph import component_roots
from neighbourly.sources.tables import read_table

#: Hash functions whose smallest values describe a set, and the choices of them.
MINIMA, CHOICES, CHOSEN = 64, 20, 4
#: Sets of one block, and shingles that a task holds for one, about.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1 << 20
#: Children of a node.
FANOUT = 8
#: Node pairs that are opened together.
OPENED = 256

_random = np.random.default_rng(20)
_TURNS = _random.integers(1 << 62, size=MINIMA, dtype=np.uint64)
_FACTORS = _random.integers(1 << 62, size=MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHOICES = np.array([_random.choice(MINIMA, CHOSEN, replace=False) for _ in range(CHOICES)])
_PLACES = mix(np.arange(1, CHOSEN + 1, dtype=np.uint64)) | np.uint64(1)


def _agreements(shingles: np.ndarray) -> np.ndarray:
    """A key for each choice of the set's smallest hashes."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None]
        least = np.minimum(least, ((part ^ _TURNS) * _FACTORS).min(0))
    keys = (least[_CHOICES] * _PLACES).sum(1, dtype=np.uint64) + np.arange(CHOICES, dtype=np.uint64)
    return mix(keys).view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _tier_width(threshold: float) -> float:
    """Logarithms of linked sets' sizes differ by less than this."""
    return 1.01 * math.log(1 / threshold)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _described(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set and its keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), words)
            rows = [(len(s), _digest(s), _agreements(s) if len(s) else []) for s in sets]
            sizes, digests, keys = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "keys"])

    return _texts(documents).mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, keys array<long>")


def _groups(classes: DataFrame) -> DataFrame:
    """id, set_key, n and group of every class that may have a link."""
    keyed = classes.select("id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    roots = component_roots(keyed.join(hubs, "key").select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    return classes.drop("keys").join(roots.select(F.col("vertex").alias("id"), F.col("component").alias("group")), "id")


def _with_sets(members: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """``members`` (id, set_key and columns that say where they meet) with
    their shingles, found again from the texts. Members grow with the corpus,
    so they are never broadcast."""
    texts = _texts(documents).withColumnRenamed("doc_id", "id").join(members.hint("merge"), "id")
    kept = [c for c in texts.columns if c not in ("text", "set_key")]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                sets = list(shingle_sets(part.column("text").to_pylist(), words))
                same = pa.array([_digest(s) == key for s, key in zip(sets, part.column("set_key").to_pylist())], pa.bool_())
                shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), shingles], [*kept, "set"]).filter(same)

    types = {f.name: f.dataType.simpleString() for f in texts.schema}
    return texts.mapInArrow(describe, ", ".join(f"{c} {types[c]}" for c in kept) + ", set array<long>")


class SignatureTree:
    """Sets of one group under nodes with OR-combined bitmaps and size ranges.

    ``labels`` says which sets are connected; links found are added to it.
    """

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, threshold: float):
        self.threshold = threshold
        self.labels = labels
        sizes = np.array([len(s) for s in sets])
        self.sizes = sizes
        # sets of like size, and among them those with equal small shingles, stand together
        first = np.array([s[0] for s in sets])
        self.order = np.lexsort((first, np.floor(np.log(sizes) / _tier_width(threshold))))
        tokens = np.concatenate(sets)
        self.tokens = np.unique(tokens, return_inverse=True)[1]
        self.ends = np.cumsum(sizes)
        self.present = np.zeros(self.tokens.max() + 1, bool)
        width = min(max(256, 1 << int(2 * sizes.max()).bit_length()), 8192)
        bits = np.zeros((len(sets), width), bool)
        bits[np.repeat(np.arange(len(sets)), sizes), (tokens % np.uint64(width)).astype(np.int64)] = True
        bitmaps = np.packbits(bits[self.order], axis=1).view(np.uint64)
        # slack: by how much a set's size exceeds the bits it sets
        slack = sizes[self.order] - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.levels = [(bitmaps, sizes[self.order], sizes[self.order], slack)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, least, most, slack = self.levels[-1]
            at = np.arange(0, len(bitmaps), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bitmaps, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(slack, at)
            ))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below nodes a and b can overlap enough to be linked."""
        bitmaps, least, most, slack = self.levels[level]
        t = self.threshold
        sizes = np.minimum(most[a], most[b]) >= t * np.maximum(least[a], least[b]) - 1e-9
        common = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(1, dtype=np.int64) + np.minimum(slack[a], slack[b])
        return sizes & (common >= t / (1 + t) * (least[a] + least[b]) - 1e-6)

    def _connected(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest label below each node of a level."""
        low = high = self.labels[self.order]
        for _ in range(level):
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
        return low, high

    def links(self) -> Iterator[tuple[int, int]]:
        """Links (positions of two sets) that connect what is not connected
        yet, until no link between two components is left."""
        top = len(self.levels) - 1
        open_ = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while open_:
            level, a, b = open_.pop()
            if len(a) > OPENED:
                open_.append((level, a[OPENED:], b[OPENED:]))
                a, b = a[:OPENED], b[:OPENED]
            low, high = self._connected(level)
            apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
            a, b = a[apart], b[apart]
            if level == 0:
                yield from self._compared(self.order[a], self.order[b])
                continue
            below = len(self.levels[level - 1][0])
            child = np.arange(FANOUT)
            x = np.repeat(a[:, None] * FANOUT + child, FANOUT, axis=1).ravel()
            y = np.tile(b[:, None] * FANOUT + child, FANOUT).ravel()
            real = (x < below) & (y < below) & ((x < y) if level == 1 else (x <= y))
            x, y = x[real], y[real]
            fit = self._possible(level - 1, x, y)
            x, y = x[fit], y[fit]
            # nodes next to each other first: they connect most of what is alike
            near = np.argsort(y - x, kind="stable")
            if len(near):
                open_.append((level - 1, x[near], y[near]))

    def _compared(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links among pairs of sets, by their exact overlap."""
        by_first = np.argsort(a, kind="stable")
        a, b = a[by_first], b[by_first]
        for one, others in zip(np.unique(a), np.split(b, np.flatnonzero(np.diff(a)) + 1)):
            others = others[self.labels[others] != self.labels[one]]
            if not len(others):
                continue
            own = self.tokens[self.ends[one] - self.sizes[one] : self.ends[one]]
            self.present[own] = True
            shared = np.array([self.present[self.tokens[self.ends[o] - self.sizes[o] : self.ends[o]]].sum() for o in others])
            self.present[own] = False
            union = self.sizes[one] + self.sizes[others] - shared
            for other in others[shared * 1000 >= union * round(self.threshold * 1000)]:
                if self.labels[other] != self.labels[one]:
                    self.labels[self.labels == self.labels[other]] = self.labels[one]
                    yield one, other


def _joined(members: DataFrame, threshold: float) -> DataFrame:
    """Links (src, dst) between the sets that meet in a ``cell``, group by
    group; ``label`` is equal for sets that are connected already."""

    def join(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("group", "ascending"), ("id", "ascending")])
        ids, labels, groups = (cell.column(c).to_numpy() for c in ("id", "label", "group"))
        lists = cell.column("set").combine_chunks()
        shingles, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
        borders = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(ids)]
        found = []
        for first, last in zip(borders[:-1], borders[1:]):
            sets = [shingles[ends[i - 1] if i else 0 : ends[i]] for i in range(first, last)]
            if len(sets) > 1:
                tree = SignatureTree(sets, labels[first:last].copy(), threshold)
                found += [(ids[first + a], ids[first + b]) for a, b in tree.links()]
        src, dst = zip(*found) if found else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return members.select("cell", "group", "id", "label", "set").groupBy("cell").applyInArrow(join, "src long, dst long")


def _first_cells(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Where sets meet first: small groups share tasks; in a large group every
    block meets the first one."""
    total = sizes.where("blocks = 1").agg(F.sum("shingles")).first()[0] or 0
    tasks = total // BLOCK_SHINGLES + 1
    dealt = members.join(sizes.select("group", "blocks"), "group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    everywhere = F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1)
    shared = F.array(F.pmod(F.xxhash64("group"), F.lit(tasks)))
    blocks = F.when(F.col("blocks") == 1, shared).when(F.col("block") == 0, everywhere).otherwise(F.array("block"))
    large = F.when(F.col("blocks") > 1, F.col("group"))
    return dealt.select("id", "set_key", "group", F.col("id").alias("label"), large.alias("large"), blocks.alias("meets"))


def _open_cells(members: DataFrame, roots: DataFrame, threshold: float, block_sets: int) -> tuple[DataFrame, DataFrame]:
    """Where sets of large groups meet again: blocks hold one large component
    or several small ones, and sets of like size; two blocks meet unless they
    belong to one component or their sizes differ too much. Returns the members
    with their ``node``, and the cells of each node."""
    known = members.join(roots.select(F.col("vertex").alias("id"), "component"), "id", "left")
    known = known.withColumn("label", F.coalesce("component", "id")).drop("component")
    spread = known.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    known = known.join(spread.select("group"), "group", "left_semi")
    counted = known.groupBy("group", "label").count().where(F.col("count") >= block_sets).select("group", "label", F.col("label").alias("whole"))
    known = known.join(counted, ["group", "label"], "left").withColumn("tier", F.floor(F.log("n") / _tier_width(threshold)))
    known = known.withColumn("stratum", F.xxhash64("group", "whole", "tier"))
    parts = F.greatest(F.ceil(F.count("*") / block_sets), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    strata = stored(known.groupBy("stratum", "group", "whole", "tier").agg(parts.alias("parts")), "open-strata")
    node = F.xxhash64("stratum", "part")
    nodes = strata.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("node", node)
    other = nodes.select("group", F.col("whole").alias("whole2"), F.col("tier").alias("tier2"), F.col("node").alias("node2"))
    one_component = F.coalesce(F.col("whole") == F.col("whole2"), F.lit(False))
    pairs = nodes.join(other, "group").where(
        (F.col("node") <= F.col("node2")) & (F.abs(F.col("tier") - F.col("tier2")) <= 1) & ~one_component
    ).withColumn("cell", F.xxhash64("node", "node2"))
    meets = pairs.select(F.explode(F.array_distinct(F.array("node", "node2"))).alias("node"), "cell")
    placed = known.join(strata.select("stratum", "parts"), "stratum").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    placed = placed.select("id", "set_key", "group", "label", node.alias("node"))
    return placed, meets


def similar_sets(documents: DataFrame, words: int = 5, threshold: float = 0.8, block_sets: int = BLOCK_SETS) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over
    links of at least ``threshold``) for every row of ``documents``.

    Texts with fewer words than a shingle count as one shingle. Null texts and
    texts without words have no shingles and are linked with nothing. Repeated
    rows share a component; different texts under one doc_id are judged one by
    one (they also share one if that id is the smallest of the copies of both).
    Empty tables give no rows.
    """
    rows = stored(_described(documents, words), "described-sets")
    classes = stored(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")
    ), "set-classes")
    members = stored(_groups(classes), "set-groups")
    blocks = F.greatest(F.ceil(F.count("*") / block_sets), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    sizes = members.groupBy("group").agg(blocks.alias("blocks"), F.sum("n").alias("shingles"))
    first = _with_sets(_first_cells(members, sizes), documents, words)
    cells = first.withColumn("meet", F.explode("meets")).withColumn("cell", F.struct("large", "meet"))
    roots = component_roots(stored(_joined(cells, threshold), "set-links"))
    large = stored(members.join(sizes.where("blocks > 1"), "group", "left_semi"), "large-groups")
    if not large.isEmpty():
        placed, meets = _open_cells(large, roots, threshold, block_sets)
        again = _with_sets(placed, documents, words).join(meets, "node")
        more = stored(_joined(again, threshold), "open-links")
        if not more.isEmpty():
            roots = component_roots(more.unionByName(roots.toDF("src", "dst")))
    known = rows.join(classes.select("id", "set_key"), "set_key", "left").withColumn("id", F.coalesce("id", "doc_id"))
    roots = roots.withColumnRenamed("vertex", "id")
    return known.join(roots, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table joined with itself: sets of four-word shingles with
    a Jaccard similarity of at least 0.85."""
    return similar_sets(read_table(spark, data_dir, "documents"), words=4, threshold=0.85)
