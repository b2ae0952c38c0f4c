"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its hashed word shingles; its sketch is the k
smallest hashes. Documents with equal sets are one class and are compared
once. Two sets as similar as the threshold share far more than half of their
retained values, so they also share one of the rarer half. Inverted lists are
therefore built over each sketch's rarer half only, which leaves out values
of passages that many unlike documents quote. In a list every two documents
are compared; in a long one each document is first compared with five leaders,
which connects most of a large group of copies without forming its square.
Members of a long list that are still in different groups are then compared
with each other, so no link that would join two groups is lost. The sketch of
the union estimates the similarity of candidates, and the full sets confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neighbourly.llm.common import stored
from neighbourly.llm.shingles import shingle_sets
from neighbourly.operators.graph import component_roots
from neighbourly.sources.tables import read_table

SKETCH = 48
#: Lists with more documents compare each with the list's leaders first.
SHORT_LIST = 32
#: Members of a long list that a task compares with as many others.
BLOCK = 1024
#: Retained values for that comparison; most sets fit completely.
WIDE_SKETCH = 1024
#: How far below the threshold an estimate may lie; five standard errors.
MARGIN = 0.26


def _sketched(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, and its sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), hashlib.blake2b(s, digest_size=16).digest(), _signed(s[:SKETCH])) for s in shingle_sets(batch.column("text").to_pylist(), words)]
            sizes, keys, sketches = zip(*sets) if sets else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "sketch"])

    return _texts(documents).mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def _signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as signed numbers in the same order, so that the smallest of a
    union are the same ones here and in Spark."""
    return (hashes ^ np.uint64(1 << 63)).view("int64")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids. The ids grow with the corpus, so they are
    never broadcast."""
    return _texts(documents).join(ids.hint("merge"), "doc_id", "left_semi")


def _full_sets(documents: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                sets = [_signed(s) for s in shingle_sets(part.column("text").to_pylist(), words)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "set"])

    return _texts(documents).mapInArrow(describe, "id long, set array<long>")


def _rarer_half(classes: DataFrame) -> DataFrame:
    """Inverted lists (value, id, n, members) over the rarer half of every
    sketch; values that only one document retains pair nobody."""
    values = classes.select("id", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    ranked = values.join(shared, "value", "left").withColumn("members", F.coalesce("members", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("id").orderBy("members", "value"))
    return ranked.withColumn("place", place).where("place <= floor(kept / 2) + 1 and members > 1").select("value", "id", "n", "members")


def _alike(n: Column, m: Column, threshold: float) -> Column:
    """Sizes that allow the threshold at all."""
    return F.least(n, m) >= F.greatest(n, m) * threshold


def _candidates(lists: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b), a < b, that meet in a list."""
    short = lists.where(F.col("members") <= SHORT_LIST)
    other = short.select("value", F.col("id").alias("b"), F.col("n").alias("m"))
    met = short.join(other, "value").where((F.col("id") < F.col("b")) & _alike(F.col("n"), F.col("m"), threshold))
    long = lists.where(F.col("members") > SHORT_LIST)
    drawn = F.struct(F.xxhash64("id").alias("draw"), "id", "n")
    leaders = long.groupBy("value").agg(
        F.min(F.struct("id", "n")), F.min(F.struct("n", "id")), F.max(F.struct("n", "id")), F.min(drawn), F.max(drawn)
    ).toDF("value", *"pqrst")
    found = [F.struct(F.col(f"{c}.id").alias("b"), F.col(f"{c}.n").alias("m")) for c in "pqrst"]
    chosen = leaders.select("value", F.array_distinct(F.array(*found)).alias("found"))
    # a document meets the same leaders in many lists; each counts once
    met_once = long.join(chosen, "value").groupBy("id", "n").agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"))
    possible = F.filter("found", lambda f: (f["b"] != F.col("id")) & _alike(F.col("n"), f["m"], threshold))
    led = met_once.select("id", F.explode(possible).alias("leader")).select("id", F.col("leader.b").alias("b"))
    pair = [F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")]
    return met.select(*pair).unionByName(led.select(*pair)).distinct()


def _estimated(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose union sketch puts the similarity near the threshold."""
    left = classes.select(F.col("id").alias("a"), F.col("sketch").alias("x"))
    right = classes.select(F.col("id").alias("b"), F.col("sketch").alias("y"))
    union = F.slice(F.array_sort(F.array_union("x", "y")), 1, SKETCH)
    both = F.size(F.array_intersect(F.col("union"), F.array_intersect("x", "y")))
    return (
        pairs.join(left, "a").join(right, "b").withColumn("union", union)
        .where(both >= F.size("union") * (threshold - MARGIN)).select("a", "b")
    )


def _apart(lists: DataFrame, roots: DataFrame, documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) of a long list that may be linked although no
    chain of links connects them yet; only such pairs can still join two
    groups. Members are compared in blocks inside the tasks, which return the
    pairs found and not the pairs looked at."""
    long = lists.where(F.col("members") > SHORT_LIST).join(roots, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spread = long.groupBy("value").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    rest = stored(long.join(spread, "value", "left_semi").select("value", "id", "n", "component", "members"), "open-lists")
    ids = rest.select(F.col("id").alias("doc_id")).distinct()
    wide = _full_sets(_of(documents, ids), words).dropDuplicates(["id"])
    wide = stored(wide.select("id", F.slice("set", 1, WIDE_SKETCH).alias("set")), "wide-sketches")
    blocks = F.ceil(F.col("members") / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    met = rest.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    met = met.join(wide, "id").select(
        "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "n", "component", "set"
    )

    def compare(group: pa.Table) -> pa.Table:
        a, b = _linked(group, threshold)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return met.groupBy("value", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def _linked(group: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pairs between one or two blocks that are in different
    components and whose wide sketches allow the threshold. A set that fits
    its sketch is compared exactly; two larger ones may differ in how far
    their sketches reach, and get five standard errors on top."""
    column = lambda name: group.column(name).to_numpy()
    ids, n, component, own = (column(c) for c in ("id", "n", "component", "own"))
    sets = group.column("set").combine_chunks()
    kept = np.diff(sets.offsets.to_numpy())
    values, places = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    owners = np.repeat(np.arange(len(ids)), kept)
    order = np.argsort(places, kind="stable")
    places, owners = places[order], owners[order]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, len(values), 4096):
        first, last = np.searchsorted(places, (start, start + 4096))
        present = np.zeros((len(ids), 4096), np.float32)
        present[owners[first:last], places[first:last] - start] = 1
        shared += present @ present.T
    union = kept[:, None] + kept[None, :] - shared
    whole = (n <= WIDE_SKETCH)[:, None] & (n <= WIDE_SKETCH)[None, :]
    least = np.where(whole, threshold - 1e-6, threshold / (2 - threshold) - 0.06)
    found = (shared >= least * union) & (component[:, None] != component[None, :]) & (ids[:, None] < ids[None, :])
    if group.column("low")[0] != group.column("high")[0]:
        found &= own[:, None] != own[None, :]
    a, b = np.nonzero(found)
    return ids[a], ids[b]


def _confirmed(pairs: DataFrame, documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold, as (src, dst)."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(_full_sets(_of(documents, involved), words).dropDuplicates(["id"]), "sets")
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
        .where(shared * 1000 >= (F.size("x") + F.size("y") - shared) * round(threshold * 1000))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links of at least ``threshold``) and kept, for every row of ``documents``.

    Texts with fewer words than a shingle count as one shingle. Null texts and
    texts without words have no shingles and are linked with nothing. Repeated
    rows share a component. Empty tables give no rows.
    """
    rows = stored(_sketched(documents, words), "sketches")
    keys = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    classes = stored(
        rows.join(keys, "set_key").where(F.col("doc_id") == F.col("id")).select("id", F.col("n_shingles").alias("n"), "sketch").dropDuplicates(["id"]),
        "classes",
    )
    lists = stored(_rarer_half(classes), "lists")
    pairs = stored(_estimated(_candidates(lists, threshold), classes, threshold), "pairs")
    roots = component_roots(_confirmed(pairs, documents, words, threshold)).withColumnRenamed("vertex", "id")
    rest = stored(_apart(lists, roots, documents, words, threshold), "pairs-apart")
    links = _confirmed(rest, documents, words, threshold).unionByName(roots.select(F.col("id").alias("src"), F.col("component").alias("dst")))
    roots = component_roots(links).withColumnRenamed("vertex", "id")
    component = F.coalesce("component", "id", "doc_id")
    return rows.join(keys, "set_key", "left").join(roots, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies in the documents table: sets of three-word shingles with a
    Jaccard similarity of at least 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, threshold=0.85)
