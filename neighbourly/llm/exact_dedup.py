"""Exact duplicate removal against an index of everything seen before.

The index is a minimal perfect hash over the distinct text digests of
earlier deliveries, dealt into buckets of a few thousand digests. Every slot
holds a full digest, so that a look-up is checked byte by byte, and where the
copy that stays is found. A new delivery is first reduced to its distinct
digests; members of the index join their historical group, and the others
form groups of their own. Copies never travel as whole groups: each task
sends one row per digest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.llm.common import stored
from neighbourly.sources.tables import read_table

#: Digests of one bucket of the index, on average.
BUCKET_DIGESTS = 4096
#: Keys that share one displacement, on average.
SHARED = 4
WHITE_SPACE = " \t\n\x0b\x0c\r"
GROUP = "digest string, keep_id long, keep_chars long, group_size long"
INDEX = "bucket long, seeds binary, digests binary, keep_ids array<long>, keep_chars array<long>, group_sizes array<long>"


def digests(documents: DataFrame) -> DataFrame:
    """doc_id, n_chars and the SHA-256 of the text without its ASCII white
    space, for every row; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long"),
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256).alias("digest"),
    )


def _groups(rows: DataFrame) -> DataFrame:
    """One row per digest with the copy that stays: the longest original
    text, then the smallest doc_id."""
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order")))
    return rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")).select(
        "digest", (-F.col("best.order")).alias("keep_id"), F.col("best.n_chars").alias("keep_chars"), "group_size"
    )


def _mix(words: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """Spread 64-bit digest words by a seed."""
    x = words ^ (np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _shared(words: np.ndarray, size: int) -> np.ndarray:
    return (words[:, 1] % np.uint64(max(1, -(-size // SHARED)))).astype(np.int64)


def perfect_hash(words: np.ndarray) -> np.ndarray:
    """Displacement seeds of a minimal perfect hash over distinct digests
    (four 64-bit words each). Large groups of keys pick their seed first; a
    key alone in its group is sent straight to a free slot, stored as
    -1 - slot."""
    size = len(words)
    seeds = np.zeros(max(1, -(-size // SHARED)), np.int32)
    group = _shared(words, size)
    taken = np.zeros(size, bool)
    order = np.argsort(group, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if size else []
    for keys in sorted(members, key=len, reverse=True):
        if len(keys) == 1:
            break
        seed = 1
        while True:
            slots = _mix(words[keys, 2], seed) % np.uint64(size)
            if not taken[slots].any() and len(set(slots.tolist())) == len(keys):
                break
            seed += 1
        taken[slots] = True
        seeds[group[keys[0]]] = seed
    alone = [keys[0] for keys in members if len(keys) == 1]
    seeds[group[alone]] = -1 - np.flatnonzero(~taken)
    return seeds


def slots_of(words: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """The slot each digest would have; only members really own theirs."""
    if not size:
        return np.zeros(len(words), np.int64)
    seed = seeds[_shared(words, size)].astype(np.int64)
    hashed = (_mix(words[:, 2], np.maximum(seed, 0).astype(np.uint64)) % np.uint64(size)).astype(np.int64)
    return np.where(seed < 0, -1 - seed, hashed)


def _words(hexes: pd.Series) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(hexes)), np.uint64).reshape(-1, 4)


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """Index rows, one per bucket, over distinct digests with their winners."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words = _words(rows["digest"])
        seeds = perfect_hash(words)
        by_slot = np.argsort(slots_of(words, seeds, len(words)))
        columns = [rows[c].to_numpy()[by_slot] for c in ("keep_id", "keep_chars", "group_size")]
        return pd.DataFrame([[key[0], seeds.tobytes(), words[by_slot].tobytes(), *columns]], columns=[f.split()[0] for f in INDEX.split(", ")])

    return _bucketed(groups, buckets).groupBy("bucket").applyInPandas(build, INDEX)


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod(F.conv(F.substring("digest", 1, 12), 16, 10).cast("long"), F.lit(buckets)))


def merge_delivery(index: DataFrame, new_groups: DataFrame, buckets: int) -> DataFrame:
    """All groups after a delivery: historical ones, joined by the new copies
    of their texts, and the new texts' own. ``seen`` tells whether the index
    knew the text."""

    def merge(key: tuple, known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if not len(known):
            return new[["digest", "keep_id", "keep_chars", "group_size"]].assign(seen=False)
        entry = known.iloc[0]
        owned = np.frombuffer(entry["digests"], np.uint64).reshape(-1, 4)
        keep, chars, sizes = (np.array(entry[c], np.int64) for c in ("keep_ids", "keep_chars", "group_sizes"))
        others = new.iloc[:0]
        if len(new):
            words = _words(new["digest"])
            slots = slots_of(words, np.frombuffer(entry["seeds"], np.int32), len(owned))
            member = (owned[slots] == words).all(axis=1)
            others, slots, same = new[~member], slots[member], new[member]
            new_keep, new_chars = same["keep_id"].to_numpy(), same["keep_chars"].to_numpy()
            better = (new_chars > chars[slots]) | ((new_chars == chars[slots]) & (new_keep < keep[slots]))
            keep[slots] = np.where(better, new_keep, keep[slots])
            chars[slots] = np.where(better, new_chars, chars[slots])
            sizes[slots] += same["group_size"].to_numpy()
        hexes = entry["digests"].hex()
        history = pd.DataFrame({"digest": [hexes[i : i + 64] for i in range(0, len(hexes), 64)], "keep_id": keep, "keep_chars": chars, "group_size": sizes, "seen": True})
        return pd.concat([history, others[["digest", "keep_id", "keep_chars", "group_size"]].assign(seen=False)])

    pairs = index.groupBy("bucket").cogroup(_bucketed(new_groups, buckets).groupBy("bucket"))
    return pairs.applyInPandas(merge, GROUP + ", seen boolean")


def deduplicate(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Group equal texts over two deliveries of documents (doc_id, text).

    Returns a row per document of either: doc_id, keep_id (the copy that
    stays), group_size, kept and text_sha256. Texts are equal when they are
    identical without ASCII white space; null counts as empty, and empty
    texts are equal. Of rows that repeat a doc_id in a group, all carry the
    same decision. Empty tables give no rows.
    """
    old, new = digests(history), digests(delivery)
    rows = stored(old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True))), "digests")
    known = _groups(rows.where(~F.col("new")))
    buckets = max(1, rows.count() // BUCKET_DIGESTS)
    groups = merge_delivery(build_index(known, buckets), _groups(rows.where("new")), buckets)
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts of the documents table: one half is indexed as the earlier
    delivery, the other arrives after it."""
    documents = read_table(spark, data_dir, "documents")
    late = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    return deduplicate(documents.where(~late), documents.where(late))
