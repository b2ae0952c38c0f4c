"""Assign documents to shards by a hierarchical weighted hash tree.

Shards hang below racks and racks below regions. A document descends the
tree: at each level every child draws a number from the hash of document and
child, scaled by the child's weight, and the best draw wins (a weighted
rendezvous). A changed weight therefore only moves documents between the
changed subtree and the rest. New shards open a new region, so that growth by
one shard only moves documents into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neighbourly.llm.common import running_offsets
from neighbourly.sources.tables import read_table

SHARDS = 40
RACK_SHARDS = 5
REGION_RACKS = 2
#: Rows of one shard that a task numbers at a time.
BLOCK_ROWS = 50_000


def _drawn(key: Column, level: str, parent: Column, fanout: int, weights: list[float]) -> Column:
    """The child of ``parent`` with the best draw. Node n of a level has
    the children n * fanout to (n + 1) * fanout - 1 of the next; children
    without weight draw nothing."""
    table = F.array(*[F.lit(float(w)) for w in weights])
    children = F.sequence(parent * fanout, F.least(parent * fanout + fanout, F.lit(len(weights))) - 1)

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child), 11) + 0.5) / float(1 << 53)
        return F.struct(F.when(F.get(table, child) > 0, F.log(uniform) / F.get(table, child)).alias("draw"), child.alias("child"))

    return F.array_max(F.transform(children, draw))["child"]


def descend(rows: DataFrame, key: str, name: str, shards: int, weights: dict[int, float] | None = None) -> DataFrame:
    """Add column ``name``: the shard of 0 to ``shards`` - 1 that ``key``
    reaches. ``weights`` overrides the weight 1 of single shards; a subtree
    weighs as much as its shards."""
    leaves = [float((weights or {}).get(i, 1.0)) for i in range(shards)]
    racks = [sum(leaves[i : i + RACK_SHARDS]) for i in range(0, shards, RACK_SHARDS)]
    regions = [sum(racks[i : i + REGION_RACKS]) for i in range(0, len(racks), REGION_RACKS)]
    levels = (("region", F.lit(0), len(regions), regions), ("rack", None, REGION_RACKS, racks), ("shard", None, RACK_SHARDS, leaves))
    for level, parent, fanout, table in levels:
        rows = rows.withColumn(name, _drawn(F.col(key), level, F.col(name) if parent is None else parent, fanout, table))
    return rows


def assign_shards(documents: DataFrame, shards: int = SHARDS, weights: dict[int, float] | None = None) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with size (UTF-8 bytes plus
    16), text_crc32, shard, slot (gapless from 0 in the shard) and
    grown_shard (the shard if there were one more).

    Only doc_id and the tree decide; rows that repeat a doc_id share a shard,
    a null doc_id is hashed like a value, and a null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    for name, count in (("shard", shards), ("grown_shard", shards + 1)):
        rows = descend(rows, "doc_id", name, count, weights)
    blocks = max(1, documents.count() // (shards * BLOCK_ROWS) * 2)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)))
    bases = running_offsets(rows.groupBy("shard", "block").agg(F.count("*").alias("n")), "block", "n", ["shard"])
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return (
        rows.withColumn("number", number)
        .join(bases.select("shard", "block", "offset"), ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"), "grown_shard")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table over 40 shards; doc_id and the number of shards
    decide where a row goes (law ``key``)."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
