"""Find benchmark passages in training documents despite changed words.

A spaced seed is a mask over a stretch of words: only the words at its marked
places are hashed, so a changed word elsewhere does not matter. Seeds of the
benchmark and of the documents are joined on their hashes. Every hit fixes an
alignment of item and document, along which the words around the hit are
compared one by one. All of it runs on DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.llm.common import stored
from neighbourly.sources.tables import read_table

#: Places of a ten-word stretch that each mask reads.
MASKS = ((0, 1, 3, 4, 7, 9), (0, 2, 3, 6, 8, 9))
SPAN = 10
#: Words compared around a hit, or the whole item if it is shorter.
COMPARED = 24
SIMILARITY = 0.8
#: Benchmark seeds that may be sent to every executor (16 bytes each);
#: beyond that, both sides are shuffled.
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _seeds(rows: DataFrame, key: str) -> DataFrame:
    """(key, at, seed) for every place and mask of ``words``."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    hashed = rows.select(key, hashes.alias("hashes"))

    def at_place(at: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(n), *[F.get("hashes", at + i) for i in mask]) for n, mask in enumerate(MASKS)])

    last = F.size("hashes") - SPAN
    places = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), at_place))
    return hashed.select(key, F.posexplode(places).alias("at", "seeds")).select(key, "at", F.explode("seeds").alias("seed"))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity) for every benchmark item of which a
    document holds a stretch of 24 words (or the whole, if shorter) with at
    least 80% of the words in place.

    Null and empty texts match nothing, and neither do items of fewer than ten
    words, which are ordinary phrases. Repeated rows count once.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("item"))
    item_seeds = stored(_seeds(items.withColumnRenamed("item", "words"), "item_id").withColumnRenamed("at", "item_at"), "seeds")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    texts = documents.select("doc_id", _words(F.col("text")).alias("words"))
    hits = _seeds(texts, "doc_id").join(item_seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at")
    hits = stored(hits.distinct(), "hits")
    # Only texts with a hit are moved to it; stored, the list of their ids shows its size.
    touched = stored(hits.select("doc_id").distinct(), "documents-with-hits")
    texts = texts.join(touched, "doc_id", "left_semi")

    size = F.least(F.size("item"), F.lit(COMPARED))
    begin = F.greatest(F.lit(0), F.least(F.col("item_at") - (size - SPAN) / 2, F.size("item") - size)).cast("int")
    stretch = F.sequence(F.col("begin"), F.col("begin") + F.col("size") - 1)
    equal = F.filter(stretch, lambda i: F.when(i + F.col("shift") >= 0, F.get("words", i + F.col("shift"))) == F.get("item", i))
    found = hits.join(items, "item_id").withColumns({"size": size, "begin": begin}).select("doc_id", "item_id", "item", "shift", "begin", "size").join(texts, "doc_id")
    return (
        found.select("doc_id", "item_id", (F.size(equal) / F.col("size")).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
