"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir) over the table its
predecessor kept. ``run`` applies them in order and stores every stage's
table in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.llm import decontamination, fuzzy_lines, near_dedup, packing, quality
from neighbourly.llm.common import stored
from neighbourly.llm.tokens import default_vocabulary_file
from neighbourly.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids in ``dropped``. The ids are stored first: when
    they are few, Spark sends them to the documents instead of moving every text."""
    ids = stored(dropped.select("doc_id").distinct(), "dropped-documents")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality.scorer(quality.fit_on_labels(docs, read_table(spark, data_dir, "labels")))
    return docs.where(score(F.col("text").cast("string")) >= quality.ACCEPTED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; one that
    loses all of them stays, empty, for the next stages."""
    cleaned = fuzzy_lines.remove_repeated_lines(docs)
    if "n_chars" not in cleaned.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return _without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return _without(docs, decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their place in the training sequences."""
    return packing.pack(docs, default_vocabulary_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
