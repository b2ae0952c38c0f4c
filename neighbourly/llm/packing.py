"""Mixture-controlled packing of documents into training sequences.

Every source is a queue. Packing runs in rounds: in each round every queue
earns a quantum of tokens in proportion to its target share, and serves
pieces while its balance covers them; what it could not spend is carried to
the next round (deficit round-robin). A queue's balance after any number of
rounds depends only on the running token total of the queue, so the round of
every piece follows from distributed running sums, and balances carry over
window and partition borders without a sequential pass.

The served pieces form one continuous token stream that is cut every
``sequence_tokens``, so only the very last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neighbourly.llm.common import running_offsets, stored
from neighbourly.llm.tokens import BytePairWords, default_vocabulary_file
from neighbourly.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Tokens of one round over all queues: the stretch in which the mixture holds.
WINDOW_TOKENS = 256 * SEQUENCE_TOKENS
#: Pieces of one queue that a task sorts at a time.
BLOCK_PIECES = 20_000


def tokenize(documents: DataFrame, vocabulary_file: str, end_token: int, piece_tokens: int) -> DataFrame:
    """Token pieces of at most ``piece_tokens`` of every document: doc_id,
    source, start, length, doc_tokens, ids (little-endian unsigned 16-bit).
    A null text counts as empty and still has its end token."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = BytePairWords(vocabulary_file)
        end = int(end_token).to_bytes(2, "little")
        step = 2 * piece_tokens
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = words.encode(text or "") + end
                size += len(ids)
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc, source, at // 2, len(part) // 2, len(ids) // 2, part))
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "source", "start", "length", "doc_tokens", "ids"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    chosen = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return chosen.mapInArrow(encode, "doc_id long, source string, start long, length long, doc_tokens long, ids binary")


def pack(
    documents: DataFrame,
    vocabulary_file: str,
    end_token: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
    targets: dict[str, float] | None = None,
) -> DataFrame:
    """Pack every token of ``documents`` (doc_id, text, source) into
    sequences: one row per piece with doc_id, start, length, doc_tokens, ids,
    sequence_id and offset (its place in the sequence).

    ``targets`` maps sources to their share of a window; a source it does not
    name, and every source when it is None, keeps its share of the corpus.
    Queues that run dry leave their room to the others; no token is dropped
    or repeated. Rows with a null source form one queue with those whose
    source is empty. An empty table gives no rows; repeated rows are packed
    once each.
    """
    pieces = stored(
        tokenize(documents, vocabulary_file, end_token, sequence_tokens).select(
            "*", F.monotonically_increasing_id().alias("piece")
        ),
        "tokens",
    )
    queue = F.coalesce("source", F.lit(""))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31))
    counted = pieces.agg(F.count("*").alias("n"), F.sum("length").alias("tokens")).first()
    blocks = max(1, counted["n"] // BLOCK_PIECES)
    windows = max(1, -(-(counted["tokens"] or 0) // window_tokens))

    queued = pieces.select(
        "piece", "doc_id", "start", "length", queue.alias("queue"), place.alias("place"),
        F.floor(place * blocks / (1 << 31)).cast("long").alias("block"),
    )
    per_block = queued.groupBy("queue", "block").agg(F.sum("length").alias("tokens"))
    bases = running_offsets(per_block, "block", "tokens", ["queue"]).select("queue", "block", F.col("offset").alias("base"))
    share = F.col("total") / F.lit(float(windows))
    if targets:
        wanted = F.create_map(*[F.lit(x) for pair in targets.items() for x in (pair[0], float(pair[1]) * window_tokens)])
        share = F.coalesce(F.try_element_at(wanted, F.col("queue")), share)
    quanta = per_block.groupBy("queue").agg(F.sum("tokens").alias("total")).select("queue", share.alias("quantum"))
    in_block = Window.partitionBy("queue", "block").orderBy("place", "doc_id", "start", "piece")
    served = (
        queued.withColumn("spent", F.sum("length").over(in_block))
        .join(bases, ["queue", "block"])
        .join(quanta, "queue")
        .withColumn("spent", F.col("spent") + F.col("base"))
        .select(
            "piece", "length", "queue", "spent",
            F.greatest(F.ceil(F.col("spent") / F.col("quantum") - 1e-9) - 1, F.lit(0)).cast("long").alias("round"),
        )
    )
    rounds = running_offsets(served.groupBy("round").agg(F.sum("length").alias("tokens")), "round", "tokens")
    in_round = Window.partitionBy("round").orderBy("queue", "spent").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        served.withColumn("ahead", F.coalesce(F.sum("length").over(in_round), F.lit(0)))
        .join(rounds.select("round", F.col("offset").alias("round_start")), "round")
        .select("piece", (F.col("round_start") + F.col("ahead")).alias("position"))
    )
    return _cut(pieces.join(placed, "piece"), sequence_tokens)


def _cut(placed: DataFrame, sequence_tokens: int) -> DataFrame:
    """Cut pieces at the borders of the sequences."""
    size = F.lit(sequence_tokens)
    last = F.floor((F.col("position") + F.col("length") - 1) / size)
    split = placed.select(
        "doc_id", "start", "length", "doc_tokens", "ids", "position",
        F.explode(F.sequence(F.floor(F.col("position") / size), last)).alias("sequence_id"),
    )
    begin = F.greatest("position", F.col("sequence_id") * size)
    end = F.least(F.col("position") + F.col("length"), (F.col("sequence_id") + 1) * size)
    skipped = begin - F.col("position")
    return split.select(
        "doc_id", (F.col("start") + skipped).alias("start"), (end - begin).alias("length"), "doc_tokens",
        F.substring("ids", (2 * skipped + 1).cast("int"), (2 * (end - begin)).cast("int")).alias("ids"),
        "sequence_id", (begin - F.col("sequence_id") * size).alias("offset"),
    )


def with_id_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ids by ids_crc32, the CRC-32 of the ids as little-endian
    unsigned 32-bit numbers."""
    import numpy as np

    kept = [c for c in pieces.columns if c != "ids"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = [zlib.crc32(np.frombuffer(x.as_buffer(), "<u2").astype("<u4")) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(crc, pa.int64())], [*kept, "ids_crc32"])

    return pieces.mapInArrow(sums, ", ".join(f"{c} long" for c in kept) + ", ids_crc32 long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the documents table with its place in the sequences and
    a checksum of its token ids."""
    return with_id_checksums(pack(read_table(spark, data_dir, "documents"), default_vocabulary_file()))
