"""Remove passages of 50 bytes or more that an earlier document holds.

Every 50-byte window is represented by the smallest hash of the 20-byte
strings in it, its anchor; equal windows have equal anchors, and neighbouring
windows mostly share theirs. So a document is described by one row per
stretch of windows with the same anchor. Anchors of a single document are
done with. A stretch that an earlier document has too is covered as a whole.
Only where stretches with the same anchor differ, at the borders of shared
passages, their bytes are fetched and compared: a suffix array, built by
two-stage sorting, brings equal windows together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neighbourly.llm.common import stored
from neighbourly.llm.shingles import _BASE, _BYTES, _INVERSE, mix
from neighbourly.llm.suffixes import earlier_windows
from neighbourly.sources.tables import read_table

WIDTH = 50
ANCHOR = 20
#: Most windows of one stretch; longer ones are cut.
STRETCH = 64
#: Bytes that are hashed or compared together in a task.
BATCH_BYTES = 2 << 20
_EXACT = _BYTES.copy()
_EXACT[65:91] = mix(np.arange(1000, 1026, dtype=np.uint64))


def stretches(texts: list[bytes], width: int = WIDTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor, content) of every stretch: which text,
    its first window, how many, their anchor and a hash of all its bytes.
    A window holds at least 17 strings of ``anchor`` bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    if len(data) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_EXACT[data] * np.multiply.accumulate(powers), dtype=np.uint64)))
    powers[1:] = _INVERSE
    back = np.multiply.accumulate(powers)
    least = mix((sums[anchor:] - sums[:-anchor]) * back[: len(data) - anchor + 1])
    for step in (1, 2, 4, 8, width - anchor + 1 - 16):
        least = np.minimum(least[:-step], least[step:])
    text = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    valid = np.arange(len(least)) + width <= (begins + sizes)[text]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~valid[1:]
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(least)))
    begin, count = begin[valid[begin]], count[valid[begin]]
    parts = -(-count // STRETCH)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(begin, parts) + within * STRETCH
    count = np.minimum(np.repeat(count, parts) - within * STRETCH, STRETCH)
    content = mix((sums[start + count + width - 1] - sums[start]) * back[start] + count.astype(np.uint64))
    return text[start], start - begins[text[start]], count, least[start].view(np.int64), content.view(np.int64)


def _in_batches(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about BATCH_BYTES in ``column``."""
    at = size = 0
    for i, value in enumerate(batch.column(column)):
        size += len(value.as_buffer() or b"") if value.is_valid else 0
        if size >= BATCH_BYTES:
            yield batch.slice(at, i + 1 - at)
            at, size = i + 1, 0
    if at < len(batch):
        yield batch.slice(at)


def _described(texts: DataFrame, width: int, anchor: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_batches(batch, "bytes"):
                text, start, windows, least, content = stretches(part.column("bytes").to_pylist(), width, anchor)
                least = least ^ part.column("scope").to_numpy()[text]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), *map(pa.array, (start, windows, least, content))], names)

    names = ["doc_id", "start", "windows", "anchor", "content"]
    return texts.mapInArrow(describe, ", ".join(f"{n} long" for n in names))


def _compared(pieces: DataFrame, width: int) -> DataFrame:
    """Covered (doc_id, begin, end) among pieces that come ordered by anchor;
    a task compares some whole anchors at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def covered() -> pa.RecordBatch:
            docs = np.array([d for _, d, _, _ in held])
            spans = []
            for (_, doc, start, _), found in zip(held, earlier_windows([p for *_, p in held], docs, width)):
                edges = np.flatnonzero(np.diff(np.concatenate(([0], found.view(np.int8), [0]))))
                spans += [(doc, start + a, start + b - 1 + width) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*spans) if spans else ([], [], []))], ["doc_id", "begin", "end"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BATCH_BYTES and row[0] != held[-1][0]:
                    yield covered()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield covered()

    return pieces.mapInArrow(compare, "doc_id long, begin long, end long")


def repeated_spans(texts: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, begin, end) of runs of bytes in ``texts`` (doc_id, scope, bytes)
    that consist of ``width``-byte strings which also start in a text with a
    smaller doc_id and the same ``scope``, a hash. Runs may overlap."""
    group, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    met = _described(texts, width, anchor).repartition("anchor").withColumns(
        {"lowest": F.min("doc_id").over(group), "highest": F.max("doc_id").over(group), "one": F.min("content").over(group), "other": F.max("content").over(group)}
    )
    met = met.where("lowest < highest").withColumn("first", F.min("doc_id").over(same))
    met = stored(met.where("doc_id > first or one < other").select("doc_id", "start", "windows", "anchor", (F.col("doc_id") > F.col("first")).alias("whole")), "stretches")
    whole = met.where("whole").select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + width - 1).alias("end"))
    borders = met.where("not whole").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("borders"))
    pieces = texts.join(borders, "doc_id").select("doc_id", "bytes", F.explode("borders").alias("at"))
    cut = F.substring("bytes", (F.col("at.start") + 1).cast("int"), (F.col("at.windows") + width - 1).cast("int"))
    pieces = pieces.select("at.anchor", "doc_id", "at.start", cut.alias("piece")).repartition("anchor").sortWithinPartitions("anchor")
    return whole.unionByName(_compared(pieces, width))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_bytes, n_removed, n_spans (separate
    removed runs) and kept_sha256 of what is left, in UTF-8.

    A byte goes when it lies in a 50-byte string that also starts in a
    document with a smaller doc_id. Matches never cross documents; repeats
    within one document, or between rows with one doc_id, stay. Null texts
    count as empty, and texts under 50 bytes lose nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("bytes"))
    spans = repeated_spans(texts.withColumn("scope", F.lit(0).cast("long"))).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return _without(texts.join(spans, "doc_id", "left").select("doc_id", "bytes", "spans"))


def _without(texts: DataFrame) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, spans in zip(*(c.to_pylist() for c in batch.columns)):
                runs: list[list[int]] = []
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                    if runs and begin <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([begin, end])
                kept, at = hashlib.sha256(), 0
                for begin, end in runs:
                    kept.update(data[at:begin])
                    at = end
                kept.update(data[at:])
                rows.append((doc, len(data), sum(b - a for a, b in runs), len(runs), kept.hexdigest()))
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each row of the documents table loses to earlier documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
