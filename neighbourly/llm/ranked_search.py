"""The best documents for every query text, by integer term weights.

Documents are indexed in blocks that tasks hold in memory: a block has one
posting list per query term, and a sparse table over each list names the
largest impact in any range of documents. A query starts with the whole
block. The interval with the highest bound (the sum of its terms' largest
impacts) is split at the document that holds the largest of them, which is
scored; intervals whose bound cannot reach the best scores found so far are
never opened. A task carries those scores from block to block, and only the
best documents of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neighbourly.llm.common import stored
from neighbourly.sources.tables import read_table

#: Postings of a block, about; its tables take some 60 bytes for each.
BLOCK_POSTINGS = 1 << 19
#: Query text that is searched for at once; more is searched in several passes.
QUERY_BYTES = 8 << 20
#: Intervals that are split together.
WIDTH = 256

# Terms are runs of ASCII letters and digits and of characters beyond ASCII,
# with A-Z as a-z; in UTF-8 every byte of the latter is 0x80 or more.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _counted(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the numbers and counts of the query terms, for every
    document that has a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = ([], [], [], [])
                part = batch.slice(start, 256)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    terms = terms_of(text)
                    if terms:
                        found = np.array([i for i in map(numbers.get, terms) if i is not None], np.int32)
                        for column, value in zip(rows, (doc_id, len(terms), *np.unique(found, return_counts=True))):
                            column.append(value)
                types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], ["doc_id", "n_terms", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class PostingBlock:
    """Posting lists of one block of documents with their range maxima."""

    def __init__(self, doc_ids: np.ndarray, owners: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.doc_ids = doc_ids
        self.size = len(doc_ids)
        keys = terms.astype(np.int64) * (self.size + 1) + owners
        order = np.argsort(keys)
        # one entry more, of no document, stands for an empty stretch
        self.keys, self.impacts = np.append(keys[order], np.iinfo(np.int64).max), np.append(impacts[order], 0)
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        level = np.arange(len(self.keys), dtype=np.int32)
        self.largest = [level]
        for k in range(longest.bit_length() - 1):
            a, b = level[: -(1 << k)], level[1 << k :]
            level = np.where(self.impacts[a] >= self.impacts[b], a, b)
            self.largest.append(level)
        self.lengths = np.array([len(level) for level in self.largest])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.largest = np.concatenate(self.largest)

    def bounds(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals given by their stretch (first to last - 1) of every
        term's list: the sum of the largest impacts, and the document with the
        largest of them."""
        held = last - first
        level = np.frexp(np.maximum(held, 1))[1] - 1
        start = self.starts[level]
        nothing = len(self.impacts) - 1
        a = self.largest[np.minimum(start + first, len(self.largest) - 1)]
        b = self.largest[start + last - (1 << level)]
        a = np.where(held > 0, np.where(self.impacts[a] >= self.impacts[b], a, b), nothing)
        values = self.impacts[a]
        best = a[np.arange(len(a)), values.argmax(1)]
        return values.sum(1), self.keys[best] % (self.size + 1)

    def search(self, terms: np.ndarray, top: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(scores, doc_ids) of the ``top`` best among this block's documents
        and those ``found`` before, best first."""
        lists = terms * (self.size + 1)
        first = np.searchsorted(self.keys, lists)[None]
        last = np.searchsorted(self.keys, lists + self.size)[None]
        bound, split = self.bounds(first, last)
        while True:
            least = found[0][-1] if len(found[0]) == top else 1
            promising = np.flatnonzero(bound >= least)
            if not len(promising):
                return found
            if len(promising) > WIDTH:
                promising = promising[np.argpartition(-bound[promising], WIDTH)]
            now, later = promising[:WIDTH], promising[WIDTH:]
            wanted = lists + split[now, None]
            at = np.searchsorted(self.keys, wanted)
            hit = self.keys[at] == wanted
            scores = np.where(hit, self.impacts[at], 0).sum(1)
            good = scores >= least
            if good.any():
                found = _best(np.append(found[0], scores[good]), np.append(found[1], self.doc_ids[split[now[good]]]), top)
            parts_first, parts_last = np.concatenate([first[now], at + hit]), np.concatenate([at, last[now]])
            part_bound, part_split = self.bounds(parts_first, parts_last)
            able = part_bound >= least
            first, last = np.concatenate([first[later], parts_first[able]]), np.concatenate([last[later], parts_last[able]])
            bound, split = np.append(bound[later], part_bound[able]), np.append(split[later], part_split[able])


def _best(scores: np.ndarray, doc_ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_ids, -scores))[:top]
    order = order[scores[order] > 0]
    return scores[order], doc_ids[order]


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_documents: int, n_terms: int, block_postings: int) -> Iterator[PostingBlock]:
    """Index the rows of a task, one bounded block after the other. Documents
    of like length stand together, since length decides how large impacts get."""

    def block(rows: list[pa.RecordBatch]) -> PostingBlock:
        table = pa.Table.from_batches(rows).combine_chunks().sort_by("n_terms")
        length = table.column("n_terms").to_numpy()
        lists = table.column("terms").combine_chunks()
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        owners = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
        terms = lists.flatten().to_numpy()
        norm = 10 + 90 * length * n_documents // n_terms
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[owners]))
        return PostingBlock(table.column("doc_id").to_numpy(), owners, terms, impacts)

    rows, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 64):
            rows.append(batch.slice(start, 64))
            size += len(rows[-1].column("terms").flatten())
            if size >= block_postings:
                yield block(rows)
                rows, size = [], 0
    if rows:
        yield block(rows)


def _searched(documents: DataFrame, texts: list, top: int, block_postings: int) -> DataFrame:
    """The ``top`` best documents of each task for the queries (item_id, text)."""
    queries: dict = {}
    for item_id, text in texts:
        queries.setdefault(item_id, set()).update(terms_of(text))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    counted = stored(_counted(documents, numbers), "query-terms")
    n_documents, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(numbers) + 1, np.int64)
    for term, held in counted.select(F.explode("terms")).groupBy("col").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held + 1)))
    wanted = {item: np.array(sorted(numbers[t] for t in terms), np.int64) for item, terms in queries.items() if terms}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in wanted}
        for block in _blocks(batches, weights, n_documents, n_terms, block_postings):
            for item, terms in wanted.items():
                found[item] = block.search(terms, top, found[item])
        for item, (scores, doc_ids) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(scores), pa.int64()), pa.array(doc_ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, top: int = 10, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``top`` best documents.

    Null and empty texts have no terms: such documents are never found and
    such items find nothing, as items whose terms no document has. Items with
    one item_id are searched as one text; rows without item_id are left out.
    Repeated document rows count, and are ranked, as often as they occur.
    """
    texts = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    found = None
    for i in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        if part:
            some = _searched(documents, part, top, block_postings)
            found = some if found is None else found.unionByName(some)
    if found is None:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item's ten best documents."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
