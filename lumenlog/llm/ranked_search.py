"""Ranked lexical search of a document collection for many short items at once.

The search is reversed: the items' terms form the inverted index, which every task gets, and
the documents stream past it.  A document's term counts add to the scores of the items that
hold these terms; each item keeps a bounded heap of its best documents.  The heaps of all
tasks are merged at the end.  No document is stored, sorted or shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlog.sources.tables import read_table

TOP = 10
#: Bytes of item texts in one inverted index; more items are searched in several parts.
INDEX_BYTES = 16 << 20
#: Scores (documents times items) that a task works out at once.
SCORE_CELLS = 1 << 21

# Letters and digits of ASCII stay, in lower case, and so do all bytes of other characters.
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(raw: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return raw.translate(_PLAIN).split()


def _documents(batches, columns: list[str]) -> Iterator[tuple]:
    """Rows whose text has a term: the other columns' values and the list of terms."""
    for batch in batches:
        values = [batch[c].to_pylist() for c in columns]
        for *own, raw in zip(*values, batch["text"].cast(pa.binary()).to_pylist()):
            if found := terms(raw or b""):
                yield *own, found


class InvertedIndex:
    """The items that hold each term: those of term t are ``items[starts[t]:starts[t + 1]]``."""

    def __init__(self, texts: dict[int, list[str]]):
        postings: dict[bytes, list[int]] = {}
        for item, own in texts.items():
            for term in dict.fromkeys(t for text in own for t in terms(text.encode())):
                postings.setdefault(term, []).append(item)
        self.number = {term: i for i, term in enumerate(postings)}
        self.size = np.array([len(p) for p in postings.values()], np.int64)
        self.starts = np.cumsum(self.size) - self.size
        self.items = np.array([i for p in postings.values() for i in p], np.int64)
        self.n_items = len(texts)


def _statistics(index: InvertedIndex):
    """Partial sums: documents that hold each term, documents and terms (as -1 and -2)."""
    def run(batches):
        held, documents, words = np.zeros(len(index.number), np.int64), 0, 0
        for found, in _documents(batches, []):
            documents, words = documents + 1, words + len(found)
            known = [index.number[t] for t in set(found) if t in index.number]
            held[known] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(held[some], [documents, words]))],
                                         ["term", "n"])
    return run


def _best(index: InvertedIndex, weights: np.ndarray, documents: int, words: int, k: int):
    """Each task's ``k`` best documents of every item."""
    def scores(counts: list[Counter], lengths: list[int]) -> np.ndarray:
        term = np.array([t for c in counts for t in c], np.int64)
        often = np.array([n for c in counts for n in c.values()], np.int64)
        row = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        measure = np.array([10 + 90 * n * documents // words for n in lengths], np.int64)[row]
        part = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * measure))
        # Every count is dealt to the items of its term.
        size = index.size[term]
        place = np.arange(size.sum()) + np.repeat(index.starts[term] - np.cumsum(size) + size, size)
        out = np.zeros(len(counts) * index.n_items, np.int64)
        np.add.at(out, np.repeat(row, size) * index.n_items + index.items[place], np.repeat(part, size))
        return out.reshape(len(counts), index.n_items)

    def run(batches):
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.n_items)]
        # The worst document of each full heap; a score of zero never gets in.
        bar, worst = np.zeros(index.n_items, np.int64), np.full(index.n_items, -np.inf)

        def update(ids: list[int], counts: list[Counter], lengths: list[int]) -> None:
            found, own = scores(counts, lengths), np.array(ids, np.int64)
            better = (found > bar) | ((found == bar) & (bar > 0) & (own[:, None] < worst))
            for row, item in zip(*(x.tolist() for x in np.nonzero(better))):
                heap, entry = heaps[item], (int(found[row, item]), -ids[row])
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
                if len(heap) == k:
                    bar[item], worst[item] = heap[0][0], -heap[0][1]

        ids, counts, lengths = [], [], []
        for doc_id, found in _documents(batches, ["doc_id"]):
            known = Counter(index.number[t] for t in found if t in index.number)
            if doc_id is None or not known:
                continue
            ids.append(doc_id)
            counts.append(known)
            lengths.append(len(found))
            if len(ids) * index.n_items >= SCORE_CELLS:
                update(ids, counts, lengths)
                ids, counts, lengths = [], [], []
        if ids:
            update(ids, counts, lengths)
        rows = [(item, -doc_id, score) for item, heap in enumerate(heaps) for score, doc_id in heap]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])
    return run


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = TOP, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents of ``docs`` (doc_id, text) that
    match each row of ``items`` (item_id, text) best, by a BM25 score in whole numbers.

    Equal scores rank by the smaller doc_id.  Documents without a matching term don't appear,
    nor do items without terms.  Rows of one item_id are one item with the terms of all.
    Repeated document rows each rank.  A null text has no terms.  Rows with a null doc_id
    count in the term statistics but are never found; items with a null item_id are left
    out.  An empty table gives no rows; other columns are ignored."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select("item_id", F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL")
    id_type = items.schema["item_id"].dataType
    schema = f"item_id {id_type.simpleString()}, rank int, doc_id long, score long"
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-total // index_bytes)
    result = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        names = list(dict.fromkeys(r["item_id"] for r in own))
        number = {name: i for i, name in enumerate(names)}
        texts: dict[int, list[str]] = {i: [] for i in range(len(names))}
        for r in own:
            texts[number[r["item_id"]]].append(r["text"])
        index = InvertedIndex(texts)
        if not index.number:
            continue
        # At most a row for each term of the index.
        held = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(_statistics(index), "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, words = held.get(-1, 0), held.get(-2, 0)
        if not documents:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1)))
                            for t in range(len(index.number))], np.int64)
        found = docs.mapInArrow(_best(index, weights, documents, words, k), "item long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame(list(enumerate(names)), f"item long, item_id {id_type.simpleString()}")
        ranked = ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        result = ranked if result is None else result.unionByName(ranked)
    return spark.createDataFrame([], schema) if result is None else result


def item_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                            read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
