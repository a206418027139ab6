"""Ranked search: the documents that match given items best, exactly.

Each term has a posting list of the documents that hold it.  A list is clustered
by how alike its documents are, and every block of alike documents keeps the
largest score that any of them gets from each term.  The sum of these maxima
over an item's terms is at least the score of every document in the block, so a
block is skipped only where that sum cannot reach the item's results so far.
Lists whose terms cannot carry a document into the results are not opened.

The score of a term grows with its rarity and its number in the document, less so
in long documents.  All of it is whole-number arithmetic, so scores are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petreach.llm.scratch import stored

MOST = 10
#: Items are searched for together until they have so many distinct terms.
TERMS_AT_ONCE = 8192
#: Numbers in the table of documents and terms that a task indexes at a time.
_CELLS = 1 << 22
#: Documents for each block of a posting list, on average.
_BLOCK = 32
#: Block maxima are kept in units of so much, rounded up.
_UNIT = 4096
_DIRECTIONS = 16

_SPLIT = bytes(ord(chr(c).lower()) if chr(c).isascii() and chr(c).isalnum() else c if c >= 0x80 else 0x20 for c in range(256))

Entry = tuple[int, bool, int]


def terms(text: str | None) -> list[bytes]:
    """The terms in order: runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z."""
    return (text or "").encode().translate(_SPLIT).split()


def _vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, its number of terms, and which of the ``vocabulary`` it holds how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        wanted = known.keys()
        for batch in batches:
            ids, sizes, found, times, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                own = terms(text.as_py())
                if own:
                    counts = Counter(own)
                    held = counts.keys() & wanted
                    ids.append(doc_id)
                    sizes.append(len(own))
                    found += [known[t] for t in held]
                    times += [counts[t] for t in held]
                    ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class _Search:
    """The best documents for each item among those seen so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, documents: int, length: int, most: int):
        self.items, self.weights, self.documents, self.length, self.most = items, weights, documents, length, most
        self.best: list[list[Entry]] = [[] for _ in items]
        self.holds = np.zeros((len(weights), len(items)))
        for i, own in enumerate(items):
            self.holds[own, i] = 1
        self.directions = np.random.default_rng(11).standard_normal((len(weights), _DIRECTIONS))

    def least(self) -> np.ndarray:
        """The score that a document needs to enter each item's results."""
        return np.array([-max(best)[0] if len(best) == self.most else 1 for best in self.best], float)

    def add(self, doc_ids: list[int | None], n: np.ndarray, rows: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Index some documents, given as (row, term, times) triples, and search them."""
        times = times.astype(np.int64)
        damping = 10 + 90 * n * self.documents // self.length
        scores = np.zeros((len(doc_ids), len(self.weights)))
        scores[rows, terms] = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * damping[rows]))
        least = self.least()
        opened = self._opened(scores, least)
        chosen = self._chosen(scores, least, opened)
        for i in np.flatnonzero(chosen.any(axis=0)):
            picked = np.flatnonzero(chosen[:, i])
            totals = scores[np.ix_(picked, self.items[i])].sum(axis=1)
            good = np.flatnonzero(totals >= least[i])
            found = [(-int(totals[k]), doc_ids[picked[k]] is None, doc_ids[picked[k]] or 0) for k in good]
            self.best[i] = heapq.nsmallest(self.most, self.best[i] + found)

    def _opened(self, scores: np.ndarray, least: np.ndarray) -> np.ndarray:
        """(term, item): lists to open, so that no other document can reach the item's results."""
        highest, sizes = scores.max(axis=0), np.count_nonzero(scores, axis=0)
        opened = np.zeros(self.holds.shape, bool)
        for i, own in enumerate(self.items):
            own = own[highest[own] > 0]
            order = own[np.argsort(highest[own] / sizes[own], kind="stable")]
            opened[order[np.cumsum(highest[order]) >= least[i]], i] = True
        return opened

    def _chosen(self, scores: np.ndarray, least: np.ndarray, opened: np.ndarray) -> np.ndarray:
        """(document, item): documents in blocks of opened lists whose maxima reach the item's results."""
        rounded = np.ceil(scores / _UNIT).astype(np.float32)
        places = (rounded @ self.directions.astype(np.float32)) / (np.linalg.norm(rounded, axis=1, keepdims=True) + 1)
        chosen = np.zeros((len(scores), len(self.items)), bool)
        for term in np.flatnonzero(opened.any(axis=1)):
            held = np.flatnonzero(scores[:, term])
            # Each document joins the most similar of some documents of the list.
            middles = places[held[:: _BLOCK]]
            block = (places[held] @ middles.T).argmax(axis=1)
            order = np.argsort(block, kind="stable")
            held, block = held[order], block[order]
            starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            asking = np.flatnonzero(opened[term])
            maxima = np.maximum.reduceat(rounded[held], starts, axis=0).astype(float)
            reach = maxima @ self.holds[:, asking] * _UNIT >= least[asking]
            sizes = np.diff(np.append(starts, len(held)))
            chosen[np.ix_(held, asking)] |= np.repeat(reach, sizes, axis=0)
        return chosen


def _best(vectors: DataFrame, search: _Search, numbers: list[int]) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for every item."""
    shared = vectors.sparkSession.sparkContext.broadcast((search, numbers))
    at_once = max(_BLOCK, _CELLS // max(1, len(search.weights)))

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ids = shared.value
        own.best = [[] for _ in own.items]
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                held, times = batch.column("terms"), batch.column("times")
                rows = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy())
                own.add(batch.column("doc_id").to_pylist(), batch.column("n").to_numpy(), rows, held.flatten().to_numpy(), times.flatten().to_numpy())
        found = [(ids[i], None if unnamed else doc_id, -score) for i, best in enumerate(own.best) for score, unnamed, doc_id in best]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(seek, "item_id long, doc_id long, score long")


def _item_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The items' terms, in blocks of bounded size."""
    block: dict[int, set[bytes]] = {}
    size = 0
    texts = F.concat_ws(" ", F.collect_list(F.col("text").cast("string"))).alias("text")
    for row in items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(texts).orderBy("item_id").toLocalIterator():
        own = set(terms(row["text"]))
        if block and size + len(own) > TERMS_AT_ONCE:
            yield block
            block, size = {}, 0
        if own:
            block[row["item_id"]] = own
            size += len(own)
    if block:
        yield block


def ranked_documents(documents: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` best documents (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count; equal scores rank by doc_id, null last.  Repeated
    documents all rank.  Rows of ``items`` that share an id are one item with the
    terms of all of them.  Items and documents without a term, null text included,
    give no row.  Other columns are ignored.
    """
    found: DataFrame = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _item_blocks(items):
        vocabulary = {term: i for i, term in enumerate(sorted(set(chain.from_iterable(block.values()))))}
        vectors = stored(_vectors(documents, vocabulary))
        total, length = vectors.agg(F.count("*"), F.sum("n")).collect()[0]
        if not total:
            continue
        holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
        places = [np.array(sorted(vocabulary[t] for t in own)) for own in block.values()]
        found = found.unionByName(stored(_best(vectors, _Search(places, weights, total, length, most), list(block)), instead_of=(vectors,)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each ``benchmark`` item best, over the whole ``documents`` table."""
    return ranked_documents(*(spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "benchmark")))
