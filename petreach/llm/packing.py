"""Best-fit packing of documents into sequences of equal length.

Which documents go together depends on their lengths alone, and there are no
more lengths than tokens in a sequence.  So the plan is made from the number of
pieces of each length: a sequence is filled greedily, the longest piece that
fits first; then its smallest piece gives way to two others if those fill the
wider gap more tightly.  The same filling is repeated as often as the pieces
last.  Pieces then take their places by their number among those of their
length, counted in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petreach.llm.bpe import WordEncoder, definition, vocabulary_file
from petreach.llm.scratch import stored

LENGTH = 2048
END_OF_DOCUMENT = 0


class _Lengths:
    """How many pieces of each length are left, and the longest that fits a gap."""

    def __init__(self, counts: dict[int, int], most: int):
        self.left = np.zeros(most + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def fitting(self, gap: int, used: Counter) -> int:
        """The longest length up to ``gap`` with a piece left beside those ``used``; 0 if none."""
        for length in np.flatnonzero(self.left[: gap + 1])[::-1]:
            if self.left[length] > used[int(length)]:
                return int(length)
        return 0

    def best_two(self, gap: int, used: Counter) -> tuple[int, int] | None:
        """The two lengths left that fill ``gap`` most."""
        free = self.left[: gap + 1].copy()
        for length, n in used.items():
            if length <= gap:
                free[length] -= n
        lengths = np.flatnonzero(free > 0)
        if not len(lengths):
            return None
        at = np.searchsorted(lengths, gap - lengths, side="right") - 1
        # A length with one piece left cannot be its own partner.
        own = (at >= 0) & (lengths[at] == lengths) & (free[lengths] < 2)
        at = at - own
        fits = at >= 0
        if not fits.any():
            return None
        total = np.where(fits, lengths + lengths[at], -1)
        best = int(total.argmax())
        return int(lengths[best]), int(lengths[at[best]])


def plan(counts: dict[int, int], most: int = LENGTH) -> list[tuple[list[int], int]]:
    """Fillings (lengths, times) that place ``counts`` pieces of each length in sequences of ``most``."""
    lengths = _Lengths(counts, most)
    out = []
    while lengths.left.any():
        filling: Counter = Counter()
        gap = most
        while gap and (length := lengths.fitting(gap, filling)):
            filling[length] += 1
            gap -= length
        if gap:
            smallest = min(filling)
            two = lengths.best_two(gap + smallest, filling)
            if two and sum(two) > smallest:
                filling[smallest] -= 1
                filling.update(two)
                filling = +filling
        times = min(int(lengths.left[length]) // n for length, n in filling.items())
        for length, n in filling.items():
            lengths.left[length] -= n * times
        out.append((sorted(filling.elements(), reverse=True), times))
    return out


def _places(fillings: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first number, sequence, offset, pieces of the length in a sequence), sorted."""
    rows, taken, sequence = [], Counter(), 0
    for filling, times in fillings:
        offset = 0
        for length, n in Counter(filling).items():
            rows.append((length, taken[length], sequence, offset, n))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def document_pieces(documents: DataFrame, tokenizer_path: str, most: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """The token pieces of every document, ended by id 0: doc_id, piece, start, length, ids_crc32[, ids].

    ``task`` and ``number`` count the pieces of one length within the task that made them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition(tokenizer_path))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        task = TaskContext.get().partitionId()
        seen = [0] * (most + 1)
        for batch in batches:
            rows, kept = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), most)):
                    part = ids[start : start + most]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    seen[len(part)] += 1
                    if with_ids:
                        kept.append(part.astype(np.int32))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                extra = [pa.array(kept, pa.list_(pa.int32()))] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns + extra, names=names + ["ids"] * with_ids)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, number long" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def packed(documents: DataFrame, tokenizer_path: str, most: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Null text counts as empty and takes one token, the end mark.  Repeated rows
    are all packed.  Other columns are ignored.
    """
    pieces = stored(document_pieces(documents, tokenizer_path, most, with_ids))
    by_task = pieces.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = stored(by_task.select("task", "length", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    counts = {r["length"]: r["n"] for r in first.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    shared = documents.sparkSession.sparkContext.broadcast(_places(plan(counts, most)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = places[np.searchsorted(keys, (length << 48) + number, side="right") - 1]
            later = number - row[:, 1]
            sequence, offset = row[:, 2] + later // row[:, 4], row[:, 3] + later % row[:, 4] * length
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], names=[*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("task", "number")]
    numbered = pieces.join(first.drop("count"), ["task", "length"]).withColumn("number", F.col("number") + F.col("first"))
    schema = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.select(*kept, "number").mapInArrow(place, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_file())
