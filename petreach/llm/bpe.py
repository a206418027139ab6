"""Byte-pair encoding and decoding of whole tables through a table of distinct words.

Texts are split into words once.  Each document becomes places in the word
list of its block, a few megabytes of neighbouring documents.  The lists are dealt
to tasks by the words' hashes, so each distinct word is encoded once.  The ids
then go back to the blocks and into the documents' places, and are joined with the
vocabulary's pieces to decode them.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petreach.llm.scratch import stored, stored_apart

#: Text of the documents that share a word list; a longer document has its own.
BLOCK_BYTES = 32 << 20
#: How hard words and places are compressed; beyond this, little is won for much time.
LEVEL = 9
#: A block's word list is dealt to so many slices.
SLICES = 256
#: Words whose ids a task remembers before starting anew.
_REMEMBERED = 500_000


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def definition(path: str) -> str:
    """The tokenizer file's text, which tasks get instead of the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of() -> dict[str, int]:
    """The byte for each character that byte-level vocabularies are written in."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


_BYTE_OF = _byte_of()
_END = "</w>"
#: Beyond these characters, libraries may take other ones for letters.
_RARE = regex.compile(r"[^\x00-\u024F\u2010-\u2027]")


def _piece_bytes(piece: str) -> bytes:
    core = piece.removesuffix(_END)
    return bytes(map(_BYTE_OF.__getitem__, core)) + b"\0" * (core != piece)


class WordEncoder:
    """Encodes texts as a tokenizer does that works on single words and marks their ends.

    White space never belongs to a word, so the ids of what lies between two
    blanks are always the same, and are remembered.  New words are merged by a
    faster library from the same vocabulary; a zero character stands for the end
    of a word there.
    """

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        parts = json.loads(text)
        self._whole = Tokenizer.from_str(json.dumps(parts | {"truncation": None, "padding": None}))
        self._word = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {_piece_bytes(piece): i for piece, i in parts["model"]["vocab"].items() if piece not in special}
        self._merge = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._blank = ranks[b" \0"]
        self._known: dict[str, bytes] = {}

    def parts(self, text: str) -> list[str] | None:
        """The text between blanks, in order; None if the text has characters that need the whole tokenizer."""
        if "<|" in text or any(c in text for c in "\0\x1c\x1d\x1e\x1f"):
            return None
        return (text.lower() if text.isascii() else text).split()

    def encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, as 32-bit numbers."""
        joined = " ".join(parts)
        if not joined.isascii() and _RARE.search(joined):
            rare = [i for i, part in enumerate(parts) if _RARE.search(part)]
            out = dict(zip(rare, (np.array(e.ids, np.uint32).tobytes() for e in self._whole.encode_batch_fast([parts[i] for i in rare], add_special_tokens=False)), strict=True))
            others = iter(self.encode([part for i, part in enumerate(parts) if i not in out]))
            return [out[i] if i in out else next(others) for i in range(len(parts))]
        if not parts:
            return []
        joined = joined.lower() if joined.isascii() else self._whole.normalizer.normalize_str(joined)
        ids = np.array(self._merge("\0".join(self._word.findall(joined)) + "\0"), np.uint32)
        ends = np.append(np.flatnonzero(ids == self._blank), len(ids)).tolist()
        raw = ids.tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip([0, *(e + 1 for e in ends[:-1])], ends, strict=True)]

    def whole(self, text: str) -> bytes:
        """The ids of a text by the tokenizer itself."""
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        parts = self.parts(text)
        if parts is None:
            return np.frombuffer(self.whole(text), np.uint32)
        new = list(set(parts).difference(self._known))
        if new:
            if len(self._known) > _REMEMBERED:
                self._known.clear()
                new = list(set(parts))
            self._known.update(zip(new, self.encode(new), strict=True))
        return np.frombuffer(b"".join(map(self._known.__getitem__, parts)), np.uint32)


def _blocks(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Documents as places in their block's word list, and the list itself in slices.

    A block has one row with doc_ids, sizes (words of each document) and places,
    and a row for each slice: the slice's number, its words, and their numbers in
    the block, as steps from one word to the next.  Equal words are in equal slices.
    Frequent words have small numbers, and the bytes of all numbers lie side by side,
    so that they compress well.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["block", "slice", "words", "numbers", "doc_ids", "sizes", "places"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        task = TaskContext.get().partitionId() << 32
        numbers: dict[str, int] = {}
        ids: list[int | None] = []
        found: list[np.ndarray] = []
        size = n = 0

        def block() -> Iterator[pa.RecordBatch]:
            own = np.concatenate(found)
            order = np.argsort(-np.bincount(own, minlength=len(numbers)), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            words = np.array(list(numbers), object)
            at = np.fromiter((zlib.crc32(w.encode()) % SLICES for w in numbers), np.int32, len(numbers))
            by_slice = np.lexsort((rank, at))
            ends = np.searchsorted(at[by_slice], np.arange(SLICES + 1))
            rows = [(task + n, None, None, None, ids, [len(f) for f in found], _planes(rank[own]))]
            for i in np.flatnonzero(np.diff(ends)):
                chosen = by_slice[ends[i] : ends[i + 1]]
                rows.append((task + n, int(i), zstandard.compress("\n".join(words[chosen]).encode(), LEVEL), _planes(np.diff(rank[chosen], prepend=np.int32(0))), None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py() or ""
                parts = encoder.parts(text)
                # A text that only the tokenizer itself can encode is one word.
                words = [_quoted(text)] if parts is None else parts
                for word in words:
                    if word not in numbers:
                        numbers[word] = len(numbers)
                ids.append(doc_id)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield from block()
                    numbers, ids, found, size, n = {}, [], [], 0, n + 1
        if ids:
            yield from block()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(split, "block long, slice int, words binary, numbers binary, doc_ids array<long>, sizes array<long>, places binary")


def _quoted(text: str) -> str:
    """A whole text as one word, without line breaks."""
    return "\0" + json.dumps(text)


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, compressed; shuffles alone would hardly shrink them."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(), LEVEL)


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _encoded_slices(slices: DataFrame, tokenizer: str) -> DataFrame:
    """``slices`` (block, slice, words, numbers) with the words' ids: block, numbers, lengths, ids.

    Slices of one number come to one task, which encodes each distinct word once.
    """
    shared = slices.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        known: dict[str, bytes] = {}
        for batch in batches:
            lengths, ids = [], []
            for packed in batch.column("words").to_pylist():
                words = zstandard.decompress(packed).decode().split("\n")
                if len(known) > _REMEMBERED:
                    known.clear()
                new = [w for w in words if w not in known]
                plain = [w for w in new if w[:1] != "\0"]
                known.update(zip(plain, encoder.encode(plain), strict=True))
                known.update((w, encoder.whole(json.loads(w[1:]))) for w in new if w[:1] == "\0")
                own = [known[w] for w in words]
                lengths.append(_planes(np.fromiter(map(len, own), np.int32, len(own)) // 4))
                ids.append(_planes(np.frombuffer(b"".join(own), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("numbers"), pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())], names=["block", "numbers", "lengths", "ids"])

    dealt = slices.repartition("slice").sortWithinPartitions("slice")
    return dealt.select("block", "words", "numbers").mapInArrow(encode, "block long, numbers binary, lengths binary, ids binary")


def pieces_of(spark: SparkSession, tokenizer: str) -> DataFrame:
    """(id, piece) of the whole vocabulary, special tokens included."""
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True)
    return spark.createDataFrame([(i, piece) for piece, i in vocabulary.items()], "id int, piece string")


def encoded_documents(documents: DataFrame, tokenizer_path: str, digests: bool = False) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, ids, and the text decoded from them.

    With ``digests`` the columns are doc_id, n_tokens, ids_sha256 and
    decoded_sha256 instead.  Null text counts as empty and has no ids.  Repeated
    rows are all returned; other columns are ignored.
    """
    spark, tokenizer = documents.sparkSession, definition(tokenizer_path)
    blocks, slices = stored_apart(_blocks(documents, tokenizer), F.col("slice").isNotNull())
    words = stored(_encoded_slices(slices, tokenizer), instead_of=(slices,))
    table = words.groupBy("block").agg(F.collect_list(F.struct("numbers", "lengths", "ids")).alias("table"))
    rows = blocks.join(table, "block", "left").select("doc_ids", "sizes", "places", "table")
    # The vocabulary's size bounds the broadcast table that ids are joined with.
    shared = spark.sparkContext.broadcast({r["id"]: r["piece"] for r in pieces_of(spark, tokenizer).collect()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.array([shared.value.get(i, "") for i in range(max(shared.value) + 1)], object)
        digits = np.array(list(map(str, range(len(pieces)))), object)
        for batch in batches:
            for i in range(batch.num_rows):
                slices = batch.column("table")[i].as_py() or []
                lengths, ids = (np.concatenate([np.zeros(0, np.int32), *(_numbers(s[c]) for s in slices)]) for c in ("lengths", "ids"))
                numbers = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(_numbers(s["numbers"])) for s in slices)])
                starts, sizes = np.zeros((2, len(numbers)), np.int64)
                starts[numbers], sizes[numbers] = np.cumsum(lengths) - lengths, lengths
                places = _numbers(batch.column("places")[i].as_py())
                at, out = 0, []
                for doc_id, n in zip(batch.column("doc_ids")[i].as_py(), batch.column("sizes")[i].as_py(), strict=True):
                    own = places[at : at + n]
                    at += n
                    size = sizes[own]
                    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    found = ids[np.repeat(starts[own], size) + within]
                    text = " ".join(pieces[found])
                    if digests:
                        out.append((doc_id, len(found), hashlib.sha256(" ".join(digits[found]).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
                    else:
                        out.append((doc_id, found, text))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    if digests:
        names, types = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
        schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    else:
        names, types = ["doc_id", "ids", "decoded"], [pa.int64(), pa.list_(pa.int32()), pa.string()]
        schema = "doc_id long, ids array<int>, decoded string"
    return stored(rows.mapInArrow(place, schema), instead_of=(blocks, words))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return encoded_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_file(), digests=True)
