"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import random
import sys
import zlib
from collections import defaultdict

import numpy as np
import zstandard
from tokenizers import Tokenizer

from petreach.llm.bpe import _blocks, definition, encoded_documents, vocabulary_file
from petreach.llm.packing import packed, plan

SCHEMA = "doc_id long, text string, ids int, length string, word string"
TEXTS = [None, "", " \n", "Hello, it's 12 o'clock!!", "ΟΔΥΣΣΕΥΣ J̌ İstanbul ﬁn", "a<|endoftext|>b <|startoftext|> <|x|>", "a\x1cb\x85c d​e", "語 x " * 3000, "twice", "twice"]


def _rows(spark, texts):
    return spark.createDataFrame([(100 if t == "twice" else i, t, 1, "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_ids_and_decoded_text_equal_the_library(spark):
    library = Tokenizer.from_file(vocabulary_file())
    texts = [*TEXTS, " ".join(map(chr, filter(lambda c: not 0xD800 <= c < 0xE000, range(1, sys.maxunicode, 7))))]
    expected = []
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((ids, library.decode(ids, skip_special_tokens=False)))
    found = [(r.ids, r.decoded) for r in encoded_documents(_rows(spark, texts), vocabulary_file()).collect()]
    assert sorted(found) == sorted(expected)


def test_empty_tables(spark):
    assert encoded_documents(_rows(spark, []), vocabulary_file(), digests=True).collect() == []
    assert packed(_rows(spark, []), vocabulary_file()).collect() == []


def test_packing_places_every_token_once(spark):
    library = Tokenizer.from_file(vocabulary_file())
    rows = packed(_rows(spark, TEXTS), vocabulary_file(), with_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(TEXTS):
        if text != "twice":
            assert sum((ids for _, ids in sorted(documents[i])), []) == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(1)
    for most in (10, 100, 2048):
        counts = {rng.randint(1, most): rng.choice([1, 3, 1000]) for _ in range(60)}
        left = dict(counts)
        for filling, times in plan(counts, most):
            assert sum(filling) <= most and times > 0
            for length in filling:
                left[length] -= times
        assert not any(left.values())
    # The longest that fits leaves a gap; two others fill it.
    assert plan({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_word_lists_number_their_words_in_little_space(spark):
    rng = random.Random(2)
    texts = [" ".join(f"{rng.randrange(60_000):x}" for _ in range(2_000)) for _ in range(100)]
    slices = _blocks(_rows(spark, texts).coalesce(1), definition(vocabulary_file())).filter("slice IS NOT NULL").collect()
    words = sum(len(zstandard.decompress(r.words).split(b"\n")) for r in slices)
    assert words > 50_000
    assert sum(len(r.numbers) for r in slices) < 1.6 * words
