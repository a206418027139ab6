"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re

import pytest

from petreach.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(documents, items, most=10):
    held = [(d, _terms(t)) for d, t in documents if _terms(t)]
    total, length = len(held), sum(len(t) for _, t in held)
    out = []
    for item, text in items:
        scores = [0] * total
        for term in set(_terms(text)):
            holding = sum(term in t for _, t in held)
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))
            for i, (_, own) in enumerate(held):
                if times := own.count(term):
                    scores[i] += weight * (1_000_000_000 * times // (1000 * times + 8 * (100 - 90 + 90 * len(own) * total // length)))
        best = sorted((-s, d is None, d or 0) for s, (d, _) in zip(scores, held, strict=True) if s > 0)[:most]
        out += [(item, rank, None if unnamed else d, -s) for rank, (s, unnamed, d) in enumerate(best, 1)]
    return sorted(out, key=str)


def _found(spark, documents, items, parts=3):
    documents = spark.createDataFrame([(d, t, 1, "x") for d, t in documents], "doc_id long, text string, score int, item_id string").repartition(parts)
    items = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    return sorted((tuple(r) for r in ranking.ranked_documents(documents, items).collect()), key=str)


@pytest.mark.parametrize("cells, at_once", [(1 << 22, 8192), (4000, 60)])
def test_matches_scoring_every_document(spark, monkeypatch, cells, at_once):
    monkeypatch.setattr(ranking, "_CELLS", cells)
    monkeypatch.setattr(ranking, "TERMS_AT_ONCE", at_once)
    rng = random.Random(4)
    words = [rng.choice(["", "É", "x_"]) + "".join(rng.choice("abcdeT9") for _ in range(rng.randint(1, 3))) for _ in range(150)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(words[min(int(rng.expovariate(0.04)), 149)] for _ in range(n))
    documents = [(i, text(rng.choice([3, 30, 90]))) for i in range(900)]
    documents += [(i + 2000, documents[5][1]) for i in range(40)] + [(None, documents[7][1]), documents[8], (5000, None), (5001, ""), (5002, "?! "), (5003, "a b " * 20_000)]
    items = [(i, text(rng.choice([1, 8, 25]))) for i in range(25)] + [(70, documents[5][1]), (71, None), (72, "zzzz")]
    assert _found(spark, documents, items) == _expected(documents, items)


def test_nothing_to_search(spark):
    assert _found(spark, [], [(1, "a")]) == _found(spark, [(1, "a")], []) == []
