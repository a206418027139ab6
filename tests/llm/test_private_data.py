"""Personal data: plain patterns against the regular expressions themselves, added spans on kept passages.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from petreach.llm import private_data
from petreach.llm.private_data import KINDS, SpanModel, document_private_data, plain_spans, private_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CONTEXTS = ["The parcel came late and nobody at the desk could say why. " * 5, "Wir haben den Brief gestern erhalten und danken sehr dafür. " * 5]


def _luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def test_plain_spans_equal_the_patterns():
    rng = random.Random(3)
    parts = ["a", "B7", "@", "@", ".", "..", "-", " ", " ", "+", "+1", "(", ")", "12", "0", "255", "1.2.3.4", "x@y.zz", "4111 1111 1111 1111", "+49 30 1234567", "é", "\n", "%", "_"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert plain_spans(text) == _expected(text), text


@pytest.fixture(scope="module")
def model():
    return SpanModel(CONTEXTS)


def test_added_spans_on_passages_kept_apart(model):
    right = wrong = missed = 0
    for text, places in private_data._passages(CONTEXTS, 1500, 9):
        plain = set(_expected(text))
        added = {tuple(s[:3]) for s in model.spans(text) if not s[3]}
        right, wrong = right + len(added & places), wrong + len(added - places)
        missed += len(places - plain - added)
    assert right > 300 and wrong <= 0.03 * right and missed <= 0.2 * right


def test_runs_of_numbers_are_taken_apart(model):
    text = "call +1 (269) 555-3296 4524132264652876 or joe.x at web dot com today"
    assert plain_spans(text) == []
    assert [(KINDS[k], text[a:b]) for a, k, b, _ in model.spans(text)] == [("phone", "+1 (269) 555-3296"), ("card", "4524132264652876"), ("email", "joe.x at web dot com")]


def test_odd_rows_and_redaction(spark, model):
    rows = [(1, None, "a", 1), (None, "", "a", 1), (2, "é a@b.org 10.0.0.1", "a", 1), (2, "é a@b.org 10.0.0.1", "a", 1), (3, "1 " * 20_000, "a", 1)]
    found = private_spans(spark.createDataFrame(rows, "doc_id long, text string, spans string, start int"), model, redact=True).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == 5 and by_id[1]["spans"] == [] and by_id[None]["redacted"] == ""
    assert by_id[2]["redacted"] == "é <email> <ip>"
    assert [(s["kind"], s["start"], s["end"], s["plain"]) for s in by_id[2]["spans"]] == [("email", 2, 9, True), ("ip", 10, 18, True)]
    assert private_spans(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_table_digests(spark, small_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = document_private_data(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        plain = _expected(texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in plain) for i in range(4)]
        listed = [f"{KINDS[k]}:{a}:{b}" for a, k, b in plain]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(",")) | {""}
