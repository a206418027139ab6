"""Limited stock, refill dates, planned days and exact medians, on made-up rows and against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from petreach.config import DEFAULT_RULES, STANDARD_REQUEST
from petreach.operators import allocation
from petreach.operators.calendar import campaign_calendar
from petreach.operators.keys import lower_medians
from petreach.operators.refills import refill_calendar
from petreach.schemas import INPUT_SCHEMAS

T0 = dt.datetime(2025, 3, 1, 12)
DAY = dt.timedelta(days=1)
POOL = "customer_id string, email string, priority_rank int"


def test_lower_medians(spark):
    values = {"a": [5], "b": [9000, -9000], "c": [1, 1, 1, 70_000], "d": [None], "e": [*range(0, 90_000, 7)], "f": [-3, None, -2, -1]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    expected = {k: sorted(known)[(len(known) - 1) // 2] for k, vs in values.items() if (known := [v for v in vs if v is not None])}
    assert {r.k: r.v for r in lower_medians(rows, ["k"], "v").collect()} == expected


def _by_turns(pool, candidates):
    """What each email gets if one after the other takes what is left."""
    clean = [(e.strip().lower(), s.strip().replace("_", " ").title(), sku, n) for e, s, sku, n in set(candidates) if e is not None and sku is not None]
    said, wishes = defaultdict(list), defaultdict(list)
    for email, segment, sku, n in clean:
        if n is not None:
            said[sku].append(n)
        wishes[email].append((DEFAULT_RULES.raw_segment_ranks[segment], n is None, -(n or 0), sku, segment))
    left = Counter({sku: max(0, sorted(ns)[(len(ns) - 1) // 2]) for sku, ns in said.items()})
    out = set()
    for customer, email, _ in sorted(pool, key=lambda p: (p[2], p[1].encode())):
        if wanted := sorted(wishes[email]):
            got = next(((segment, sku) for *_, sku, segment in wanted if left[sku] > 0), (None, None))
            left[got[1]] -= 1
            out.add((customer, email, *got, wanted[0][3]))
    return out


@pytest.mark.parametrize("size", [7, 50_000])
def test_stock_is_dealt_out_as_if_in_turns(spark, monkeypatch, size):
    monkeypatch.setattr(allocation, "RANGE", size)
    draw = random.Random(size)
    pool = [(str(i), f"{draw.choice('aäz')}{i}@x", draw.randint(1, 8)) for i in range(120)]
    segments = ["Abandoned Product", "price_drop_sku", " Major Sku "]
    rows = [(draw.choice(pool)[1], draw.choice(segments), f"s{draw.randint(0, 14)}", draw.choice([None, -2, 0, 3, 5, 9, 12])) for _ in range(400)]
    rows += rows[:50] + [(None, "unknown", "s1", 900), (pool[0][1].upper(), "Major Sku", None, 4), ("stranger@x", "Major Sku", "s2", 1)]
    found = allocation.allocate_stock(spark.createDataFrame(pool, POOL), spark.createDataFrame(rows, INPUT_SCHEMAS["segment_candidates"]))
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == _by_turns(pool, rows)
    assert any(sku is None for *_, sku, _ in found) and any(sku not in (None, first) for *_, sku, first in found)


def test_stock_without_takers(spark):
    none = spark.createDataFrame([], POOL)
    assert allocation.allocate_stock(none, spark.createDataFrame([("a@x", "Major Sku", "s", 1)], INPUT_SCHEMAS["segment_candidates"])).collect() == []


def test_refills_follow_the_pace_of_the_buyer_or_of_all(spark):
    ids = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "b"), ("4", None)], "customer_id string, email string")
    lines = [
        (1, 1, 1, T0, "Valid", "food", 2), (1, 1, 1, T0, "Valid", "food", 2),  # a copy
        (2, 2, 2, T0 + 10 * DAY, "Valid", "food", 1), (3, 2, 2, T0 + 9 * DAY, "Valid", "food", 2),  # one order of the same address
        (4, 3, 3, T0, "Valid", "food", 4), (5, 4, 3, T0, "Valid", "toy", 1),  # once only; nobody bought the toy twice
        (6, 5, 3, T0 + DAY, "Valid", "food", 0), (7, 6, 1, T0 + DAY, "Returned", "food", 1), (8, 7, 4, T0, "Valid", "food", 1), (9, 8, 1, T0, "Valid", None, 1),
    ]
    found = refill_calendar(spark.createDataFrame(lines, INPUT_SCHEMAS["order_lines"]), ids).collect()
    pace = 4.5 * DAY
    assert sorted(map(tuple, found)) == [("a", "food", T0 + 9 * DAY, 3, T0 + 9 * DAY + 3 * pace), ("b", "food", T0, 4, T0 + 4 * pace)]


def test_refills_read_the_order_lines_once(spark, tmp_path):
    lines = [(i, i, 1, T0 + i * DAY, "Valid", "food", 1) for i in range(3)]
    spark.createDataFrame(lines, INPUT_SCHEMAS["order_lines"]).write.parquet(str(tmp_path / "lines"))
    ids = spark.createDataFrame([("1", "a")], "customer_id string, email string")
    found = refill_calendar(spark.read.parquet(str(tmp_path / "lines")), ids)
    assert not [file for file in found.inputFiles() if str(tmp_path) in file]
    assert found.count() == 1


def test_planned_customers_rest_for_seven_days(spark):
    labeled = spark.createDataFrame([(str(i), f"{i}@x", 1 + i // 3) for i in range(5)], POOL)
    bought = [(i, i, i, T0 - (DAY if i == 4 else -DAY), "Valid", "food", 1) for i in range(5)]
    sent = [(1, 1, "promo", T0 + DAY, None, None), (2, 2, "order_confirmation", T0 + DAY, None, None)]
    lines, log = (spark.createDataFrame(rows, INPUT_SCHEMAS[name]) for rows, name in ((bought, "order_lines"), (sent, "message_log")))
    # Customer 1 was contacted on the second day, and is spared until the tenth.
    request = STANDARD_REQUEST.with_(as_of=dt.date(2026, 2, 28), purchase_days=365)
    found = campaign_calendar(labeled, log, lines, request.with_(as_of=T0.date()), 11, 1).collect()
    assert [(r.day - T0.date()).days for r in sorted(found)] == [0, 1, 2, 3, 8, 9, 10]
    assert [r.email for r in sorted(found)] == ["0@x", "2@x", "3@x", "4@x", "0@x", "1@x", "2@x"]
    late = campaign_calendar(labeled, log, lines, request, 2, 9).collect()
    assert sorted((r.day.day, r.email) for r in late) == [(28, f"{i}@x") for i in range(5)]
