"""The near-duplicate join against brute force over all pairs."""

from __future__ import annotations

import random
import re

from petreach.llm import components as graph
from petreach.llm import jaccard_join
from petreach.llm.jaccard_join import near_duplicate_groups, one_of_each_group
from petreach.llm.sieve import may_be_among


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    """Per row (doc_id, n_shingles, component) by comparing every pair."""
    sets = [_shingles(text) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                label[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted(((d, len(s), least.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def _found(spark, rows):
    frame = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, set_id int, component string")
    return sorted(map(tuple, near_duplicate_groups(frame).collect()), key=str)


def test_equals_brute_force_on_edited_copies(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    passage = rng.choices(words, k=30)
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 4, 5, 6, 8, 12, 30, 90, 300]))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(3, 12))) for _ in range(40)]
    # A chain: each text differs a little from the last, its ends do not link.
    chain = rng.choices(words, k=60)
    for i in range(25):
        chain[2 * i] = f"c{i}"
        texts.append(" ".join(chain))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert _found(spark, rows) == _expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(40_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\ttwo"), (5, "one\ttwo"), (6, "one two three"), (None, "one two"), (7, long), (9, long + " end"), (8, "é É"), (10, "É é")]
    assert _found(spark, rows) == _expected(rows)


def test_empty_table(spark):
    assert _found(spark, []) == []


def test_one_document_of_each_group_stays(spark):
    copies = [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (1, "A b c d e f"), (None, "a b c d e f")]
    unnamed = [(None, "g h i"), (None, "g h i")]
    rows = [*copies, *unnamed, (2, "x"), (4, None), (4, None)]
    frame = spark.createDataFrame([(d, t, d, "x") for d, t in rows], "doc_id long, text string, set_id long, component string")
    kept = one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) in [[(-1, "g h i"), (1, text), (2, "x"), (4, ""), (4, "")] for text in ("a b c d e f", "A b c d e f")]


def test_sieve_lets_all_keys_pass_and_few_others(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) AS key")
    test = may_be_among(keys)
    assert keys.filter(~test("key")).count() == 0
    assert spark.range(20_000, 60_000).selectExpr("xxhash64(id) AS key").filter(test("key")).count() < 4_000
    assert keys.filter(may_be_among(keys.limit(0))("key")).count() == 0


def test_no_task_needs_two_python_workers(spark, monkeypatch):
    plans = []

    def noted(df, *args, store=jaccard_join.stored, **more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, *args, **more)

    monkeypatch.setattr(jaccard_join, "stored", noted)
    assert _found(spark, [(1, "a b c d e f"), (2, "A b c d e f"), (3, "x")]) == [(1, 2, 1), (2, 2, 1), (3, 1, 3)]
    assert max(len(re.findall(r"\b(?:MapInArrow|ArrowEvalPython) ", plan.split("== Initial Plan ==")[0])) for plan in plans) == 1


def test_stars_need_no_rounds(spark, monkeypatch):
    tables = []

    def noted(df, *args, store=graph.stored, **more):
        tables.append(df)
        return store(df, *args, **more)

    monkeypatch.setattr(graph, "stored", noted)
    stars = spark.createDataFrame([(1, 5), (7, 1), (2, 3), (3, 2), (4, 4)], "a long, b long")
    assert sorted(map(tuple, graph.components(stars).collect())) == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1)]
    assert len(tables) == 2
    path = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 32), (31, 32)], "a long, b long")
    assert sorted(map(tuple, graph.components(path).collect())) == [(i, 0) for i in range(21)] + [(30, 30), (31, 30), (32, 30)]
