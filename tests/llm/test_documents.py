"""Fingerprints, quality rules, languages and toxicity on small and odd tables."""

from __future__ import annotations

import random

from petreach.llm import imatch
from petreach.llm.imatch import compared_edits
from petreach.llm.language import with_language
from petreach.llm.outliers import judged
from petreach.llm.scratch import path_exists, stored
from petreach.llm.toxicity import fit, with_toxicity, without_toxic


def _texts(n, size=120, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(800)]
    return [" ".join(rng.choices(words, k=size)) for _ in range(n)]


def test_fingerprints_survive_edits(spark):
    texts = _texts(60)
    rows = [(i, t, (i + 1) % 60, t[: len(t) * 9 // 10], 1) for i, t in enumerate(texts)] + [(90, None, 91, "", 1), (91, texts[0], None, None, 1)]
    schema = "doc_id long, text string, next_id long, edited string, fingerprint int"
    found = {r.doc_id: r for r in compared_edits(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 62 and found[0].fingerprint == found[91].fingerprint
    assert found[90].near_edited == 1.0 and found[90].near_next == found[91].near_next == 0.0
    assert sum(found[i].near_edited for i in range(60)) / 60 > 0.5
    assert sum(found[i].near_next for i in range(60)) / 60 < 0.1
    assert compared_edits(spark.createDataFrame([], schema)).collect() == []


def test_fingerprints_of_large_families_survive_edits(spark):
    texts = _texts(40)
    common = _texts(1, seed=11)[0].replace("a", "x")
    # Made up: 30 copies of one text, and 30 near copies of another that differ in one word.
    family = [common] * 30 + [_texts(1, seed=12)[0].replace("b", "y") + f" own{i}" for i in range(30)]
    rows = [(i, t, (i + 1) % 100, t[: len(t) * 9 // 10]) for i, t in enumerate(family + texts)]
    found = {r.doc_id: r for r in compared_edits(spark.createDataFrame(rows, "doc_id long, text string, next_id long, edited string")).collect()}
    assert min(found[i].near_edited for i in range(60)) > 0.4
    assert min(found[i].near_next for i in range(30, 59)) > 0.8
    assert sum(found[i].near_next for i in range(60, 99)) / 39 < 0.1


def test_small_edits_of_long_texts_show(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(i, long, i, long.replace(f"w{700 * i + 5} ", "other ")) for i in range(5)] + [(9, long, 9, long)]
    found = {r.doc_id: r for r in compared_edits(spark.createDataFrame(rows, "doc_id long, text string, next_id long, edited string")).collect()}
    assert all(found[i].fingerprint != found[i].edited_fingerprint and 0.8 < found[i].near_edited < 1 for i in range(5))
    assert found[9].near_edited == 1


def test_quality_statistics_and_outliers(spark):
    rows = [(i, t + ".", "en", "s", 1) for i, t in enumerate(_texts(80))]
    rows += [(100, None, None, None, 1), (101, "a b\na b\n\nc#", "en", "s", 1), (102, "p q r s t u " * 4, "en", "s", 1), (103, "### $$$ |||| " * 3 + _texts(1, seed=9)[0].replace(" ", " ### "), "en", "s", 1)]
    schema = "doc_id long, text string, lang string, source string, kept int"
    found = {r.doc_id: r for r in judged(spark.createDataFrame(rows, schema)).collect()}
    assert tuple(found[100])[:8] == (100, 0, 0, 0, 0, 0, True, False)
    assert tuple(found[101])[:8] == (101, 5, 6, 1, 1, 0, True, False)
    assert found[102].n_repeat_words == 24 and found[102].base_failed
    assert not found[103].base_failed and not found[103].kept
    assert sum(found[i].kept for i in range(80)) >= 78
    assert judged(spark.createDataFrame([], schema)).collect() == []


def test_languages_by_text_and_declaration(spark):
    english, german = "the cat and the dog went with that other thing", "der hund und die katze sind nicht schnell genug"
    rows = [(i, (english, german)[i % 2], ("EN-us", "de")[i % 2], f"http://x.{('uk', 'de')[i % 2]}/a", 0) for i in range(60)]
    rows += [(60, german, "en", None, 0), (61, None, "de", None, 0), (62, "", None, None, 0)]
    schema = "doc_id long, text string, declared string, address string, _row int"
    found = {r.doc_id: (r.language, r.accepted) for r in with_language(spark.createDataFrame(rows, schema)).collect()}
    assert all(found[i] == (("en", "de")[i % 2], True) for i in range(60))
    assert found[60] == ("de", True) and found[61] == found[62] == ("und", False)
    assert with_language(spark.createDataFrame([], schema)).collect() == []


def test_toxicity_tolerates_inserted_letters(spark):
    # Made-up texts; the insults are the only difference.
    clean = _texts(400, 40)
    rude = [t + f" you {('blockhead', 'numbskull')[i % 2]} " + t[:30] for i, t in enumerate(_texts(120, 40, 5))]
    model = fit(clean + rude, [0] * 400 + [1] * 120, 0.2)
    rows = [(0, clean[0]), (1, rude[0]), (2, clean[1] + " you blockxhead and numbskxull"), (3, None), (4, "")]
    score = {r.doc_id: r.score for r in with_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert score[1] > 0.5 and score[2] > 0.5 and max(score[0], score[3], score[4]) < 0.5


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a", 5), (None, None, 6)], "doc_id long, text string, score int")
    assert without_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 2


def test_edited_texts_take_disk_only_while_they_are_read(spark):
    texts = _texts(6)
    rows = spark.createDataFrame([(i, t, (i + 1) % 6, t[: len(t) // 2]) for i, t in enumerate(texts)], "doc_id long, text string, next_id long, edited string")
    expected = sorted(compared_edits(rows).collect())
    known = imatch.stored_lexicon(rows.select("text"))
    table = stored(rows)
    assert sorted(compared_edits(table, known, instead_of=(table,)).collect()) == expected
    assert not path_exists(spark, table._stored_at)


def test_originals_and_edits_are_looked_up_apart(spark):
    # Made up: one text is the edit of another, one is its own edit, and a row comes twice.
    rows = [(0, "a b c", 1, "d e f"), (1, "d e f", 0, ""), (2, "g h", None, "g h"), (2, "g h", None, "g h"), (3, None, 2, None)]
    compared = compared_edits(spark.createDataFrame(rows, "doc_id long, text string, next_id long, edited string"))
    plan = compared._jdf.queryExecution().optimizedPlan().toString()
    assert "edit#" in plan and plan.count("Join") == 2
    found = sorted(compared.collect())
    assert [r.doc_id for r in found] == [0, 1, 2, 2, 3]
    assert found[0].edited_fingerprint == found[1].fingerprint != found[0].fingerprint and found[1].edited_fingerprint == ""
    assert found[2] == found[3] and found[2].near_edited == found[4].near_edited == 1.0 and found[2].near_next == 0.0
    texts = spark.createDataFrame([("k", "a b", True, False), ("k", "a b", False, True), ("m", "c", False, True)], "text_key string, text string, original boolean, edit boolean")
    marked = imatch.fingerprints(texts, imatch.stored_lexicon(texts.select("text")))
    assert sorted((r.text_key, r.original, r.edit) for r in marked.collect()) == [("k", True, True), ("m", False, True)]
