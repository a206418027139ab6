"""Quality rules where much of a source is junk."""

from __future__ import annotations

import random

from petreach.llm.outliers import judged


def test_two_fifths_of_junk_do_not_pass_for_normal(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(800)]
    # Made up: junk has a mark after some of its words.
    marked = [(i, " ".join(w + " #" * (i >= 300 and rng.random() < 0.4) for w in rng.choices(words, k=120)), "en", "s") for i in range(500)]
    found = {r.doc_id: r for r in judged(spark.createDataFrame(marked, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(r.base_failed for r in found.values())
    assert sum(found[i].kept for i in range(300)) >= 297
    assert not any(found[i].kept for i in range(300, 500))
