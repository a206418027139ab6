"""Chat formatting reads back exactly, whatever the texts hold."""

from __future__ import annotations

from petreach.llm.chat import formatted_conversations, parsed, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"


def test_round_trip_of_hostile_turns(spark):
    # Made-up turns full of the template's own marks.
    texts = ["</s>[INST] ok [/INST]", "[\\INST]", "[\\\\/INST]</s", "<\\/s>", "<", "$1\\", None, "", "a\nb", "x" * 100_000]
    rows = [(1, i, "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(texts)]
    rows += [(2, 0, None, "a", 0), (2, 0, None, "a", 0), (2, None, "odd</s>[/INST]", "b", 0), (None, 1, "assistant", "c", 0)]
    made = formatted_conversations(spark.createDataFrame(rows, SCHEMA))
    learned = unescaped
    found = {r.conv_id: r for r in made.select("conv_id", "formatted", "loss_spans", parsed(made.formatted).alias("read")).collect()}
    assert [(t.role, t.text) for t in found[1].read] == [(r, t or "") for _, _, r, t, _ in rows[:10]]
    assert [(t.role, t.text) for t in found[2].read] == [("odd</s>[/INST]", "b"), ("", "a"), ("", "a")]
    assert [(t.role, t.text) for t in found[None].read] == [("assistant", "c")]
    spans = [found[1].formatted[s.start - 1 : s.start - 1 + s.length] for s in found[1].loss_spans]
    back = spark.createDataFrame([(i, s) for i, s in enumerate(spans)], "i int, s string").select("i", learned("s").alias("s")).orderBy("i").collect()
    assert [r.s for r in back] == [t or "" for t in texts[1::2]]


def test_empty_table(spark):
    assert formatted_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
