"""Chat formatting with a grammar that always reads back what was written.

A conversation is written as turns, each ``[INST]role[/INST]text</s>``.  Every
turn is first written as it is and parsed again.  If the parser does not return
the same role and text, because they hold marks of the template, the marks
inside get a backslash, which the parser takes away.  All of it is built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
LEARNED_ROLE = "assistant"
#: A mark of the template, with any backslashes it has already.
_MARK = r"([\[<])(\\*)(/?INST\]|/s>)"
_ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/s>)"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in everything that looks like a mark."""
    return F.regexp_replace(text, _MARK, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """``text`` before ``escaped``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; null where it does not follow the grammar."""
    parts = F.split(formatted, END, -1)
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda turn: F.split(turn, r"\[/INST\]", -1))
    valid = (F.element_at(parts, -1) == "") & F.forall(turns, lambda t: (F.size(t) == 2) & F.startswith(t[0], F.lit(OPEN)))
    read = F.transform(turns, lambda t: F.struct(unescaped(F.substr(t[0], F.lit(len(OPEN) + 1))).alias("role"), unescaped(F.get(t, F.lit(1))).alias("text")))
    return F.when(valid, read)


def formatted_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with role and text made plain strings and ``written``, the turn in the template.

    The plain form stays if it reads back the same; else the escaped one must.
    """
    turns = turns.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")})
    source = F.array(F.struct("role", "text"))
    plain = _written(F.col("role"), F.col("text"))
    careful = _written(escaped(F.col("role")), escaped(F.col("text")))
    marked = F.contains(F.concat("role", F.lit(" "), "text"), F.lit("INST]")) | F.contains(F.concat("role", F.lit(" "), "text"), F.lit("/s>"))
    # Text without the tail of any mark reads back as it is.
    same = ~marked | F.coalesce(parsed(plain) == source, F.lit(False))
    checked = F.when(parsed(careful) == source, careful).otherwise(F.raise_error(F.lit("a turn does not read back from the template")))
    return turns.withColumn("written", F.when(same, plain).otherwise(checked))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Per conv_id of ``turns`` (conv_id, turn, role, text): ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds (start, length), in characters from 1, of every
    assistant text.  Turns are in order of ``turn``, nulls first, ties by role
    and text; repeated rows are turns of their own.  Null role and text count as
    empty.  Rows with null conv_id form one conversation.
    """
    turn = F.struct("turn", "role", "text", "written")
    ordered = formatted_turns(turns.select("conv_id", "turn", "role", "text")).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, one: Column) -> Column:
        body = F.instr(one["written"], F.lit(CLOSE)) + len(CLOSE) - 1
        size = F.length(one["written"])
        span = F.struct((done["at"] + body + 1).alias("start"), (size - body - len(END)).alias("length"))
        spans = F.when(one["role"] == LEARNED_ROLE, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((done["at"] + size).alias("at"), spans.alias("spans"))

    return ordered.select(
        "conv_id",
        F.array_join("_turns.written", "").alias("formatted"),
        F.aggregate("_turns", start, step, lambda done: done["spans"]).alias("loss_spans"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation what reads back from its formatted text: turns and the text under the loss mask."""
    made = formatted_conversations(turns)
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", s["start"], s["length"]))), "")
    read = made.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parsed(F.col("formatted")).alias("_read"), learned.alias("_learned"))
    lines = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("_read").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
