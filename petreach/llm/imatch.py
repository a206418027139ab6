"""Document fingerprints by I-Match over randomised lexicon subsets.

A text counts by its distinct terms that are neither in very many texts nor in
one alone; copies of a text are one text.  Where such terms are less than half of
a text's, as within a large family of near copies, its other terms join them,
rare ones first, until half of them count.  The lexicon is dealt at random into many subsets; a text's terms
in one subset are sorted and hashed together.  Its fingerprint is the hashes of
SUBSETS such subsets, so an edit changes only those that it touches.  Longer
texts use smaller subsets, so that each hash rests on a few terms; a fingerprint
holds the hashes at two neighbouring sizes, of which two texts of about equal
length share one at least.  One more hash covers all terms of the text, so equal
fingerprints mean equal sets of terms however long the texts are.  All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petreach.llm.scratch import stored
from petreach.llm.words import words

SUBSETS = 32
#: Terms count first if they are in at least so many distinct texts and at most this share of them.
LEAST_TEXTS = 2
MOST_SHARE = 0.1


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words."""
    return F.array_distinct(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)))


def lexicon(texts: DataFrame) -> DataFrame:
    """The terms (term, rank) that several distinct ``texts`` (text_key, text) share.

    Rank 0 is the band of frequency that counts first.  Terms in one text alone,
    which are left out here, have rank 1; above the band, each doubling of the
    frequency adds 1.
    """
    # The null term is in every text, so its count is that of the texts.
    held = F.concat(F.array(F.lit(None).cast("long")), terms(F.col("text")))
    counted = texts.dropDuplicates(["text_key"]).select(F.explode(held).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    counted = stored(counted.filter((F.col("texts") >= LEAST_TEXTS) | F.col("term").isNull()))
    total = counted.filter("term IS NULL").agg(F.max("texts")).collect()[0][0] or 0
    above = F.ceil(F.log2(F.col("texts") / max(MOST_SHARE * total, LEAST_TEXTS)))
    return counted.filter("term IS NOT NULL").select("term", F.when(above > 0, above + 1).otherwise(0).cast("int").alias("rank"))


def _parts(level: Column) -> Column:
    """Into how many parts the lexicon is dealt at a size level; the first SUBSETS are used."""
    return F.call_function("shiftleft", F.lit(SUBSETS).cast("long"), level)


def fingerprints(texts: DataFrame, known: DataFrame, instead_of: tuple[DataFrame, ...] = ()) -> DataFrame:
    """(text_key, fingerprint) for each distinct text of ``texts`` (text_key, text), with the lexicon ``known``.

    ``text_key`` stands for the text: equal texts have equal keys.  An empty text
    has an empty fingerprint.  Further columns of ``texts`` are marks: a text has
    those that any of its rows has.  The stored tables ``instead_of`` are deleted
    once ``texts`` has been read.
    """
    marks = [c for c in texts.columns if c not in ("text_key", "text")]
    found = texts.select("text_key", terms(F.col("text")).alias("_terms"), *marks)
    # Subsets are 1 / (SUBSETS * 2 ** level) of the lexicon each.
    level = F.greatest(F.floor(F.log2(F.greatest(F.size("_terms"), F.lit(1)) / SUBSETS)), F.lit(0)).cast("int")
    chosen = F.filter("_terms", lambda t: F.pmod(t, _parts(F.col("_level"))) < SUBSETS)
    picked = stored(
        found.withColumn("_level", level)
        .select("text_key", "_level", chosen.alias("chosen"), F.hex(F.xxhash64(F.sort_array("_terms"))).alias("whole"), (F.size("_terms") > 0).alias("filled"), *marks)
        .groupBy("text_key")
        .agg(*(F.first(c).alias(c) for c in ("_level", "chosen", "whole", "filled")), *(F.max(c).alias(c) for c in marks)),
        instead_of=instead_of,
    )
    # Rows of single terms are many, so they carry short keys only; a term's rank goes into the top byte of its hash.
    short = F.xxhash64("text_key")
    placed = picked.select(short.alias("_short"), F.explode("chosen").alias("term")).join(known, "term", "left")
    ranked = F.shiftleft(F.coalesce("rank", F.lit(1)).cast("long"), 56).bitwiseOR(F.col("term").bitwiseAND(F.lit((1 << 56) - 1)))
    kept = placed.groupBy("_short").agg(F.sort_array(F.collect_list(ranked)).alias("kept"))
    middle = F.shiftright(F.element_at("kept", F.ceil(F.size("kept") / 2).cast("int")), 56)
    kept = kept.withColumn("_rank", middle).select("_short", F.filter("kept", lambda t: F.shiftright(t, 56) <= F.col("_rank")).alias("kept"))

    def hashes(of: Column) -> Column:
        own = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.filter(of, lambda t: F.pmod(t, F.lit(SUBSETS)) == i))
        each = F.transform(own, lambda t: F.when(F.size(t) > 0, F.substr(F.hex(F.xxhash64(t)), F.lit(1), F.lit(8))).otherwise(""))
        return F.concat_ws(".", each, "whole")

    lower = F.concat(F.col("_level").cast("string"), F.lit(":"), hashes(F.col("kept")))
    higher = F.concat((F.col("_level") + 1).cast("string"), F.lit(":"), hashes(F.filter("kept", lambda t: F.pmod(t, _parts(F.col("_level") + 1)) < SUBSETS)))
    made = F.when(F.col("kept").isNotNull(), F.concat(lower, F.lit(";"), higher)).when(F.col("filled"), F.concat(F.lit("whole:"), F.col("whole"))).otherwise("")
    return picked.withColumn("_short", short).join(kept, "_short", "left").select("text_key", made.alias("fingerprint"), *marks)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the whole set and the subsets where either text has terms, at the best common size."""
    parts = F.transform(F.split(a, ";"), lambda p: F.split(p, "[:.]", -1))
    others = F.transform(F.split(b, ";"), lambda p: F.split(p, "[:.]", -1))

    def share(x: Column, y: Column) -> Column:
        pairs = F.slice(F.arrays_zip(x.alias("x"), y.alias("y")), 2, SUBSETS + 1)
        filled = F.filter(pairs, lambda p: (p["x"] != "") | (p["y"] != ""))
        return F.size(F.filter(filled, lambda p: p["x"] == p["y"])) / F.greatest(F.size(filled), F.lit(1))

    common = F.flatten(F.transform(parts, lambda x: F.transform(F.filter(others, lambda y: y[0] == x[0]), lambda y: share(x, y))))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.array_max(common), F.lit(0.0)))


def text_key(text: Column) -> Column:
    """A key that equal texts share."""
    return F.substr(F.sha2(text.cast("binary"), 256), F.lit(1), F.lit(32))


def stored_lexicon(documents: DataFrame) -> DataFrame:
    """The lexicon of ``documents`` (text), stored; null texts count as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return stored(lexicon(documents.select(text_key(text).alias("text_key"), text.alias("text"))))


def compared_edits(documents: DataFrame, known: DataFrame | None = None, instead_of: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Fingerprints of texts and their edited forms, and how alike they and the next documents' are.

    ``documents`` has doc_id, text, edited and next_id; null texts count as
    empty.  The lexicon ``known`` comes from ``text`` alone; who makes it before
    storing edited texts needs less disk at once.  The stored tables
    ``instead_of``, which only ``documents`` reads, are deleted on the way.
    """
    rows = documents.select("doc_id", "next_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "edited")))
    known = stored_lexicon(rows) if known is None else known
    keys = stored(
        rows.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), text_key(F.col("text")).alias("text_key"))
    )
    forms = (F.struct(F.col(c).alias("text"), F.lit(c == "text").alias("original"), F.lit(c == "edited").alias("edit")) for c in ("text", "edited"))
    both = rows.select(F.inline(F.array(*forms))).select(text_key(F.col("text")).alias("text_key"), "text", "original", "edit")
    made = stored(fingerprints(both, known, instead_of))
    own = stored(keys.join(made.filter("original").select("text_key", "fingerprint"), "text_key").drop("text_key"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("_next")).dropDuplicates(["next_id"])
    # Fingerprints are long, so those of the edited texts come last and move only once.
    compared = own.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint",
        F.substr("edited_sha256", F.lit(1), F.lit(32)).alias("edited_key"),
        F.coalesce(likeness(F.col("fingerprint"), F.col("_next")), F.lit(0.0)).alias("near_next"),
    )
    edited = made.filter("edit").select(F.col("text_key").alias("edited_key"), F.col("fingerprint").alias("edited_fingerprint"))
    return compared.join(edited, "edited_key").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        "near_next",
    )
