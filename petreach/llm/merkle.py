"""A Merkle manifest of a table, with a proof for every row.

Rows are the leaves.  Those of one group form a tree: every run of neighbouring
nodes is hashed into a parent until one node is left.  The groups' top nodes form
a tree in the same way, whose top stands for the whole table.

A row's proof is the list of its siblings at every level.  It is found by pointer
jumping: each node holds the segment of siblings towards one ancestor, first its
parent, and takes over that ancestor's own segment, so the distance doubles with
every join until all nodes reach the root.  The leaves of a run share everything
above it, so only runs take part, an eighth of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petreach.llm.scratch import stored

#: Nodes that are hashed into one parent: two to the power of FAN_BITS.
FAN_BITS = 3
#: The columns a leaf is made of, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: An ancestor's row is copied for every so many (a power of two) of the nodes that ask for it.
ASKING_BITS = 12
_ROOT = -1
_HEX = 64


def _hash(*parts: Column) -> Column:
    """The SHA-256 digest, in hexadecimal digits, of the parts set side by side."""
    return F.sha2(F.concat(*parts), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return _hash(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, ...) with ``at``, the place within the tree by ``order``, and ``n``, the tree's size."""
    columns = rows.columns
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("_id", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_id", 33)))
    parts = ranged.groupBy("tree", "_task").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("n"))
    return stored(ranged.join(parts, ["tree", "_task"]).select(*columns, (F.col("_id") + F.col("_shift")).alias("at"), "n"), instead_of=(ranged,))


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """The runs of ``nodes`` (tree, at, n, digest): tree, at, n, members in order, and all their digits."""
    members = F.sort_array(F.collect_list(F.struct("at", "digest", *carried)))
    runs = nodes.groupBy("tree", F.shiftright("at", FAN_BITS).alias("_at")).agg(F.first("n").alias("n"), members.alias("members"))
    digits = F.array_join(F.transform("members", lambda m: _hex(m["digest"])), "")
    return runs.select("tree", F.col("_at").alias("at"), "n", "members", digits.alias("digits"))


def _step(digits: Column, place: Column) -> Column:
    """The siblings before and after the node at ``place`` of a run."""
    before = F.substr(digits, F.lit(1), place * _HEX)
    after = F.substr(digits, place * _HEX + _HEX + 1)
    return F.struct(F.unhex(before).alias("before"), F.unhex(after).alias("after"))


def _grown(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees over ``nodes`` (tree, at, n, digest), which are a tree's level 0.

    Returns each node's step to its parent (tree, level, at, n, path, up) and the
    trees' top nodes (tree, level, n, digest); ``n`` is the size of level 0.
    """
    most = nodes.agg(F.max("n")).collect()[0][0] or 0
    level, steps, tops = 0, [], []
    while True:
        size = F.ceil(F.col("n") / F.lit(1 << FAN_BITS * level))
        tops.append(nodes.filter(size == 1).select("tree", F.lit(level).alias("level"), "n", "digest"))
        if most <= 1 << FAN_BITS * level:
            break
        runs = stored(_runs(nodes.filter(size > 1)))
        member = runs.select("tree", "n", "digits", F.posexplode("members").alias("place", "member"))
        path = F.array(_step(F.col("digits"), F.col("place")))
        steps.append(member.select("tree", F.lit(level).alias("level"), "member.at", "n", path.alias("path"), F.lit(level + 1).alias("up")))
        nodes = runs.select("tree", "at", "n", F.unhex(_hash(F.col("digits"))).alias("digest"))
        level += 1
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    if not steps:
        return top.select("tree", "level", F.lit(0).cast("long").alias("at"), "n", F.array(_step(F.lit(""), F.lit(0))).alias("path"), F.lit(1).alias("up")).limit(0), top
    joined = steps[0]
    for more in steps[1:]:
        joined = joined.unionByName(more)
    return joined, top


def _jumped(segments: DataFrame) -> DataFrame:
    """``segments`` (tree, level, at, n, path, up, subroot) once every path ends at the root.

    A node close to the root is the ancestor of very many.  It is copied for
    every block of the nodes that ask for it, so no task has to serve them all.
    """
    segments, distance = stored(segments), 1
    while segments.filter(F.col("up") != _ROOT).limit(1).count():
        bits = FAN_BITS * distance
        asking = segments.filter(F.col("up") != _ROOT).withColumns({"_at": F.shiftright("at", bits), "_block": F.shiftright("at", ASKING_BITS)})
        below = F.ceil(F.col("n") / F.pow(F.lit(2.0), FAN_BITS * (F.col("level") - distance))).cast("long")
        first = F.shiftleft("at", bits)
        last = F.least(first + (1 << bits), below) - 1
        asked = segments.filter(F.col("level") >= distance).select(
            "tree", F.col("level").alias("up"), F.col("at").alias("_at"), F.col("path").alias("_path"), F.col("up").alias("_up"), F.col("subroot").alias("_subroot"),
            F.explode(F.sequence(F.shiftright(first, ASKING_BITS), F.shiftright(last, ASKING_BITS))).alias("_block"),
        )
        met = asking.join(asked, ["tree", "up", "_at", "_block"]).select(
            "tree", "level", "at", "n", F.concat("path", "_path").alias("path"), F.col("_up").alias("up"), F.col("_subroot").alias("subroot")
        )
        segments = stored(segments.filter(F.col("up") == _ROOT).unionByName(met), instead_of=(segments,))
        distance *= 2
    return segments


def checked_rows(rows: DataFrame) -> DataFrame:
    """Prove every row of ``rows`` against the manifest of them all.

    ``rows`` has the columns FIELDS and ``presented``, the text that someone now
    shows for the row.  Returns doc_id, leaf, subroot, root, proof_sha256 (over
    the siblings in order), folded_root (from the presented text and the row's
    proof) and whether that is the root, as ``verified``.

    Trees are by ``lang``, null being a language of its own, and hold their rows
    by doc_id, null first.  Rows that share a doc_id are ordered by their digest,
    so equal rows are leaves of their own and the root does not depend on the
    order of the input.  An empty table gives no rows.  Other columns are ignored.
    """
    own, shown = ([F.col(c) for c in (*FIELDS[:-1], text)] for text in ("text", "presented"))
    # Sorts like the languages themselves, with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    leaves = stored(rows.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), F.unhex(leaf(*own)).alias("digest"), F.unhex(leaf(*shown)).alias("presented")))
    placed = _numbered(leaves, ["doc_id", "digest", "presented"])
    runs = stored(_runs(placed, "doc_id", "presented"), instead_of=(leaves, placed))

    # A leaf without any other is the top of its tree as it is.
    above = F.when(F.col("n") > 1, _hash(F.col("digits"))).otherwise(F.col("digits"))
    steps, tops = _grown(runs.select("tree", "at", F.ceil(F.col("n") / (1 << FAN_BITS)).alias("n"), F.unhex(above).alias("digest")))
    tops = stored(tops)
    languages = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"])
    upper, root = _grown(languages.drop("of"))
    root = (root.select(_hex(F.col("digest"))).collect() or [[None]])[0][0]
    height = upper.agg(F.max("up")).collect()[0][0]
    if height:
        end = F.when(F.col("up") == height, _ROOT).otherwise(F.col("up"))
        upper = _jumped(upper.withColumn("up", end).withColumn("subroot", F.lit(None).cast("binary")))
    to_root = languages.join(upper.filter("level = 0").select("at", "path"), "at", "left")
    to_root = to_root.select(F.col("of").alias("tree"), F.coalesce("path", F.array().cast(upper.schema["path"].dataType)).alias("path"))
    ends = tops.join(to_root, "tree").select("tree", "level", F.lit(0).cast("long").alias("at"), "n", "path", F.lit(_ROOT).alias("up"), F.col("digest").alias("subroot"))
    paths = _jumped(steps.withColumn("subroot", F.lit(None).cast("binary")).unionByName(ends))

    found = runs.join(paths.filter("level = 0").select("tree", "at", "path", "subroot"), ["tree", "at"])
    found = found.select("n", "digits", "path", "subroot", F.posexplode("members").alias("place", "member"))
    first = F.when(F.col("n") > 1, F.array(_step(F.col("digits"), F.col("place")))).otherwise(F.array().cast(upper.schema["path"].dataType))
    found = found.select("member.*", "subroot", F.concat(first, "path").alias("path"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), "")
    folded = F.aggregate("path", _hex(F.col("presented")), lambda digest, s: _hash(_hex(s["before"]), digest, _hex(s["after"])))
    found = found.select("doc_id", _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), F.lit(root).alias("root"), _hash(siblings).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
