"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when the sets of their distinct shingles overlap in at
least three quarters of their union.  Candidates come from prefixes of token
combinations.  All shingles have one global order, rare ones first.  A set
must share a shingle with any partner within its first quarter, so only that
prefix is indexed.  Shingles found in many sets are weak evidence, so of those
it is pairs that are indexed, and the prefix is extended by one shingle for
each class of pairs to keep the guarantee.  Candidates are then verified on
the whole sets.

The order puts one half of all hash values before the other.  A prefix nearly
always ends within that half, so only half of the shingles ever leave the task
that reads the text.

Large groups of copies never become all their pairs.  Sets that share a
signature are compared with one of them first, the one with the fewest shingles
of its own; what that connects needs no further comparison.  Sets with too many
shingles that no other set has cannot overlap enough with anything.  Only what is
then still apart is compared, large groups in blocks over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petreach.llm.components import components
from petreach.llm.scratch import discard, stored
from petreach.llm.shingles import mixed, shingle_sets
from petreach.llm.sieve import may_be_among, sieve

#: Shingles in at least so many sets are indexed in pairs.
FREQUENT = 16
#: Shingles of the first half of the order have hashes below this.
FIRST_HALF = np.uint64(1 << 63)
#: In so many rounds groups are first compared with one of their sets each.
STAR_ROUNDS = 1
#: After that, what is still apart meets so many sets of its group in one task.
BLOCK = 2048


#: Columns of bits that tell which shingles a set may have.
MARKS = [f"marks_{i}" for i in range(16)]


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _level(n: int) -> int:
    return int(n).bit_length() - 1


def _levels(n: int) -> set[int]:
    """Size levels under which a set is indexed; sets that can link share the smaller one's level."""
    return {_level(n), _level(-(-3 * n // 4))}


def _classes(level: int) -> int:
    """How many classes the frequent shingles of a set fall into; pairs form within a class."""
    return max(1, (1 << level) // 8)


def _needed(n: int) -> int:
    """Shingles of an n-shingle set of which a partner has at least one."""
    return n // 4 + 1


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text_key, number of shingles, number in the first half, set id (null for an empty set)."""
    for batch in batches:
        rows = [(len(s), int(np.searchsorted(s, FIRST_HALF)), _set_id(s) if len(s) else None) for s in shingle_sets(batch.column("text").to_pylist())]
        n, first, ids = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(ids, pa.int64())],
            names=["doc_id", "text_key", "n_shingles", "n_first", "set_id"],
        )


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, set_id, token, weight) rows through which every set learns how common its shingles are.

    A shingle that is already frequent within the batch goes out as one counter
    row, and its sets get rows spread by their own id, so no task has to take a
    very common shingle's sets together.
    """
    for batch in batches:
        found: dict[int, np.ndarray] = {}
        for shingles in shingle_sets(batch.column("text").to_pylist()):
            n = len(shingles)
            if n < 2:
                continue
            first = int(np.searchsorted(shingles, FIRST_HALF))
            whole = first - max(map(_classes, _levels(n))) < _needed(n)
            found[_set_id(shingles)] = shingles if whole else shingles[:first]
        if not found:
            continue
        token = np.concatenate(list(found.values())).view(np.int64)
        owner = np.repeat(np.fromiter(found, np.int64, len(found)), [len(s) for s in found.values()])
        distinct, at, count = np.unique(token, return_inverse=True, return_counts=True)
        hot = count[at] >= FREQUENT
        spread = mixed(token[hot].view(np.uint64) ^ mixed(owner[hot].view(np.uint64))).view(np.int64)
        common = distinct[count >= FREQUENT]
        n_hot, n_rest, n_common = int(hot.sum()), int((~hot).sum()), len(common)
        total = n_rest + n_hot + n_common
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate((token[~hot], spread, common))),
                pa.array(np.concatenate((owner[~hot], owner[hot], np.zeros(n_common, np.int64))), mask=np.arange(total) >= n_rest + n_hot),
                pa.array(np.concatenate((np.zeros(n_rest, np.int64), token[hot], np.zeros(n_common, np.int64))), mask=~((np.arange(total) >= n_rest) & (np.arange(total) < n_rest + n_hot))),
                pa.array(np.concatenate((np.ones(n_rest, np.int32), np.full(n_hot + n_common, FREQUENT, np.int32)))),
            ],
            names=["key", "set_id", "token", "weight"],
        )


def _prefix_signatures(n: int, n_first: int, tokens: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Signatures of a set from its repeated shingles and in how many sets each occurs (up to FREQUENT)."""
    tokens = tokens.view(np.uint64)
    late = tokens >= FIRST_HALF
    order = np.lexsort((tokens, seen, late))
    tokens, frequent, late = tokens[order], seen[order] >= FREQUENT, late[order]
    n_early = int((~late).sum())
    out = []
    for level in _levels(n):
        kind = mixed(tokens) % np.uint64(_classes(level))
        adds = np.ones(len(tokens), dtype=np.int64)
        if frequent.any():
            _, opening = np.unique(kind[frequent], return_index=True)
            adds[np.flatnonzero(frequent)[opening]] = 0
        # Shingles of no other set come before the repeated ones of their half.
        reach = np.cumsum(adds) + (n_first - n_early) + np.where(late, (n - n_first) - (len(tokens) - n_early), 0)
        needed = _needed(n)
        size = int(np.searchsorted(reach - adds, needed))
        head, common, kind = tokens[:size], frequent[:size], kind[:size]
        out.append(head[~common])
        common_head, kind = head[common], kind[common]
        by_kind = np.argsort(kind, kind="stable")
        common_head, kind = common_head[by_kind], kind[by_kind]
        for step in range(1, len(kind)):
            same = kind[step:] == kind[:-step]
            if not same.any():
                break
            a, b = common_head[step:][same], common_head[:-step][same]
            out.append(mixed(mixed(np.minimum(a, b)) + np.maximum(a, b) + np.uint64(level)))
    return np.unique(np.concatenate(out)) if out else tokens[:0]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("set_id", "n_shingles", "n_first")), batch.column("tokens"), batch.column("seen"), strict=True)
        ids, found = [], []
        for set_id, n, first, tokens, seen in rows:
            ids.append(set_id)
            found.append(_prefix_signatures(n, first, tokens.values.to_numpy(), seen.values.to_numpy()))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), [len(s) for s in found]))],
                names=["signature", "set_id"],
            )


def _marks(shingles: np.ndarray) -> np.ndarray:
    """One bit for each remainder that a shingle of the set leaves."""
    bits = np.zeros(64 * len(MARKS), np.uint8)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _hashed(wanted: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(set_id, shingles, marks) of the texts whose keys pass ``wanted``, each text once in a task."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch.column("text_key").to_numpy())))
            texts = []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text"), strict=True):
                if key not in known:
                    known.add(key)
                    texts.append(text.as_py())
            sets = [s for s in shingle_sets(texts) if len(s)]
            marks = np.array([_marks(s) for s in sets], np.int64).reshape(-1, len(MARKS))
            columns = [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()), *map(pa.array, marks.T)]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "shingles", *MARKS])

    return hashed


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, set_id, sets): in how many sets of the batch a shingle is, and one of them."""
    for batch in batches:
        sets = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column("shingles")]
        shingles, first, count = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
        owner = np.repeat(batch.column("set_id").to_numpy(), [len(s) for s in sets])[first]
        yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(owner), pa.array(count)], names=["shingle", "set_id", "sets"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets overlap enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("shingles_a").to_pylist(), batch.column("shingles_b").to_pylist(), strict=True):
            both = np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)))
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= 75 * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _index(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """(signature, set_id) of all signatures that two sets or more share."""
    # Copies of a text repeat a set's rows, so only the first row of a set for a key goes on.
    seen = (
        documents.select("text")
        .mapInArrow(_tokens, "key long, set_id long, token long, weight int")
        .withColumns({"seen": F.expr("sum(weight) OVER (PARTITION BY key)"), "before": F.expr("lag(set_id) OVER (PARTITION BY key ORDER BY set_id)")})
        .filter("seen > 1 AND set_id IS NOT NULL AND NOT set_id <=> before")
        .withColumn("seen", F.expr(f"least(seen, {FREQUENT})"))
    )
    repeated = stored(
        seen.groupBy("set_id")
        .agg(F.collect_list(F.struct(F.coalesce("token", "key").alias("token"), F.col("seen").cast("int").alias("seen"))).alias("t"))
        .select("set_id", F.col("t.token").alias("tokens"), F.col("t.seen").alias("seen"))
    )
    signatures = (
        repeated.join(sets.select("set_id", "n_shingles", "n_first"), "set_id")
        .select("set_id", "n_shingles", "n_first", "tokens", "seen")
        .mapInArrow(_signatures, "signature long, set_id long")
    )
    signatures = stored(signatures, instead_of=(repeated,))
    shared = signatures.groupBy("signature").agg(
        F.count("*").alias("size"), F.expr("bit_xor(xxhash64(set_id))").alias("one"), F.expr("bit_xor(xxhash64(set_id, 1))").alias("two")
    )
    # Copies share most of their signatures: one of those with the same sets is enough.
    needed = shared.filter("size > 1").groupBy("size", "one", "two").agg(F.min("signature").alias("signature"))
    return stored(signatures.join(needed.select("signature"), "signature"), instead_of=(signatures,))


def _links(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    a = contents.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a"))
    b = contents.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", "shingles_a", "shingles_b").mapInArrow(_verified, "a long, b long")


#: Whether two sets can overlap enough, given their sizes and how many of their shingles other sets have too.
_FITS = "component_a <> component_b AND 7 * least(common_a, common_b) >= 3 * (n_a + n_b)"


def _may_overlap(a: str, b: str) -> str:
    """Whether set ``a`` is left with enough shingles once those go whose marks ``b`` lacks."""
    lacking = " + ".join(f"bit_count({m}_{a} & ~{m}_{b})" for m in MARKS)
    return f"7 * (n_{a} - ({lacking})) >= 3 * (n_a + n_b)"


def _side(placed: DataFrame, side: str, *others: str, marks: bool = False) -> DataFrame:
    names = {"set_id": side, "n": f"n_{side}", "common": f"common_{side}", "component": f"component_{side}"} | {m: f"{m}_{side}" for m in MARKS if marks}
    return placed.select("signature", *others, *(F.col(c).alias(name) for c, name in names.items()))


def _groups(placed: DataFrame, turn: int) -> DataFrame:
    """Groups of a signature whose sets are still apart, with the set that leads each.

    The set with the smallest share of shingles of its own leads: of a family of
    near copies that is the one closest to what they were made from.  All groups
    that hold it choose it, so sets meet few leaders.
    """
    own = F.floor((F.col("n") - F.col("common")) * (1000 if turn == 0 else 10) / F.col("n"))
    fields = {"a": "set_id", "n_a": "n", "common_a": "common", "component_a": "component"}
    lead = F.min(F.struct(own.alias("own"), F.xxhash64("set_id", F.lit(turn)).alias("by"), *(F.col(c).alias(name) for name, c in fields.items())))
    apart = placed.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size"), lead.alias("lead"))
    return apart.filter("least < most").select("signature", "size", *(F.col(f"lead.{name}").alias(name) for name in fields))


def _set_components(index: DataFrame, sets: DataFrame, contents: DataFrame) -> DataFrame:
    """(node, component) over the ids of all sets that link with another."""
    alone = contents.mapInArrow(_holders, "shingle long, set_id long, sets long").groupBy("shingle").agg(F.sum("sets").alias("sets"), F.min("set_id").alias("set_id"))
    alone = alone.filter("sets = 1").groupBy("set_id").agg(F.count("*").alias("own"))
    known = sets.select("set_id", F.col("n_shingles").alias("n")).join(alone, "set_id", "left")
    known = known.select("set_id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common")).join(contents.drop("shingles"), "set_id")
    sized = stored(index.join(known, "set_id"))
    links = labels = None
    for turn in range(STAR_ROUNDS + 1):
        placed = sized.withColumn("component", F.col("set_id"))
        if labels is not None:
            placed = sized.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        groups = stored(_groups(placed, turn))
        if turn < STAR_ROUNDS:
            met = groups.drop("size").join(_side(placed, "b"), "signature").filter(_FITS)
        else:
            # Groups with one leader hold much the same sets, so they count as one.  In it, sets outside
            # the leader's component meet all others, block by block.
            led = groups.select("signature", F.col("a").alias("lead"), F.col("component_a").alias("main"))
            members = stored(placed.join(led, "signature").dropDuplicates(["lead", "set_id"]).drop("signature").withColumnRenamed("lead", "signature"))
            blocks = members.groupBy("signature").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
            members = members.join(blocks, "signature")
            a = _side(members.filter("component <> main").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))), "a", "block", marks=True)
            b = _side(members.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")), "b", "block", "main", marks=True)
            met = a.join(b, ["signature", "block"]).filter(f"{_FITS} AND (component_b = main OR a < b) AND {_may_overlap('a', 'b')} AND {_may_overlap('b', 'a')}")
        pairs = stored(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        found = _links(pairs, contents)
        links = stored(found if links is None else links.unionByName(found), instead_of=(pairs, groups) if links is None else (pairs, groups, links))
        before, labels = labels, components(links)
        if before is not None:
            discard(before)
    discard(sized, links)
    return labels


def _components(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, text_key, n_shingles, set_id, component (a set id)."""
    described = stored(documents.withColumn("text_key", F.xxhash64("text")).mapInArrow(_described, "doc_id long, text_key long, n_shingles long, n_first long, set_id long"))
    sets = stored(
        described.filter("set_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("n_first").alias("n_first"))
    )
    index = _index(documents, sets)
    wanted = stored(sets.join(index.select("set_id").distinct(), "set_id").select("set_id", "text_key"))
    # Texts are sifted where they are hashed: a task then needs one Python worker, not two.
    hashed = _hashed(sieve(wanted.select("text_key")))
    contents = documents.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(hashed, "set_id long, shingles binary, " + ", ".join(f"{m} long" for m in MARKS))
    contents = stored(contents.dropDuplicates(["set_id"]).join(wanted.select("set_id"), "set_id", "left_semi"))
    labels = _set_components(index, sets, contents)
    discard(index, contents, sets, wanted)
    placed = described.drop("n_first").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    return stored(placed.withColumn("component", F.coalesce("component", "set_id")), instead_of=(described, labels))


def _read(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Rows with null or blank text have no shingles and link with
    nothing; rows with equal sets share a component however many they are.
    Repeated rows are all returned.  A row without doc_id is returned with its
    component, and names none.  Other columns are ignored.
    """
    placed = _components(_read(documents))
    named = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("rows")).filter("rows > 1")
    return placed.join(named, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` without near duplicates: of each group one row stays, that with the smallest doc_id.

    A row without doc_id stays only if its group has no other.  Of repeated rows
    one stays.  Rows with null or blank text link with nothing, so they all stay.
    """
    columns = documents.columns
    rows = _components(_read(documents)).filter("component IS NOT NULL").groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    several = rows.groupBy("component").agg(first.alias("first"), F.sum("copies").alias("rows")).filter("rows > 1").select("component", "first")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    judged = stored(rows.join(several, "component").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.when(stays, F.col("copies")).otherwise(0).alias("_copies")))
    # Rows of which nothing has to go are not in ``judged``; neither are those that stay as they are.
    judged = judged.filter("_copies <> 1")
    key = F.xxhash64(F.col("text").cast("string"))
    own = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (key == F.col("_key"))
    # Most texts equal none of these, so they need not be shuffled.
    judged_too = may_be_among(judged.select("_key"))(key)
    kept = documents.filter(~judged_too).unionByName(documents.filter(judged_too).join(judged, own, "left_anti"))
    repeated = documents.filter(judged_too).join(judged.filter("_copies > 1"), own, "left_semi")
    number = F.row_number().over(Window.partitionBy(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string"))).orderBy(F.lit(0)))
    return kept.unionByName(repeated.withColumn("_number", number).filter("_number = 1").select(*columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
