"""Language identification by Bayesian fusion of text, declared language and address.

Four kinds of evidence multiply: how likely the text's letter trigrams are in
each language; the language that the markup or the supplier declares, as far
as such declarations prove right; and a prior for the host, which leans on
that of its address suffix, which leans on that of the whole table.  The
priors and the reliability of declarations come from grouped counts over all
rows.  A model of no language in particular competes too, so texts in other
languages and texts without letters are told apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petreach.llm.scratch import stored

#: Rows of each declared language, at most, from which trigram tables are counted.
SAMPLE_PER_LANGUAGE = 1000
#: Declared languages that at least so many rows with text bear are told apart, however large the table is.
LEAST_ROWS = 5
UNKNOWN = "und"
#: Rows that a suffix's or host's prior leans on its parent with.
LEAN = 20.0
#: Trigrams overlap and repeat, so each counts as this share of an independent observation.
TEMPER = 0.2
#: Rows are accepted when their language is at least so probable.
CONFIDENT = 0.5
_BITS = 16
_CHUNK_BYTES = 2 << 20
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    """Languages and, per trigram bucket, the log likelihood in each; the last column is no language."""

    languages: list[str]
    table: np.ndarray


def _buckets(text: bytes) -> np.ndarray:
    """Bucket of every letter trigram; bucket 0 where there is no letter."""
    b = _FOLD[np.frombuffer(b"  " + text + b" ", np.uint8)]
    packed = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    hashed = (packed * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    return np.where(packed == 0x202020, 0, np.maximum(hashed, 1))


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Trigram tables from texts whose language is known."""
    names = sorted(set(languages))
    counts = np.zeros((1 << _BITS, len(names) + 1))
    for text, language in zip(texts, languages, strict=True):
        counts[:, names.index(language)] += np.bincount(_buckets(text.encode())[: 1 << 20], minlength=1 << _BITS)
    counts[0] = 0
    counts[:, -1] = 1
    smoothed = counts + 0.05
    table = np.log(smoothed / smoothed.sum(axis=0))
    table[0] = 0
    return LanguageModel(names, table.astype(np.float32))


def log_likelihoods(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """Tempered log likelihood of each text (row) in each language and in none (column)."""
    out = np.zeros((len(texts), model.table.shape[1]))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        for at in range(0, len(raw), _CHUNK_BYTES):
            out[i] += model.table[_buckets(raw[at : at + _CHUNK_BYTES])].sum(axis=0, dtype=float)
    return out * TEMPER


def primary_tag(declared: Column) -> Column:
    """``en`` of ``en``, ``EN-us`` or `` en_GB``; null for anything else."""
    tag = F.regexp_extract(F.lower(F.trim(declared)), r"^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when(tag != "", tag)


def host_of(address: Column) -> Column:
    """The host of a URL, or the address itself where it is no URL; null when blank."""
    host = F.lower(F.regexp_extract(F.trim(address), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)", 1))
    return F.when(host != "", host)


def suffix_of(host: Column) -> Column:
    """The last label of a host with several, such as ``de``."""
    suffix = F.regexp_extract(host, r"\.([^.]+)\.?$", 1)
    return F.when(suffix != "", suffix)


def page_evidence(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with what languages are told by: text, declared language of the markup, address."""
    bare = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?is)<html[^>]*\slang\s*=\s*["']?([\w-]+)""", 1)
    return pages.withColumns({"text": bare, "declared": declared, "address": F.col("url")})


def fit_on(rows: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Trigram tables from about ``per_language`` rows (text, _declared) of each declared language with LEAST_ROWS texts."""
    filled = rows.filter("text <> '' AND _declared IS NOT NULL")
    counts = filled.groupBy("_declared").count().filter(F.col("count") >= LEAST_ROWS).collect()
    shares = {r["_declared"]: min(1.0, per_language / r["count"]) for r in counts}
    drawn = filled.sampleBy("_declared", shares, seed=7).select("text", "_declared").collect() if shares else []
    return fit([r["text"] for r in drawn], [r["_declared"] for r in drawn])


def _counts(size: int) -> Column:
    """Rows that the text alone puts in each language, as an array."""
    return F.array(*(F.sum(F.when(F.col("_guess") == i, F.col("count")).otherwise(0)).cast("double") for i in range(size))).alias("_counts")


def _leaning(counts: str, parent: str) -> Column:
    """Shares of ``counts`` after adding LEAN rows shared out as in ``parent``."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, parent, lambda n, p: (n + LEAN * p) / (total + LEAN))


def with_language(rows: DataFrame, text: str = "text", declared: str = "declared", address: str = "address") -> DataFrame:
    """``rows`` with ``language``, its probability ``confidence`` and ``accepted``.

    ``declared`` and ``address`` may be null, which says nothing.  Null and
    empty texts, and those likelier in no known language, get ``und`` and are
    not accepted.  All rows and other columns are kept; columns of the three
    added names are replaced.
    """
    fields = [c for c in rows.columns if c not in ("language", "confidence", "accepted")]
    host = host_of(F.col(address).cast("string"))
    evidence = rows.select(
        F.struct(*fields).alias("_row"), F.col(text).cast("string").alias("text"), primary_tag(F.col(declared).cast("string")).alias("_declared"),
        host.alias("_host"), suffix_of(host).alias("_suffix"),
    )
    model = fit_on(evidence)
    size = len(model.languages)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = log_likelihoods(shared.value, batch.column("text").to_pylist()).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("_declared", "_host", "_suffix")), pa.array(best.astype(np.int32))], names=["_declared", "_host", "_suffix", "_guess"])

    guessed = stored(
        evidence.select("text", "_declared", "_host", "_suffix")
        .mapInArrow(guess, "_declared string, _host string, _suffix string, _guess int")
        .groupBy("_declared", "_host", "_suffix", "_guess")
        .count()
    )
    counts = _counts(size + 1)
    overall = np.array(guessed.agg(counts).collect()[0]["_counts"], dtype=float)
    overall = ((np.nan_to_num(overall) + 1) / (np.nan_to_num(overall) + 1).sum()).tolist()
    told = {r["_declared"]: r["_counts"] for r in guessed.filter(F.col("_declared").isin(model.languages)).groupBy("_declared").agg(counts).collect()}
    reliability = np.array([told.get(name, [0.0] * (size + 1)) for name in model.languages], dtype=float).reshape(size, size + 1) + 1
    reliability = np.log(reliability / reliability.sum(axis=0)) if size else reliability

    top = F.array(*map(F.lit, overall))
    suffixes = guessed.filter("_suffix IS NOT NULL").groupBy("_suffix").agg(counts).select("_suffix", _leaning("_counts", top).alias("_above"))
    hosts = (
        guessed.filter("_host IS NOT NULL").groupBy("_host", "_suffix").agg(counts).join(suffixes, "_suffix", "left")
        .select("_host", _leaning("_counts", F.coalesce("_above", top)).alias("_prior"))
    )

    def fused(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model_names, UNKNOWN])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            total = log_likelihoods(shared.value, texts)
            silent = ~total.any(axis=1)
            total += np.log(np.array([p or overall for p in batch.column("_prior").to_pylist()]).reshape(total.shape))
            for i, tag in enumerate(batch.column("_declared").to_pylist()):
                if tag in position:
                    total[i] += reliability[position[tag]]
            total = np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf))
            total /= total.sum(axis=1, keepdims=True)
            total[silent] = [0.0] * size + [1.0]
            best = total.argmax(axis=1)
            sure = total[np.arange(len(best)), best]
            row = batch.column("_row")
            yield pa.RecordBatch.from_arrays([row, pa.array(names[best].tolist(), pa.string()), pa.array(sure), pa.array((best < size) & (sure >= CONFIDENT))], names=["_row", "language", "confidence", "accepted"])

    model_names, position = model.languages, {name: i for i, name in enumerate(model.languages)}
    schema = evidence.select("_row").schema.add("language", "string").add("confidence", "double").add("accepted", "boolean")
    return evidence.join(hosts, "_host", "left").select("_row", "text", "_declared", "_prior").mapInArrow(fused, schema).select("_row.*", "language", "confidence", "accepted")


def accepted_languages(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (text, lang, source) in a known language, with their own columns."""
    whole = documents.select(F.struct(*documents.columns).alias("_document"), "text", "lang", "source")
    return with_language(whole, declared="lang", address="source").filter("accepted").select("_document.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page, told apart by ``origin``.

    Documents have a doc_id, their declared language and their source; pages have
    a page_id, the language of their markup and their URL.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        F.lit("documents").alias("origin"), "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("address")
    )
    pages = page_evidence(spark.read.parquet(f"{folder}/pages.parquet")).select(
        F.lit("pages").alias("origin"), F.lit(None).cast("long").alias("doc_id"), "page_id", "text", "declared", "address"
    )
    found = with_language(documents.unionByName(pages))
    return found.select("origin", "doc_id", "page_id", "language", "confidence", F.col("accepted").alias("kept"), "declared")
