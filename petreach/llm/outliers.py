"""Quality rules: documents whose statistics are robust multivariate outliers.

Each text is counted: words, letters in words, symbols, repeated lines and
words in repeated passages.  Two plain rules reject very short and very
repetitive texts.  The rest are judged among their like: for every language
and source the centre and scatter of the transformed statistics are estimated
by the minimum covariance determinant, which rests on the half of the rows
that lie closest together, and rows at a large Mahalanobis distance go.  The
search for that half starts from several robust centres and keeps the result
with the smallest determinant.

All of it is built-in expressions and grouped sums, so no group is ever
gathered: each concentration step is one aggregation over the small table of
statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petreach.llm.scratch import stored
from petreach.llm.words import BLANKS, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Squared distance beyond which a row is an outlier: once in a million for four normal statistics.
CUTOFF = 33.4
#: Share of a group's rows that the estimates rest on, and steps of concentration on them.
CORE = 0.5
STEPS = 4
#: The closest half of four normal statistics has this much less variance than all rows.
CORE_SHRINKS = 2.11
#: Quartiles of the statistics that the search starts from: junk on one side moves the median, not all three.
STARTS = [0.25, 0.5, 0.75]
#: Variance that every statistic has at least, so that constant ones cannot make any change an outlier.
LEAST_VARIANCE = 0.0025
#: Rows of the whole table's estimate that each group's leans on.
LEAN = 50.0
_STATISTICS = ["letters", "symbols", "lines", "repeats"]


def _repeated_words(w: str) -> Column:
    """Words in passages of WINDOW words that the array ``w`` holds twice or more, each word once."""
    return F.expr(f"""
        CASE WHEN size({w}) <= {WINDOW} THEN 0L ELSE
          aggregate(
            array(transform(sequence(1, size({w}) - {WINDOW - 1}), i -> xxhash64({', '.join(f'{w}[i + {k - 1}]' for k in range(WINDOW))}))),
            0L,
            (n, h) -> CASE WHEN size(array_distinct(h)) = size(h) THEN 0L ELSE
              aggregate(
                array(sort_array(transform(h, (x, i) -> struct(x, i)))),
                0L,
                (m, s) -> aggregate(
                  sort_array(transform(
                    filter(sequence(0, size(s) - 1), j -> (j > 0 AND s[greatest(j - 1, 0)].x = s[j].x) OR (j < size(s) - 1 AND s[least(j + 1, size(s) - 1)].x = s[j].x)),
                    j -> s[j].i)),
                  struct(0L AS n, -{WINDOW} AS last),
                  (a, p) -> struct(a.n + least({WINDOW}, p - a.last) AS n, p AS last),
                  a -> a.n)
              ) END
          ) END
    """)


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    counted = documents.withColumns(
        {
            "_words": words(text),
            "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": F.when(F.contains(text, F.lit("\n")), F.size(lines) - F.size(F.array_distinct(lines))).otherwise(0).cast("long"),
        }
    )
    counted = counted.withColumns({"n_words": F.size("_words").cast("long"), "n_repeat_words": _repeated_words("_words")}).drop("_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _transformed() -> dict[str, Column]:
    """Statistics on scales where clean texts spread about evenly, whatever their length."""
    n = F.col("n_words")
    return {
        "letters": F.log((F.col("word_chars") + 120) / (n + 20)),
        "symbols": F.sqrt(F.col("n_symbols") / (n + 20)),
        "lines": F.log1p(F.col("n_dup_lines")) / 4,
        "repeats": F.sqrt(F.col("n_repeat_words") / (n + 20)),
    }


def _moments(rows: DataFrame, *keys: str) -> DataFrame:
    """Row count, means and co-moments per group, the latter scaled from the core to all rows."""
    sums = [F.count("*").cast("double").alias("n")] + [F.avg(a).alias(f"m_{a}") for a in _STATISTICS]
    sums += [(CORE_SHRINKS * F.covar_pop(a, b)).alias(f"c_{a}_{b}") for i, a in enumerate(_STATISTICS) for b in _STATISTICS[: i + 1]]
    return rows.groupBy(*keys).agg(*sums)


def _factored(estimates: DataFrame) -> DataFrame:
    """``estimates`` with the Cholesky factor of each scatter, one column for each entry."""
    for i, a in enumerate(_STATISTICS):
        for j, b in enumerate(_STATISTICS[:i]):
            rest = F.col(f"c_{a}_{b}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(f"l_{i}_{j}", rest / F.col(f"l_{j}_{j}"))
        left = F.col(f"c_{a}_{a}") + LEAST_VARIANCE - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{i}_{k}") for k in range(i)), F.lit(0.0))
        estimates = estimates.withColumn(f"l_{i}_{i}", F.sqrt(F.greatest(left, F.lit(LEAST_VARIANCE / 10))))
    return estimates


def _with_distance(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance, by forward substitution in the factor."""
    for i, a in enumerate(_STATISTICS):
        rest = F.col(a) - F.col(f"m_{a}") - sum((F.col(f"l_{i}_{j}") * F.col(f"z_{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return rows.withColumn(name, sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(_STATISTICS))), F.lit(0.0)))


def _steadied(groups: DataFrame, whole: DataFrame) -> DataFrame:
    """Group estimates leaning on the whole table's, so that small groups have usable ones."""
    names = [c for c in whole.columns if c not in ("n", "_start")]
    all_rows = whole.select("_start", *(F.col(c).alias(f"all_{c}") for c in names))
    steady = {c: (F.col("n") * F.col(c) + LEAN * F.coalesce(f"all_{c}", F.lit(0.0))) / (F.col("n") + LEAN) for c in names}
    return groups.join(F.broadcast(all_rows), "_start").withColumns(steady).drop("n", *(f"all_{c}" for c in names))


def _started(rows: DataFrame) -> DataFrame:
    """``rows`` once for each start, with their squared distance from its centre on robust scales."""
    quartiles = rows.groupBy("_group").agg(*(F.percentile_approx(a, STARTS, 1000).alias(f"q_{a}") for a in _STATISTICS))
    distance = F.lit(0.0)
    for a in _STATISTICS:
        q = F.col(f"q_{a}")
        # The narrower side of the median is the one without junk; a normal quartile lies 0.67 deviations away.
        scale = F.least(q[1] - q[0], q[2] - q[1]) / 0.67
        distance += F.pow(F.col(a) - q[F.col("_start")], F.lit(2)) / (scale * scale + LEAST_VARIANCE)
    starts = F.explode(F.array(*map(F.lit, range(len(STARTS))))).alias("_start")
    return rows.join(quartiles, "_group").select("*", starts).select("_group", "_start", *_STATISTICS, distance.alias("_distance"))


def _core(measured: DataFrame) -> DataFrame:
    """The closest rows of each group and start."""
    border = measured.groupBy("_group", "_start").agg(F.percentile_approx("_distance", CORE, 1000).alias("_border"))
    return measured.join(border, ["_group", "_start"]).filter("_distance <= _border")


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and factored scatter of each group's core, from the start that ends at the smallest determinant."""
    measured = _started(rows)
    for step in range(STEPS):
        core = _core(measured)
        found = stored(_factored(_steadied(_moments(core, "_group", "_start"), _moments(core, "_start"))))
        if step < STEPS - 1:
            measured = _with_distance(rows.join(found, "_group"), "_distance").select("_group", "_start", "_distance", *_STATISTICS)
    root = F.lit(1.0)
    for i in range(len(_STATISTICS)):
        root *= F.col(f"l_{i}_{i}")
    fields = [c for c in found.columns if c not in ("_group", "_start")]
    best = F.min_by(F.struct(*fields), F.struct(root, "_start")).alias("best")
    return stored(found.groupBy("_group").agg(best).select("_group", "best.*"))


def judged(documents: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Per row: doc_id, the statistics, base_failed, distance (squared) and kept.

    Null text counts as empty and fails the base rules.  Null language or
    source form groups of their own.  Repeated rows are all judged.
    """
    rows = stored(
        with_statistics(documents.select("doc_id", "text", F.col(language).alias("_lang"), F.col(source).alias("_source")))
        .drop("text")
        .withColumns(_transformed())
        .withColumn("_group", F.xxhash64("_lang", "_source"))
    )
    estimates = _estimates(rows.filter("NOT base_failed").select("_group", *_STATISTICS))
    return (
        _with_distance(rows.join(estimates, "_group", "left"), "distance")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdicts of the whole ``documents`` table."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet"))
