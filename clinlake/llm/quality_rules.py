"""Quality rules: fixed limits, then robust outliers per language and source.

Each document's symbol, repetition and word-length figures form a vector. For
every language and source, a minimum-covariance-determinant estimate gives the
centre and spread of the tight majority, so junk cannot hide by widening the
spread. Documents far from the centre by Mahalanobis distance are rejected.
All steps are column expressions and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import SPACES, durable, let, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Share of a group that the estimate is fitted to, and passes that look for the tightest such share.
COVERAGE = 0.75
PASSES = 3
#: Chi-square consistency factors for four dimensions, at COVERAGE and at the 97.5 % reweighting limit.
COVERAGE_FACTOR = 1.486
REWEIGHT_LIMIT, REWEIGHT_FACTOR = 11.14, 1.064
#: Squared distance beyond which a vector is an outlier (a normal vector is there once in a million times).
LIMIT = 33.4
#: Least standard deviation of each statistic. Figures that are constant in a group, as most are at 0, need one.
FLOORS = {"word_length": 0.12, "symbols": 0.35, "duplicate_lines": 0.35, "repetition": 0.12}
GROUP = ["lang", "source"]


def _covered_words(windows: Column) -> Column:
    """Words covered by windows (given as hashes in order) that occur at least twice."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(s: Column) -> Column:
        same = lambda e, j: F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda e, j: same(e, j - 1) | same(e, j + 1)), lambda e: e["i"]))

    # A window counts the words up to the next repeated window, its own length at most.
    steps = lambda p: F.transform(p, lambda at, j: F.coalesce(F.least(F.get(p, j + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return let(let(pairs, places), lambda p: F.aggregate(steps(p), F.lit(0), lambda a, b: a + b))


def repeated_words(tokens: Column) -> Column:
    """Words inside 8-word windows that the text holds more than once, first occurrences included."""
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    window = lambda h, i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
    windows = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))), lambda _, i: window(h, i))
    any_twice = lambda w: F.size(F.array_distinct(w)) < F.size(w)
    return let(let(hashed, windows), lambda w: F.when(any_twice(w), _covered_words(w)).otherwise(0)).cast("long")


def text_figures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed per row."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    figures = docs.select("doc_id", *GROUP, text.alias("text"), words(F.col("text")).alias("words")).select(
        "doc_id",
        *GROUP,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return figures.withColumn("base_failed", failed)


def _vector() -> dict[str, Column]:
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log(F.greatest(per_word("word_chars"), F.lit(0.5))),
        "symbols": F.log1p(100 * per_word("n_symbols")),
        "duplicate_lines": F.log1p(100 * per_word("n_dup_lines")),
        "repetition": per_word("n_repeat_words"),
    }


def _moments(rows: DataFrame, factor: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, widened by ``factor`` and the floors."""
    names = list(FLOORS)
    pairs = [(a, b) for k, a in enumerate(names) for b in names[: k + 1]]
    found = rows.groupBy("g").agg(*[F.avg(a).alias(f"m_{a}") for a in names], *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs])
    for a, b in pairs:  # row by row of the lower triangle
        earlier = names[: names.index(b)]
        value = F.col(f"c_{a}_{b}") * factor + (F.lit(FLOORS[a] ** 2) if a == b else F.lit(0.0))
        for k in earlier:
            value = value - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
        found = found.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(value, F.lit(1e-9))) if a == b else value / F.col(f"l_{b}_{b}"))
    return found.select("g", *[f"m_{a}" for a in names], *[f"l_{a}_{b}" for a, b in pairs])


def _distances(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row as ``distance``, by forward substitution."""
    joined, names = rows.join(moments, "g", "left"), list(FLOORS)
    for k, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:k]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        joined = joined.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    distance = sum((F.col(f"z_{a}") ** 2 for a in names), F.lit(0.0))
    return joined.withColumn("distance", distance).select(*rows.columns, "distance")


def _fit(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant moments of each group of vectors."""
    # Approximate medians are near enough to start from, and their buffers don't grow with a group.
    centre = rows.groupBy("g").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in FLOORS])
    # The first order of distances is from the medians in units of the floors.
    first = sum((((F.col(a) - F.col(f"m_{a}")) / F.lit(s)) ** 2 for a, s in FLOORS.items()), F.lit(0.0))
    measured = rows.join(centre, "g").withColumn("distance", first).select(*rows.columns, "distance")
    for k in range(PASSES):
        limits = measured.groupBy("g").agg(F.percentile_approx("distance", COVERAGE, 1000).alias("limit"))
        moments = durable(_moments(measured.join(limits, "g").where("distance <= limit"), COVERAGE_FACTOR))
        measured = _distances(rows, moments)
    return _moments(measured.where(F.col("distance") <= REWEIGHT_LIMIT), REWEIGHT_FACTOR)


def apply_quality_rules(docs: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Figures and verdict of every row of ``docs``.

    Returns doc_id, the five figures, base_failed, distance (squared) and kept.
    Documents that fail the fixed limits are rejected and take no part in the
    estimates. Null and empty texts have no words and fail. A null language or
    source is a group of its own; a group of one keeps its document.
    """
    rows = durable(text_figures(docs).withColumn("g", F.xxhash64(*GROUP, *[F.isnull(c) for c in GROUP])).withColumns(_vector()))
    moments = durable(_fit(rows.where(~F.col("base_failed")).select("g", *FLOORS)))
    judged = _distances(rows, moments)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")
