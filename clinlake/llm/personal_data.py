"""Find and redact personal data with rules and a gradient-boosted model.

Four kinds have fixed rules: e-mail addresses, IP addresses, payment cards and
phone numbers. Looser patterns propose further spans, which may overlap each
other. Boosted trees judge a proposal by its format and context. They learn
from the text itself: proposals that a rule or a naming word such as ``token =``
confirms are examples, and the trees don't see what confirmed them. A
calibrated threshold then selects the spans to add. Spans of the rules always
stay. All steps are column expressions and Spark ML on DataFrames.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import code_points, durable, let, part_of, running

LOCAL = "A-Za-z0-9._%+-"
#: The kinds with fixed rules, in the order of reports. Possessive repeats keep long texts linear.
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: What a text must contain for a pattern to be worth a search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Proposals: long numbers, addresses with an at sign, and long strings of letters with digits.
PROPOSALS = {
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){8,}+(?![0-9A-Za-z])",
    "address": rf"(?<![{LOCAL}])[{LOCAL}]++@[A-Za-z0-9.-]++",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
PROPOSAL_HINTS = {"number": r"[0-9][^0-9A-Za-z]{0,2}[0-9]", "address": "@", "secret": r"[A-Za-z0-9_-]{20}"}
NAMED = r"(?i)\b(?:token|key|secret|password|passwd|pwd|credential)[\"']?\s{0,3}[:=]\s{0,3}[\"']?$"
TREES, DEPTH = 12, 3
#: Parts of the proposals that are scored by trees fitted to the others.
FOLDS = 4
#: Precision that the threshold must reach on proposals scored so, and how many of them it needs.
PRECISION, LEAST_SCORED = 0.97, 30
#: The threshold where the scores don't give one.
FIXED_THRESHOLD = 0.8
#: Spark ML takes the trees' split points from ALL_SEEN examples, or from the square of the number of bins if that is more.
#: So larger inputs get more bins, up to the largest number whose square it can hold.
ALL_SEEN, BINS, MOST_BINS = 10_000, 32, 46_340
CONTEXT = 24
FEATURES = ["length", "digits", "letters", "separators", "groups", "has_at", "dots", "plus", "upper", "before_space", "after_space", "quoted", "numbers_before"]
SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def _found(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, match); offsets count code points."""
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    gaps = F.split(text, pattern)
    pairs = let(matches, lambda m: F.zip_with(F.slice(gaps, 1, F.size(m)), m, lambda gap, x: F.struct(F.length(gap).alias("gap"), F.length(x).alias("length"), x.alias("match"))))

    def placed(pair: Column, before: Column) -> Column:
        start = (before + pair["gap"]).cast("int")
        return F.struct(start.alias("start"), (start + pair["length"]).alias("end"), pair["match"].alias("match"))

    before = lambda p: running(F.transform(p, lambda x: (x["gap"] + x["length"]).cast("bigint")), lambda a, b: a + b)
    return let(pairs, lambda p: F.zip_with(p, before(p), placed))


def _searched(text: Column, pattern: str, hint: str) -> Column:
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(F.contains(text, F.lit("@")) if hint == "@" else text.rlike(hint), _found(text, pattern)).otherwise(none)


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def rule_spans(text: Column) -> Column:
    """Spans of the four kinds with fixed rules, by kind as listed, then start."""

    def of(kind: str) -> Column:
        valid = F.filter(_searched(text, PATTERNS[kind], HINTS[kind]), lambda m: _valid(kind, m["match"]))
        return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].cast("long").alias("start"), m["end"].cast("long").alias("end")))

    return F.concat(*[of(kind) for kind in PATTERNS])


def proposed_spans(text: Column) -> Column:
    """Overlapping proposals with the text around them: array of (kind, start, end, match, before, after)."""

    def of(kind: str) -> Column:
        around = lambda points: lambda m: F.struct(
            F.lit(kind).alias("kind"),
            m["start"].cast("long").alias("start"),
            m["end"].cast("long").alias("end"),
            m["match"].alias("match"),
            part_of(points, F.greatest(m["start"] - CONTEXT, F.lit(0)), m["start"]).alias("before"),
            part_of(points, m["end"], m["end"] + 4).alias("after"),
        )
        found = _searched(text, PROPOSALS[kind], PROPOSAL_HINTS[kind])
        return let(found, lambda spans: F.when(F.size(spans) > 0, let(code_points(text), lambda points: F.transform(spans, around(points)))).otherwise(F.array()))

    return F.concat(*[of(kind) for kind in PROPOSALS])


def with_touched(proposed: Column, rules: Column) -> Column:
    """Proposals with ``touched``: whether they overlap a span of a rule.

    In one order of starts, the furthest end of earlier rules and the next start of a later one tell.
    """
    far = 1 << 40
    start = lambda spans, is_rule: F.transform(spans, lambda s, k: F.struct(s["start"], F.lit(not is_rule).alias("asks"), s["end"], k.alias("place")))
    ordered = F.sort_array(F.concat(start(rules, True), start(proposed, False)))
    ends = lambda o: running(F.transform(o, lambda s: F.when(s["asks"], 0).otherwise(s["end"]).cast("bigint")), F.greatest)
    starts = lambda o: F.reverse(running(F.reverse(F.transform(o, lambda s: F.when(s["asks"], far).otherwise(s["start"]).cast("bigint"))), F.least, far))
    judged = let(ordered, lambda o: F.zip_with(F.arrays_zip(o.alias("span"), ends(o).alias("reach")), starts(o), lambda s, following: F.struct(
        s["span"]["asks"].alias("asks"), s["span"]["place"].alias("place"), ((s["reach"] > s["span"]["start"]) | (following < s["span"]["end"])).alias("touched")
    )))
    flags = F.sort_array(F.transform(F.filter(judged, lambda s: s["asks"]), lambda s: F.struct(s["place"], s["touched"])))
    return F.zip_with(proposed, flags, lambda p, flag: F.struct(*[p[c].alias(c) for c in ("kind", "start", "end", "match", "before", "after")], flag["touched"].alias("touched")))


def _with_features(spans: DataFrame) -> DataFrame:
    """Format and context of each proposal as numbers."""
    count = lambda pattern: F.length("match") - F.length(F.regexp_replace("match", pattern, ""))
    values = {
        "length": F.length("match"),
        "digits": count("[0-9]"),
        "letters": count("[A-Za-z]"),
        "separators": count("[^0-9A-Za-z]"),
        "groups": F.size(F.split("match", "[^0-9A-Za-z]+")),
        "has_at": F.contains("match", F.lit("@")),
        "dots": count(r"\."),
        "plus": F.startswith("match", F.lit("+")),
        "upper": count("[A-Z]"),
        "before_space": F.col("before").rlike(r"(?:^|\s)$"),
        "after_space": F.col("after").rlike(r"^(?:\s|$)"),
        "quoted": F.col("before").rlike("[\"']$"),
        "numbers_before": F.length("before") - F.length(F.regexp_replace("before", "[0-9]", "")),
    }
    numbers = spans.withColumns({f"f_{k}": v.cast("double") for k, v in values.items()})
    return VectorAssembler(inputCols=[f"f_{k}" for k in FEATURES], outputCol="features").transform(numbers).drop(*[f"f_{k}" for k in FEATURES])


def _score() -> Column:
    return vector_to_array("probability")[1]


def _threshold(scored: DataFrame) -> float:
    """The least score from 0.5 at which enough proposals are precise; ``FIXED_THRESHOLD`` where there is none."""
    step = F.floor(F.col("score") * 20) / 20
    steps = scored.groupBy(step.alias("score")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score"))
    threshold, right, n = FIXED_THRESHOLD, 0, 0
    for row in steps.collect():  # 21 rows at most
        right, n = right + row.right, n + row.n
        if row.score >= 0.5 and n >= LEAST_SCORED and right >= PRECISION * n:
            threshold = row.score
    return threshold


def fit_span_model(proposals: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees on all proposals with ``features`` and ``label``, and the least score of a span to add.

    Proposals that are alike in both are one example with their number as its
    weight, and every example counts for the points where trees may split. Each
    proposal is scored by trees that were fitted without its fold, and the
    threshold is calibrated on all these scores. None if no proposal is
    confirmed, as there is nothing to learn from then.
    """
    fold = F.pmod(F.xxhash64(F.xxhash64("match", "before")), F.lit(FOLDS)).alias("fold")
    examples = durable(proposals.groupBy(fold, "features", "label").agg(F.count("*").cast("double").alias("n")))
    folds = {r.fold: r for r in examples.groupBy("fold").agg(F.count("*").alias("examples"), F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("confirmed")).collect()}
    if not sum(r.confirmed for r in folds.values()):
        return None
    # Trees without a fold need other folds to learn from, and few scores can't calibrate anything.
    apart = list(folds) if len(folds) > 1 and sum(r.n for r in folds.values()) >= LEAST_SCORED else []
    n = sum(r.examples for r in folds.values())
    bins = BINS if n <= ALL_SEEN else min(isqrt(n) + 1, MOST_BINS)
    fit = lambda rows: GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=bins, seed=5, weightCol="n").fit(rows)
    # One after another: a fit runs dozens of short jobs, and the driver allocates megabytes for each of them.
    model, *others = [fit(rows) for rows in [examples, *[examples.where(F.col("fold") != k) for k in apart]]]
    scored = [m.transform(examples.where(F.col("fold") == k)).select("label", "n", _score().alias("score")) for k, m in zip(apart, others, strict=True)]
    return model, _threshold(reduce(DataFrame.union, scored)) if scored else FIXED_THRESHOLD


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data of every row of ``docs``.

    Returns doc_id, text_hash, rules (spans of the four fixed kinds) and added
    (spans of the model, of kinds number, address and secret, that touch no
    span of a rule). Offsets are in code points, end exclusive. Null and empty
    texts have none. Rows with equal id and text get equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = durable(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), rule_spans(text).alias("rules"), proposed_spans(text).alias("proposed")))
    row = F.struct("doc_id", "text_hash").alias("row")
    each = found.where(F.size("proposed") > 0).select(row, F.explode(with_touched(F.col("proposed"), F.col("rules"))).alias("p")).select("row", "p.*")
    named = F.col("before").rlike(NAMED)
    judged = _with_features(each.withColumn("label", (F.col("touched") | named).cast("double")))
    added = F.array().cast(SPAN)
    if fitted := fit_span_model(judged):
        model, threshold = fitted
        chosen = model.transform(judged.where("not touched")).where(_score() >= threshold)
        spans = chosen.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("more"))
        spans = spans.select(F.col("row.doc_id").alias("of"), F.col("row.text_hash").alias("of_hash"), "more")
        found = found.join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
        added = F.coalesce("more", added)
    return found.select("doc_id", "text_hash", "rules", added.alias("added"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; all columns and rows stay."""
    spans = find_personal_data(docs).dropDuplicates(["doc_id", "text_hash"])
    spans = spans.select(F.struct("doc_id", "text_hash").alias("_pd_row"), F.concat("rules", "added").alias("_pd_spans")).where(F.size("_pd_spans") > 0)
    ordered = F.sort_array(F.transform("_pd_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    # Of overlapping spans the earliest names the redaction, and text up to the furthest end goes.
    reached = lambda spans: running(F.transform(spans, lambda s: s["end"]), F.greatest)

    def piece(points: Column):
        return lambda span, reach: F.concat(
            F.when(span["start"] > reach, part_of(points, reach, span["start"])).otherwise(""),
            F.when(span["start"] >= reach, F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise(""),
        )

    rest = lambda points, spans: part_of(points, F.array_max(F.transform(spans, lambda s: s["end"])), F.length("text"))
    clean = let(ordered, lambda s: let(code_points(F.col("text")), lambda points: F.concat(F.array_join(F.zip_with(s, reached(s), piece(points)), ""), rest(points, s))))
    rows = docs.withColumn("_pd_row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    joined = rows.join(spans, "_pd_row", "left").withColumn("text", F.when(F.col("_pd_spans").isNull(), F.col("text")).otherwise(clean))
    return joined.select(*docs.columns)


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_counts(spans: Column) -> dict[str, Column]:
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return {f"n_{kind}": count(kind) for kind in PATTERNS}
