"""Rules, personal data and line removal against plain Python."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clinlake.llm import line_dedup, personal_data, quality_rules
from clinlake.llm.text import running

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum((text or "").count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_figures_match_plain_python(docs):
    found = quality_rules.text_figures(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == figures(row.text)


def test_rules_reject_outliers_and_keep_the_rest(spark, docs, no_docs):
    from tests.llm.conftest import prose

    rows = [(k, prose(k, 150), "en", "web") for k in range(60)] + [(100, prose(5, 150).replace(" ", " ### "), "en", "web")]
    verdict = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [k for k, kept in verdict.items() if not kept] == [100]
    odd = quality_rules.apply_quality_rules(docs)
    assert odd.count() == docs.count() and odd.where("kept is null or (base_failed and kept)").isEmpty()
    assert quality_rules.apply_quality_rules(no_docs).isEmpty()


def test_estimates_keep_no_list_of_all_values(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(quality_rules, "durable", lambda frame: plans.append(frame._jdf.queryExecution().optimizedPlan().toString()) or frame.checkpoint())
    rows = spark.range(50).select(F.lit(1).alias("g"), *[(F.col("id") % 7).cast("double").alias(a) for a in quality_rules.FLOORS])
    assert quality_rules._fit(rows).count() == 1
    assert "percentile_approx(" in plans[0] and not re.search(r"\b(median|percentile)\(", plans[0])


# Invented contact details and numbers, some of them malformed on purpose.
PERSONAL = [
    "write to ann.b@mail.example.com or a@b", "ip 10.0.0.1 and 256.1.1.1, 1.2.3.4.5.6.7.8", "card 4111 1111-1111 1111 or 4111111111111112",
    "+1 (212) 555-0100 or +1 2", "日本 é x@y.z", None, "", "a@b" + ".c" * 5000, "9" * 20000, "x@a.b_c@d.e",
]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def rule_spans(text):
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(x) <= 255 for x in match.split("."))
        return {"email": True, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_spans_of_rules_match_plain_python(spark):
    texts = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in personal_data.find_personal_data(texts).collect():
        assert [tuple(s) for s in row.rules] == rule_spans(PERSONAL[row.doc_id])


def test_spans_are_counted_by_kind(spark):
    texts = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = personal_data.find_personal_data(texts)
    counts = [n.alias(name) for name, n in personal_data.span_counts(found["rules"]).items()]
    for row in found.select("doc_id", *counts).collect():
        kinds = Counter(kind for kind, _, _ in rule_spans(PERSONAL[row.doc_id]))
        assert row.asDict() == {"doc_id": row.doc_id} | {f"n_{kind}": kinds[kind] for kind in PATTERNS}


@pytest.mark.parametrize("others", [0, 25, 70])
def test_named_secrets_are_found_in_small_and_larger_inputs(spark, others):
    # Invented tokens and addresses.
    secrets = [f'the token = "{sha256(bytes([k])).hexdigest()[:40]}" here' for k in range(12)]
    texts = secrets + [f"write to person{k}@mail.example.com now" for k in range(others)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.added] for r in found} == {k: [("secret", 13, 53)] if k < 12 else [] for k in range(len(texts))}


def test_every_proposal_is_learned_from(spark):
    # The only confirmed proposals are the last in hash order of very many made-up ones.
    spans = spark.range(20_050).select(F.col("id").cast("string").alias("match"), F.lit("").alias("before"))
    last = spans.orderBy(F.xxhash64("match", "before").desc()).limit(50).select("match", F.lit(1.0).alias("label"))
    proposals = spans.join(last, "match", "left").fillna(0.0, ["label"]).withColumn("length", F.when(F.col("label") == 1, 40.0).otherwise(20.0))
    model, threshold = personal_data.fit_span_model(VectorAssembler(inputCols=["length"], outputCol="features").transform(proposals))
    assert model.predict(Vectors.dense(40.0)) == 1 and model.predict(Vectors.dense(20.0)) == 0 and threshold >= 0.5


def test_one_model_is_fitted_at_a_time(spark, monkeypatch):
    # More at once fill the memory of the driver. The proposals are made up.
    fit, running_fits, at_once = personal_data.GBTClassifier.fit, [], []

    def watched(self, rows):
        running_fits.append(self)
        at_once.append(len(running_fits))
        try:
            return fit(self, rows)
        finally:
            running_fits.remove(self)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", watched)
    proposals = spark.range(60).select(F.col("id").cast("string").alias("match"), F.lit("").alias("before"), (F.col("id") % 2).cast("double").alias("label"), F.col("id").alias("length"))
    personal_data.fit_span_model(VectorAssembler(inputCols=["length"], outputCol="features").transform(proposals))
    assert at_once == [1] * (personal_data.FOLDS + 1)


def test_rare_values_give_split_points(spark):
    # Made up: among 60,000 different proposals only three are long, and only these are confirmed.
    rare = F.col("id") % 20_000 == 7
    spans = spark.range(60_000).select(F.col("id").cast("string").alias("match"), F.lit("").alias("before"), rare.cast("double").alias("label"), F.when(rare, 40.0).otherwise(20.0).alias("length"), F.col("id").cast("double").alias("other"))
    model, _ = personal_data.fit_span_model(VectorAssembler(inputCols=["length", "other"], outputCol="features").transform(spans))
    assert model.predict(Vectors.dense(40.0, 30_000.0)) == 1 and model.predict(Vectors.dense(20.0, 30_000.0)) == 0


def test_redaction_keeps_rows_columns_and_other_text(spark, docs, no_docs):
    texts = spark.createDataFrame([(1, "mail ann@mail.example.com, ip 10.0.0.1.", 7), (2, None, 7), (3, "clean", 7)], "doc_id long, text string, rules long")
    clean = {r.doc_id: r.text for r in personal_data.redact(texts).collect()}
    assert clean == {1: "mail [email], ip [ip].", 2: None, 3: "clean"}
    assert personal_data.redact(docs).columns == docs.columns and personal_data.redact(docs).count() == docs.count()
    assert personal_data.find_personal_data(no_docs).isEmpty()


def test_only_the_first_occurrence_of_a_line_stays(spark, docs, no_docs):
    line = "This made-up line has more than five words."
    texts = spark.createDataFrame([(2, f"a\n{line}\nb"), (1, f"{line.upper()}\n{line}\nshort"), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: (r.text, [tuple(x) for x in r.removed]) for r in line_dedup.remove_repeated_units(texts).collect()}
    end = len(line) + 1
    assert found == {1: (f"{line.upper()}\nshort", [(end, 2 * end)]), 2: ("a\nb", [(2, 2 + end)]), 3: (None, []), 4: ("", [])}
    assert line_dedup.remove_repeated_units(docs).count() == docs.count()
    assert line_dedup.remove_repeated_units(no_docs).isEmpty()


def test_a_passage_inside_other_lines_goes(spark):
    passage = "This made-up passage has more than five words. Its second sentence is just as long!"
    first, second = passage.split(". ")
    rows = [(1, f"{passage} So it began.\nend"), (2, f"Before it. {passage}\nAfter it."), (3, f"{second} {first}."), (4, f"{passage} So it began.\nend")]
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("Before it. \nAfter it.", 2), 3: ("", 2), 4: ("end", 1)}


@pytest.mark.parametrize("unit", line_dedup.UNITS)
@pytest.mark.parametrize("text", ["", "a", "a\n\nb \n \n c\n", "\n\n", "one\ntwo\n\n\nthree"])
def test_units_make_up_the_whole_text(unit, text):
    assert "".join(m[0] for m in re.finditer(line_dedup.UNITS[unit], text)) == text


def test_a_text_with_very_many_spans(spark):
    addresses = [f"10.{k % 250}.{k // 250}.7" for k in range(30_000)]  # made up
    text = "é " + " x ".join(addresses)
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(rows).first().rules
    assert [text[s.start : s.end] for s in spans] == addresses
    assert personal_data.redact(rows).first().text == "é " + " x ".join(["[ip]"] * len(addresses))


def test_running_results_across_chunks(spark):
    values = [(k * 7919) % 1000 for k in range(1001)]
    frame = spark.createDataFrame([(values,), ([],), ([5],)], "v array<long>")
    found = [tuple(r) for r in frame.select(running(F.col("v"), lambda a, b: a + b), running(F.col("v"), F.greatest)).collect()]
    assert found == [([sum(v[:k]) for k in range(len(v))], [max(v[:k], default=0) for k in range(len(v))]) for v in (values, [], [5])]
