"""Remove lines, sentences or paragraphs that an earlier document already holds.

A repeated passage can start or end inside a line, so the sentences of a line
are compared as well as the whole line.
Units are normalised and hashed, and only the hashes are grouped. The first
occurrence by document id and place stays; every other one is cut out of its
text, and its offsets in the original are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import durable

#: Each pattern matches a unit with its separator, so that the matches make up the whole text.
UNITS = {"line": r"[^\n]+\n?|\n", "paragraph": r"(?:[^\n]|\n(?![ \t\r]*\n))+(?:\n[ \t\r]*\n)?|\n[ \t\r]*\n|\n"}
#: The end of a sentence that another one follows.
SENTENCE_END = re.compile(r"[.!?][\"')\]’”]*\s+(?=\S)")
#: Shorter units repeat by chance, as headings and list items do, and always stay.
MIN_WORDS = 5
#: Parts into which the occurrences of one unit are dealt when they meet its first one.
SALTS = 8


def normalise(unit: str) -> str:
    """Lower case, single spaces, and every number as 0."""
    return re.sub(r"\d+", "0", " ".join(unit.lower().split()))


def sentence_spans(line: str) -> list[tuple[int, int]]:
    """(start, end) of the sentences of a line with several ones, its line break left out; nothing for other lines."""
    ends = [m.end() for m in SENTENCE_END.finditer(line)]
    return list(zip([0, *ends], [*ends, len(line.removesuffix("\n"))], strict=True)) if ends else []


def unit_digests(text: str | None, unit: str = "line", min_words: int = MIN_WORDS) -> list[tuple[int, int, bytes]]:
    """(start, end, digest) of each unit with enough words; offsets count code points, end exclusive.

    The sentences of a line follow it.
    """
    found = []
    for match in re.finditer(UNITS[unit], text or ""):
        for start, end in [(0, len(match[0])), *(sentence_spans(match[0]) if unit == "line" else [])]:
            plain = normalise(match[0][start:end])
            if plain.count(" ") + 1 >= min_words and plain:
                found.append((match.start() + start, match.start() + end, blake2b(plain.encode("utf-8", "replace"), digest_size=16).digest()))
    return found


def outermost(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that lie in no other one, in order. Spans are nested or apart."""
    found, reach = [], 0
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if end > reach:
            found.append((start, end))
            reach = end
    return found


def cut_spans(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without the given spans, which are sorted and don't overlap."""
    kept, at = [], 0
    for start, end in zip(starts, ends, strict=True):
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])


def repeated_units(docs: DataFrame, unit: str = "line", min_words: int = MIN_WORDS) -> DataFrame:
    """Units that an earlier place already has: doc_id, text_hash, and removed, an array of (start, end) in order."""

    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [unit_digests(t, unit, min_words) for t in texts]
            yield pd.DataFrame([[list(x) for x in zip(*f, strict=True)] or [[], [], []] for f in found], columns=["start", "end", "digest"])

    @F.pandas_udf("start array<long>, end array<long>")
    def outer(starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        found = [outermost(list(zip(s, e, strict=True))) for s, e in zip(starts, ends, strict=True)]
        return pd.DataFrame([[list(x) for x in zip(*f, strict=True)] for f in found], columns=["start", "end"])

    split = F.pandas_udf(digests, "start array<long>, end array<long>, digest array<binary>")
    each = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), split("text").alias("u"))
    each = each.select("doc_id", "text_hash", F.explode(F.arrays_zip("u.start", "u.end", "u.digest")).alias("u"))
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", F.col("u.start").alias("start"))
    units = durable(each.select("u.digest", place.alias("place"), "u.end"))
    first = units.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    first = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = units.withColumn("salt", F.pmod(F.xxhash64("place.text_hash", "place.start"), F.lit(SALTS)).cast("int"))
    again = salted.join(first, ["digest", "salt"]).where("place > first").select("place.*", "end")
    spans = again.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("s"))
    removed = spans.select("doc_id", "text_hash", outer("s.start", "s.end").alias("s"))
    return removed.select("doc_id", "text_hash", F.arrays_zip("s.start", "s.end").alias("removed"))


def remove_repeated_units(docs: DataFrame, unit: str = "line", min_words: int = MIN_WORDS) -> DataFrame:
    """Keep only the first occurrence of every line and sentence, or of every paragraph.

    Returns doc_id, text without the repeats, removed (array of start and end
    in the original text) and n_removed. Every row of ``docs`` comes back, also
    when nothing of its text is left; null texts stay null. Rows with equal id
    and text count as one document and get equal results.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or t is None else cut_spans(t, [x["start"] for x in r], [x["end"] for x in r]) for t, r in zip(texts, removed, strict=True)], dtype=object)

    spans = repeated_units(docs, unit, min_words).withColumnRenamed("doc_id", "of")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (rows["text_hash"] == spans["text_hash"]), "left")
    nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return joined.select(
        "doc_id", cut("text", "removed").alias("text"), F.coalesce("removed", nothing).alias("removed"), F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed")
    )
