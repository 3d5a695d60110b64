"""Find secrets in texts by fixed rules and by how badly a tokenizer compresses them.

Three kinds have rules: assignments such as ``password = ...``, access key ids
and long hexadecimal strings. Further strings are judged by a vocabulary that was
learned from ordinary text: words, names and paths take few tokens, random
characters take one for every character or two. Strings that are known to look
random without being secret, such as digests, UUIDs, times and compound names,
are left out first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tokens import encoding, read_vocabulary

#: The kinds with fixed rules, in the order of reports. Shorter values or keys are no secrets.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE = 8
KINDS = ("assign", "access", "hex", "random")

#: Strings that the tokenizer judges, and the characters per token below which they count as random.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
RANDOM_RATIO = 2.0
#: Digests of 128 to 512 bits, UUIDs, numbers, dates and times.
KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9TZ/+=_-]+)", re.IGNORECASE)
#: Words, or words and short parts joined by separators.
NAME = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[A-Za-z0-9]{1,4})(?:[+/_=-]+|$))+")

SPANS = "array<struct<kind:string,start:long,end:long>>"
Span = tuple[str, int, int]


def rule_spans(text: str) -> list[Span]:
    """Spans of the kinds with rules, by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def looks_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    if KNOWN.fullmatch(string) or NAME.fullmatch(string):
        return False
    return len(string) < RANDOM_RATIO * len(vocabulary.encode_ordinary(string))


def random_spans(text: str, rules: list[Span], vocabulary: tiktoken.Encoding) -> list[Span]:
    """Random strings that touch no span of a rule."""
    found, behind = [], iter(sorted((end, start) for _, start, end in rules))
    end, start = next(behind, (len(text) + 1, len(text) + 1))
    for match in STRING.finditer(text):
        while end <= match.start():
            end, start = next(behind, (len(text) + 1, len(text) + 1))
        if match.end() <= start and looks_random(match[0], vocabulary):
            found.append(("random", *match.span()))
    return found


def find_secrets(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Spans of secrets in every row of ``docs``.

    Returns doc_id, rules (spans of kinds assign, access and hex, which may
    overlap) and added (spans of kind random, which touch no other), each by
    start. Offsets are in code points, end exclusive. Null and empty texts have
    none. Repeated rows are each returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, tokenizer_file))

    @F.pandas_udf(f"rules {SPANS}, added {SPANS}")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = encoding(shared.value)
        named = lambda spans: [dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans]
        for texts in batches:
            rules = [rule_spans(text or "") for text in texts]
            added = [random_spans(text or "", spans, vocabulary) for text, spans in zip(texts, rules, strict=True)]
            yield pd.DataFrame({"rules": [named(s) for s in rules], "added": [named(s) for s in added]})

    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.*")


def all_spans(rules: Column, added: Column) -> Column:
    """Spans of both columns by start. Added ones touch no others, so the order within each stays."""
    return F.array_sort(F.concat(rules, added), lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(_rank(a) - _rank(b)))


def _rank(span: Column) -> Column:
    return F.array_position(F.lit(list(KINDS)), span["kind"]).cast("int")
