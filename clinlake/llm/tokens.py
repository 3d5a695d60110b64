"""Token ids and token counts of whole texts under a byte-level BPE vocabulary.

The vocabulary comes from a tokenizer's JSON file and is run by the tiktoken
library, which gives the same ids several times faster.

Such a tokenizer never joins a space to the word before it, so a text falls
into pieces that begin at its single spaces and encode on their own. To count
tokens, pieces are looked up in a broadcast table of frequent pieces, then in a
cache that each Python worker keeps; only new pieces are encoded. Texts in
which a space touches other white space are encoded whole, because there the
split could differ. No piece is shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents whose pieces fill the broadcast table, and the size of that table. Neither affects results.
SAMPLE_ROWS = 2000
FREQUENT_PIECES = 20_000
#: Pieces that one worker keeps before it starts afresh.
CACHE_PIECES = 500_000
#: Texts whose new pieces are encoded together.
GROUP = 100

#: How byte-level BPE splits a text before it merges bytes, with no backtracking into a run.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def encoding(content: str) -> tiktoken.Encoding:
    """The encoding of a tokenizer file's content, built once per process."""
    spec = json.loads(content)
    if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
        raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {bytes(letters[x] for x in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def read_vocabulary(spark, path: str) -> str:
    """Content of a tokenizer file; a path with a scheme is read through Spark."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(tokenizer: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids (uint32) of a whole text. Strings of special tokens inside it count as these tokens."""
    return tokenizer.encode_to_numpy(text or "", allowed_special="all")


class TokenCounter:
    """Counts tokens piece by piece with a table of frequent pieces and a cache of others."""

    def __init__(self, content: str, frequent: dict[str, int] | None = None):
        self.tokenizer = tokens = encoding(content)
        self.frequent = frequent or {}
        self.cached: dict[str, int] = {}
        self.leads = np.array([tokens.decode_single_token_bytes(i)[:1] == b" " for i in range(tokens.n_vocab)])

    def lengths(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece with the space before it.

        They are encoded in one go. Only a piece's first token begins with a space, which tells them apart.
        """
        ids = token_ids(self.tokenizer, "".join(" " + p for p in pieces))
        return np.diff(np.flatnonzero(self.leads[ids]), append=len(ids)).tolist()

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; null counts as empty."""
        return [n for at in range(0, len(texts), GROUP) for n in self._group([t or "" for t in texts[at : at + GROUP]])]

    def _group(self, texts: list[str]) -> list[int]:
        sums, rare, fresh = [], [], set()
        for text in texts:
            head, *rest = text.split(" ")
            found = list(map(self.frequent.get, rest))
            missed = [p for p, n in zip(rest, found, strict=True) if n is None]
            sums.append(len(token_ids(self.tokenizer, head)) + sum(filter(None, found)))
            rare.append(missed)
            fresh.update(p for p in missed if p not in self.cached)
        # A space that touches other white space leaves an empty piece, or one with white space at an end.
        plain = [p for p in fresh if p and not p[0].isspace() and not p[-1].isspace()]
        odd = fresh.difference(plain)
        if len(self.cached) > CACHE_PIECES:
            self.cached = {p: self.cached[p] for missed in rare for p in missed if p in self.cached}
        self.cached.update(zip(plain, self.lengths(plain), strict=True))
        return [
            len(token_ids(self.tokenizer, text)) if text[:1].isspace() or (odd and not odd.isdisjoint(missed)) else n + sum(map(self.cached.__getitem__, missed))
            for text, n, missed in zip(texts, sums, rare, strict=True)
        ]


def frequent_pieces(docs: DataFrame, content: str, sample_rows: int = SAMPLE_ROWS) -> dict[str, int]:
    """Token counts of the most frequent pieces in some documents, at most ``FREQUENT_PIECES`` of them."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(p for p in (text or "").split(" ")[1:] if p and len(p) < 50 and p == p.strip())
        yield pd.DataFrame(seen.most_common(FREQUENT_PIECES), columns=["piece", "n"])

    sample = docs.select("text").limit(sample_rows).mapInPandas(tally, "piece string, n long")
    top = sample.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT_PIECES)
    pieces = [r.piece for r in top.collect()]
    return dict(zip(pieces, TokenCounter(content).lengths(pieces), strict=True))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens and whether the tokens exceed ``limit``.

    Counts are those of the tokenizer without begin, end or added special
    tokens. Null and empty texts have 0 tokens. Repeated rows are each counted.
    """
    spark = docs.sparkSession
    content = read_vocabulary(spark, tokenizer_file)
    shared = spark.sparkContext.broadcast((content, frequent_pieces(docs, content)))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        content, frequent = shared.value
        counter = TokenCounter(content, frequent)
        for texts in batches:
            yield pd.Series(counter.count(list(texts)), dtype="int64")

    n_tokens = F.pandas_udf(count, "long")
    found = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
