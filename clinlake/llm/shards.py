"""Shards of near-equal bytes, cut from one ordering of the documents.

Documents are ordered by a hash of their text, so copies lie side by side.
Ranges of that order come from quantiles of a sample in which a document's
chance grows with its size. A range that still has too many rows, such as one of
many tiny texts, is subdivided at quantiles of its own keys. Exact sizes of the
ranges, then of the documents within each, place every document on a line of bytes
that is cut into equal shards. A text whose copies hold more than a range is
subdivided by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.text import durable

#: Documents per range, twice as many at most, and the number of ranges at most.
RANGE_ROWS = 200_000
MAX_RANGES = 50_000
#: Sampled keys per range.
SAMPLES = 40
#: Copies of a text stay in one shard up to this share of a shard's bytes.
TOLERANCE = 0.002
#: Low bits of a key, which tell copies of a text apart.
ID_BITS = 24


def splitters(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Boundaries between ranges at the quantiles of sampled keys.

    A boundary moves to the first copy of its text, unless several boundaries fall into that text.
    """
    if not len(keys) or ranges < 2:
        return np.empty(0, np.int64)
    found = np.unique(np.sort(keys)[np.linspace(0, len(keys), ranges + 1).astype(int)[1:-1]])
    texts, n = np.unique(found >> ID_BITS, return_counts=True)
    alone = np.isin(found >> ID_BITS, texts[n == 1])
    return np.unique(np.where(alone, found >> ID_BITS << ID_BITS, found))


def whole_texts(bounds: np.ndarray) -> np.ndarray:
    """Add both ends of every text that a boundary divides, so that its ranges hold nothing else."""
    texts = divided_texts(bounds)
    return np.unique(np.concatenate([bounds, texts << ID_BITS, (texts + 1) << ID_BITS]))


def divided_texts(bounds: np.ndarray) -> np.ndarray:
    return np.unique(bounds[bounds % (1 << ID_BITS) != 0] >> ID_BITS)


def _drawn(chance: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64("key", F.lit(f"draw {salt}")), F.lit(1 << 30)) / F.lit(float(1 << 30)) < chance


def _in_ranges(rows: DataFrame, bounds: np.ndarray) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(bounds)

    @F.pandas_udf("int")
    def range_of(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for k in keys:
            yield pd.Series(np.searchsorted(shared.value, k.to_numpy(np.int64), side="right"))

    return rows.withColumn("range", range_of("key"))


def divide(rows: DataFrame, bounds: np.ndarray, most: int) -> tuple[DataFrame, np.ndarray, pd.DataFrame]:
    """Put rows into ranges of keys, subdividing those with more than twice ``most`` rows.

    Returns the rows with their range, the boundaries, and bytes and rows per range.
    Only repeats of one row, which share a key, can exceed the limit.
    """
    bounds, salt = whole_texts(bounds), 0
    while True:
        ranged = _in_ranges(rows, bounds)
        sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
        sizes = sizes.astype("int64").sort_values("range", ignore_index=True)  # a few times MAX_RANGES rows at most
        full = sizes[sizes["rows"] > 2 * most]
        parts = dict(zip(full["range"].tolist(), (-(-full["rows"] // most)).tolist(), strict=True))
        if not parts:
            return ranged, bounds, sizes
        salt += 1
        chances = [(k, min(1.0, SAMPLES * parts[k] / n)) for k, n in zip(full["range"].tolist(), full["rows"].tolist(), strict=True)]
        chosen = F.broadcast(rows.sparkSession.createDataFrame(chances, "range int, chance double"))
        sample = ranged.join(chosen, "range").where(_drawn(F.col("chance"), salt)).select("range", "key").toPandas()
        more = [splitters(own["key"].to_numpy(np.int64), parts[k]) for k, own in sample.groupby("range")]
        finer = whole_texts(np.unique(np.concatenate([bounds, *more])))
        if len(finer) == len(bounds):
            return ranged, bounds, sizes
        bounds = finer


def _offsets(bounds: np.ndarray, sizes: pd.DataFrame) -> pd.DataFrame:
    """Bytes and rows before each range and, where a text fills several ranges, where it starts and its bytes (else -1)."""
    lower = np.concatenate([[-1], bounds])[sizes["range"]] >> ID_BITS
    found = pd.DataFrame({
        "range": sizes["range"],
        "bytes_before": sizes["bytes"].cumsum() - sizes["bytes"],
        "rows_before": sizes["rows"].cumsum() - sizes["rows"],
    })
    divided = np.isin(lower, divided_texts(bounds))
    found["whole_start"] = found.groupby(lower)["bytes_before"].transform("min").where(divided, -1)
    found["whole_bytes"] = sizes.groupby(lower)["bytes"].transform("sum").where(divided, -1)
    return found.astype("int64")


def assign_shards(docs: DataFrame, shards: int = 8, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Give every row of ``docs`` a shard from 0 and a gapless slot in it.

    Returns doc_id, size (UTF-8 bytes plus 1; null texts count as empty),
    text_crc32, shard and slot. Shard sizes differ by one document or
    ``TOLERANCE`` at most. Copies of a text share a shard unless they are larger
    than that. Repeated rows each take a slot.
    """
    text = F.coalesce("text", F.lit(""))
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), ID_BITS + 1), ID_BITS)
    low = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
    rows = durable(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), high.bitwiseOR(low).alias("key")
    ))
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MAX_RANGES, max(shards, -(-n // range_rows)))
    chance = F.col("size") * F.lit(ranges * SAMPLES / max(total, 1))
    sample = rows.where(_drawn(chance, 0)).select("key").limit(4 * ranges * SAMPLES).toPandas()["key"].to_numpy(np.int64)
    ranged, bounds, sizes = divide(rows, splitters(sample, ranges), max(range_rows, -(-n // MAX_RANGES)))
    schema = "range long, bytes_before long, rows_before long, whole_start long, whole_bytes long"
    offsets = docs.sparkSession.createDataFrame(_offsets(bounds, sizes), schema)
    within = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    one_text = Window.partitionBy("range", "text_key")
    placed = (
        ranged.join(F.broadcast(offsets), "range")  # one row per range
        .withColumn("start", F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(within))
        .withColumn("text_key", F.shiftright("key", ID_BITS))
        .withColumn("text_start", F.when(F.col("whole_bytes") < 0, F.min("start").over(one_text)).otherwise(F.col("whole_start")))
        .withColumn("text_bytes", F.when(F.col("whole_bytes") < 0, F.sum("size").over(one_text)).otherwise(F.col("whole_bytes")))
    )
    together = F.col("text_bytes") <= F.lit(TOLERANCE * total / shards)
    at = F.when(together, F.col("text_start")).otherwise(F.col("start"))
    cut = placed.withColumn("shard", F.least(F.floor(at * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
    cut = durable(cut.select("doc_id", "size", "text_crc32", "shard", "place"))
    first = cut.groupBy("shard").agg(F.min("place").alias("first"))
    return cut.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
