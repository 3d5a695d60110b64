"""Winning landed row per key, and the change-detection hash.

The winner has the latest extraction, then the greatest last-updated text
(code-point order, NULL last), then the greatest source page, then the
greatest payload values in table order (NULL last), so the choice is total
and independent of input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.hashing import hash_input, record_hash
from clinlake.specs import ResourceSpec


def winner_order(spec: ResourceSpec) -> list[Column]:
    tail = [c for c in spec.payload_columns] + ["api_url_or_params", "ingestion_date"]
    if spec.is_fact:
        tail.append("patient_id")
    return [
        F.col("extraction_timestamp").desc_nulls_last(),
        F.col("resource_last_updated").desc_nulls_last(),
        F.col("source_page").desc_nulls_last(),
    ] + [F.col(c).desc_nulls_last() for c in tail]


def pick_winners(flat: DataFrame, spec: ResourceSpec, by: Sequence[str]) -> DataFrame:
    """Keep the winning row of each ``by`` group (a top-1 window that Spark
    plans with a partial group limit before the shuffle)."""
    w = Window.partitionBy(*by).orderBy(*winner_order(spec))
    return (
        flat.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_hash(flat: DataFrame, spec: ResourceSpec) -> DataFrame:
    return flat.withColumn("record_hash", record_hash(spec.tracked))


def _winner_columns(spec: ResourceSpec) -> list[str]:
    tail = [c for c in spec.payload_columns] + ["api_url_or_params", "ingestion_date"]
    if spec.is_fact:
        tail.append("patient_id")
    return ["extraction_timestamp", "resource_last_updated", "source_page"] + tail


def latest_rows(flat: DataFrame, spec: ResourceSpec) -> DataFrame:
    """The winning row per key over all extractions, plus ``rows_seen``.

    The maximum of a struct in winner order (NULL sorts lowest, so it loses
    every comparison, as NULLs-last descending requires) is an aggregate with
    map-side partial aggregation: a key landed a huge number of times is
    folded before the shuffle instead of being sorted in one task."""
    cols = _winner_columns(spec)
    best = flat.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.max(F.struct(*[F.col(c) for c in cols])).alias("_w"),
    )
    return best.select(spec.key, *[F.col(f"_w.{c}").alias(c) for c in cols], "rows_seen")


def latest_resource_rows(flat: DataFrame, spec: ResourceSpec) -> DataFrame:
    """Extraction, last-updated text and source page of the winning row per
    key, plus ``rows_seen``.

    Rows that tie on these three values differ in nothing that is returned, so
    ``flat`` needs no payload columns."""
    order = ["extraction_timestamp", "resource_last_updated", "source_page"]
    best = flat.groupBy(spec.key).agg(F.count(F.lit(1)).alias("rows_seen"), F.max(F.struct(*order)).alias("winner"))
    return best.select(
        F.lit(spec.resource).alias("resource_type"), F.col(spec.key).alias("resource_id"), "winner.*", "rows_seen"
    )


def record_hashes(flat: DataFrame, spec: ResourceSpec) -> DataFrame:
    winners = pick_winners(flat, spec, [spec.key])
    return winners.select(
        F.lit(spec.resource).alias("resource_type"),
        F.col(spec.key).alias("resource_id"),
        hash_input(spec.tracked).alias("hash_input"),
        record_hash(spec.tracked).alias("record_hash"),
    )
