"""Checks and maintenance over the append-only bronze tables and the
ingestion log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.json import json_paths
from clinlake.functions.temporal import parse_instant
from clinlake.functions.text import url_host
from clinlake.specs import BRONZE_SCHEMA


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_log_reconciliation(log: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Logged written counts against rows actually landed, per server host,
    resource type and run date. ``bronze`` maps resource name -> table."""
    logged = log.groupBy(
        url_host(F.col("api_url_or_params")).alias("host"),
        "resource_name",
        "ingestion_date",
    ).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sum("records_written").cast("bigint").alias("logged_written"),
        F.count_if(F.col("status") == "FAILED").alias("failed_rows"),
    )
    landed = _union_all(
        [
            table.groupBy(
                url_host(F.col("api_url_or_params")).alias("host"), "ingestion_date"
            )
            .agg(F.count(F.lit(1)).alias("landed_rows"))
            .withColumn("resource_name", F.lit(resource))
            for resource, table in bronze.items()
        ]
    )
    key = ["host", "resource_name", "ingestion_date"]
    joined = logged.join(landed, key, "full_outer").fillna(
        0, ["log_rows", "logged_written", "failed_rows", "landed_rows"]
    )
    return joined.select(
        *key,
        "log_rows",
        "logged_written",
        "failed_rows",
        "landed_rows",
        (F.col("landed_rows") - F.col("logged_written")).alias("difference"),
    )


def _last_updated(bronze: DataFrame) -> DataFrame:
    lu = json_paths(F.col("resource_json"), {"lu": ("meta", "lastUpdated")})["lu"]
    return bronze.withColumn("last_updated", lu)


def lookback_overlap(bronze: DataFrame, table_name: str) -> DataFrame:
    """Per extraction: rows landed, distinct versions (id, lastUpdated text)
    and how many of them no earlier extraction had landed."""
    counted = (
        _last_updated(bronze)
        .groupBy("resource_id", "last_updated", "extraction_timestamp")
        .agg(F.count(F.lit(1)).alias("landed_rows"))
    )
    first = F.min("extraction_timestamp").over(Window.partitionBy("resource_id", "last_updated"))
    is_version = F.col("resource_id").isNotNull() & F.col("extraction_timestamp").isNotNull()
    out = (
        counted.withColumn("is_first", F.col("extraction_timestamp") == first)
        .groupBy("extraction_timestamp")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.count_if(is_version).alias("distinct_versions"),
            F.count_if(is_version & F.col("is_first")).alias("first_seen"),
        )
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "extraction_timestamp",
        "landed_rows",
        "distinct_versions",
        "first_seen",
        (F.col("distinct_versions") - F.col("first_seen")).alias("seen_before"),
    )


def stale_extractions(flat: DataFrame, key: str, resource_type: str) -> DataFrame:
    """Landed rows whose last-updated instant is older than one an earlier
    extraction already landed for the same key."""
    instants = flat.select(
        F.col(key).alias("resource_id"),
        "extraction_timestamp",
        parse_instant(F.col("resource_last_updated")).alias("lu"),
    ).filter(F.col("lu").isNotNull())
    per_ext = instants.groupBy("resource_id", "extraction_timestamp").agg(
        F.min("lu").alias("min_lu"), F.max("lu").alias("max_lu")
    )
    earlier = (
        Window.partitionBy("resource_id")
        .orderBy("extraction_timestamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev = per_ext.withColumn("previous_max", F.max("max_lu").over(earlier))
    return with_prev.filter(F.col("previous_max") > F.col("min_lu")).select(
        F.lit(resource_type).alias("resource_type"),
        "resource_id",
        "extraction_timestamp",
        F.col("min_lu").alias("landed_last_updated"),
        "previous_max",
    )


def exact_dedup(bronze: DataFrame, table_name: str) -> DataFrame:
    """One row per distinct combination of the seven bronze columns, with the
    number of copies; rows that differ in any column all stay."""
    cols = [f.name for f in BRONZE_SCHEMA.fields]
    return bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit(table_name).alias("table_name"), *cols, "copies"
    )


def patient_fact_load(flat_facts: Mapping[str, DataFrame], n: int = 20) -> DataFrame:
    """Landed fact rows per patient across the fact tables, ranked, with each
    patient's share of all counted rows. ``flat_facts`` maps an output column
    prefix ('encounter', 'observation', 'condition') to flattened rows."""
    names = list(flat_facts)
    tagged = _union_all(
        [
            df.select(
                "patient_id",
                *[F.lit(1 if other == name else 0).alias(f"{other}_rows") for other in names],
            )
            for name, df in flat_facts.items()
        ]
    ).filter(F.col("patient_id").isNotNull())
    per_patient = tagged.groupBy("patient_id").agg(
        *[F.sum(f"{name}_rows").cast("bigint").alias(f"{name}_rows") for name in names]
    )
    total = sum((F.col(f"{name}_rows") for name in names[1:]), F.col(f"{names[0]}_rows"))
    per_patient = per_patient.withColumn("total_rows", total.cast("bigint"))
    grand_total = per_patient.select(F.sum("total_rows")).scalar()
    return (
        per_patient.orderBy(F.col("total_rows").desc(), F.col("patient_id").asc())
        .limit(n)
        .select(
            "patient_id",
            *[f"{name}_rows" for name in names],
            "total_rows",
            (F.col("total_rows") / grand_total).alias("share"),
        )
    )


def partition_profile(bronze: DataFrame, table_name: str) -> DataFrame:
    """Rows, characters of JSON and distinct ids of each ingestion date, to
    size partitions and shuffles."""
    return bronze.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.length("resource_json")).cast("bigint").alias("json_chars"),
        F.count_distinct("resource_id").alias("resource_ids"),
    ).select(F.lit(table_name).alias("table_name"), "ingestion_date", "row_count", "json_chars", "resource_ids")
