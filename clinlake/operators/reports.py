"""Reports over gold, bronze and the ingestion log. Top-k reports break ties
by their key or group columns so that results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_patients(summary: DataFrame, n: int = 20) -> DataFrame:
    return (
        summary.orderBy(F.col("total_encounters").desc(), F.col("patient_id").asc_nulls_last())
        .limit(n)
        .select(
            "patient_id",
            "patient_full_name",
            "patient_gender",
            "patient_age",
            "total_encounters",
            "total_observations",
            "total_conditions",
            "first_encounter_date",
            "last_encounter_date",
        )
    )


def _top_groups(df: DataFrame, groups: Sequence[str], count_name: str, n: int | None) -> DataFrame:
    counted = df.groupBy(*groups).agg(F.count(F.lit(1)).alias(count_name))
    ordered = counted.orderBy(
        F.col(count_name).desc(), *[F.col(g).asc_nulls_last() for g in groups]
    )
    return ordered.limit(n) if n is not None else ordered


def top_observations(observations: DataFrame, n: int = 20) -> DataFrame:
    return _top_groups(
        observations, ["observation_code", "observation_display"], "observation_count", n
    )


def top_conditions(conditions: DataFrame, n: int = 20) -> DataFrame:
    return _top_groups(
        conditions,
        ["condition_code", "condition_display", "condition_clinical_status"],
        "condition_count",
        n,
    )


def encounter_mix(encounters: DataFrame) -> DataFrame:
    """Encounters by status and class, largest first, no limit."""
    return _top_groups(encounters, ["encounter_status", "encounter_class"], "encounter_count", None)


def recent_bronze(bronze: DataFrame, n: int = 20) -> DataFrame:
    return (
        bronze.orderBy(
            F.col("extraction_timestamp").desc_nulls_last(),
            F.col("resource_id").asc_nulls_last(),
            F.col("source_page").asc_nulls_last(),
        )
        .limit(n)
        .select("resource_id", "resource_type", "extraction_timestamp", "ingestion_date", "source_page")
    )


def bronze_duplicates(bronze: DataFrame, table_name: str, n: int = 20) -> DataFrame:
    """Resource ids landed more than once, most often first."""
    counted = bronze.groupBy("resource_id").agg(F.count(F.lit(1)).alias("record_count"))
    return (
        counted.filter(F.col("record_count") > 1)
        .orderBy(F.col("record_count").desc(), F.col("resource_id").asc_nulls_last())
        .limit(n)
        .select(F.lit(table_name).alias("table_name"), "resource_id", "record_count")
    )


def execution_history(log: DataFrame) -> DataFrame:
    return log.orderBy(F.col("execution_timestamp").desc_nulls_last())


def latest_execution(log: DataFrame) -> DataFrame:
    """Log rows written at the table's latest execution timestamp."""
    latest = log.select(F.max("execution_timestamp")).scalar()
    return log.filter(F.col("execution_timestamp") == latest).select(
        "resource_name", "records_read", "records_written", "pages_read", "status"
    )


def preview(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Any ``n`` rows of the chosen columns."""
    return df.select(*columns).limit(n)


def history_preview(history: DataFrame, n: int = 20) -> DataFrame:
    return (
        history.orderBy(
            F.col("patient_id").asc_nulls_last(),
            F.col("effective_start_date").asc_nulls_last(),
            F.col("created_timestamp").asc_nulls_last(),
        )
        .limit(n)
        .select(
            "patient_id",
            "patient_full_name",
            "patient_gender",
            "patient_birth_date",
            "record_hash",
            "effective_start_date",
            "effective_end_date",
            "is_current",
            "created_timestamp",
        )
    )
