"""Data-quality checks, each one conditional aggregate per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def silver_quality(history: DataFrame, table_name: str, key: str) -> DataFrame:
    """Total, current, historical and NULL-key versions, and keys with more
    than one current version."""
    totals = history.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(~F.col("is_current")).alias("historical_rows"),
        F.count_if(F.col(key).isNull()).alias("null_key_rows"),
    )
    dup = (
        history.filter(F.col("is_current"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("duplicate_current_keys"))
    )
    return _one_row(totals, dup, table_name)


def _one_row(totals: DataFrame, dup: DataFrame, table_name: str) -> DataFrame:
    # Both sides are single-row aggregates; a scalar subquery keeps the plan
    # free of any join.
    return totals.select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        "current_rows",
        "historical_rows",
        "null_key_rows",
        dup.scalar().alias("duplicate_current_keys"),
    )


def gold_quality(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, NULL-key rows, and distinct key values (NULL one value) that
    occur in more than one row."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_key_rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
    )


def history_integrity(history: DataFrame, table_name: str, key: str) -> DataFrame:
    """Checks that the versions of every key tile time: ordered by creation,
    each closed version ends where the next starts, only the last is current
    and open-ended, and every key has exactly one current version. All
    counts are 0 on a correct history."""
    from pyspark.sql import Window

    by_key = Window.partitionBy(key).orderBy("created_timestamp")
    following = F.lead("effective_start_date").over(by_key)
    versions = history.select(
        key,
        "is_current",
        "effective_end_date",
        following.alias("next_start"),
    )
    open_end = F.lit("9999-12-31").cast("date")
    per_version = versions.select(
        key,
        F.col("is_current"),
        (F.col("next_start").isNotNull() & (F.col("effective_end_date") < F.col("next_start"))).alias("gap"),
        (F.col("next_start").isNotNull() & (F.col("effective_end_date") > F.col("next_start"))).alias("overlap"),
        (F.col("next_start").isNotNull() & F.col("is_current")).alias("current_not_last"),
        (~F.col("is_current") & (F.col("effective_end_date") == open_end)).alias("closed_but_open"),
    )
    per_key = per_version.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("is_current").alias("current"),
        F.count_if("gap").alias("gaps"),
        F.count_if("overlap").alias("overlaps"),
        F.count_if("current_not_last").alias("current_not_last"),
        F.count_if("closed_but_open").alias("closed_but_open"),
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce(F.sum("gaps"), F.lit(0)).cast("bigint").alias("gaps"),
        F.coalesce(F.sum("overlaps"), F.lit(0)).cast("bigint").alias("overlaps"),
        F.coalesce(F.sum("current_not_last"), F.lit(0)).cast("bigint").alias("current_not_last"),
        F.coalesce(F.sum("closed_but_open"), F.lit(0)).cast("bigint").alias("closed_but_open"),
        F.count_if(F.col("current") == 0).alias("keys_without_current"),
        F.count_if(F.col("current") > 1).alias("keys_with_many_current"),
    )
