"""Ingestion health per server and resource type from the execution log read
as a stream: runs, failures, rows written, last run date and last status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import url_host
from clinlake.streaming.common import run_until_caught_up


def health_stream(log_stream: DataFrame) -> DataFrame:
    failed = F.col("status") == "FAILED"
    # Latest execution wins; at equal timestamps FAILED sorts last, so wins.
    last = F.max(F.struct(F.col("execution_timestamp"), failed.alias("failed"), F.col("status")))
    return log_stream.groupBy(
        url_host(F.col("api_url_or_params")).alias("host"), "resource_name"
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failed_runs"),
        F.sum("records_written").cast("bigint").alias("records_written"),
        F.max("ingestion_date").alias("last_run_date"),
        last.getField("status").alias("last_status"),
    )


def run_ingest_health(spark: SparkSession, log_stream: DataFrame, root: str) -> DataFrame:
    """Keep the health table up to date with everything logged so far. The
    aggregate is small (servers x resource types), so each micro-batch
    rewrites the whole snapshot from the checkpointed state."""
    snapshot = f"{root}/snapshot"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot)

    writer = health_stream(log_stream).writeStream.outputMode("complete").foreachBatch(sink)
    run_until_caught_up(writer, f"{root}/checkpoint")
    return spark.read.parquet(snapshot)
