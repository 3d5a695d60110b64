"""The observation-state and ingestion-health streams equal their batch
equivalents, including after a restart from the checkpoint."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from clinlake.operators.flatten import flatten
from clinlake.operators.latest import latest_rows
from clinlake.specs import OBSERVATION
from clinlake.streaming.health import run_ingest_health
from clinlake.streaming.observations import (
    OUTPUT_COLUMNS,
    CurrentObservations,
    current_observations_stream,
    run_current_observations,
)


def _rows(df, cols):
    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v

    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in a scrambled row order, so late rows
    with older extractions arrive after newer ones."""
    scrambled = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    for i in range(parts):
        chunk = scrambled.filter(F.col("_part") == i).drop("_part")
        chunk.coalesce(1).write.parquet(f"{folder}/chunk-{i}")
        for name in os.listdir(f"{folder}/chunk-{i}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{folder}/chunk-{i}/{name}", f"{folder}/in/part-{i}.parquet")


def test_current_observations_stream_equals_batch(spark, odd):
    bronze = spark.read.parquet(f"{odd}/bronze_observation.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/in")
    _split_into_files(spark, bronze, folder, 3)
    stream = spark.readStream.schema(bronze.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    got = run_current_observations(spark, stream, f"{folder}/state")
    # A restart on the same checkpoint finds nothing new and keeps the state.
    again = run_current_observations(
        spark,
        spark.readStream.schema(bronze.schema).parquet(f"{folder}/in"),
        f"{folder}/state",
    )
    want = latest_rows(flatten(bronze, OBSERVATION), OBSERVATION)
    cols = list(OUTPUT_COLUMNS)
    assert _rows(got, cols) == _rows(want, cols)
    assert _rows(again, cols) == _rows(want, cols)


def test_observation_updates_are_folded_into_buckets(spark, odd):
    bronze = spark.read.parquet(f"{odd}/bronze_observation.parquet")
    updates = current_observations_stream(bronze)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    current = CurrentObservations(spark, folder, fold_every=3, bucket_rows=updates.count() // 3)
    parts = [updates.limit(0), *updates.randomSplit([1.0, 1.0, 1.0], seed=1)]
    for batch_id, part in enumerate(parts):
        current.take_batch(part, batch_id)
    assert current.folded_through() == 2
    want = _rows(latest_rows(flatten(bronze, OBSERVATION), OBSERVATION), list(OUTPUT_COLUMNS))
    assert _rows(current.read(), list(OUTPUT_COLUMNS)) == want
    # The state no longer needs the updates that were folded, and folding again changes nothing.
    files = current.read().inputFiles()
    assert {f.split("/updates/")[1].split("/")[0] for f in files if "/updates/" in f} == {"batch_id=3"}
    current.fold()
    current.take_batch(parts[3], 3)
    assert current.folded_through() == 3
    assert _rows(current.read(), list(OUTPUT_COLUMNS)) == want


def test_ingest_health_stream_equals_batch(spark, odd):
    log = spark.read.parquet(f"{odd}/ingest_log.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/in")
    _split_into_files(spark, log, folder, 2)
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    got = run_ingest_health(spark, stream, f"{folder}/health")
    host = F.regexp_extract("api_url_or_params", "://([^/]*)", 1)
    last = F.max(F.struct("execution_timestamp", (F.col("status") == "FAILED").alias("f"), "status"))
    want = log.groupBy(host.alias("host"), "resource_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
        F.sum("records_written").alias("records_written"),
        F.max("ingestion_date").alias("last_run_date"),
        last.getField("status").alias("last_status"),
    )
    assert _rows(got, want.columns) == _rows(want, want.columns)
