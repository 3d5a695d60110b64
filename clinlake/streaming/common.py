"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.sources.tables import is_folder, landed_path, read_landed

#: Size of the files that one micro-batch takes, about.
BATCH_BYTES = 1 << 30


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the parquet files of one landed table, oldest first, with the
    schema of the table's current files. The table is one file or a folder of files."""
    path = landed_path(folder, name)
    schema = read_landed(spark, folder, name).schema
    files = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if is_folder(spark, path):
        return files.parquet(path)
    # Only folders can be streamed, so a file is picked out of its folder.
    return files.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write one micro-batch's output as its own partition; a replay of the
    same batch overwrites it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; the checkpoint lets the
    next start resume exactly after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
