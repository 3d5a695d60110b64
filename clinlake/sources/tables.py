"""Table I/O for landed inputs and lake tables.

Landed inputs are parquet datasets named ``<folder>/<name>.parquet``; lake
tables are parquet folders registered in the session catalog with an explicit
location, so a new session finds existing history instead of mistaking it for
a first load.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


PARTITIONS_PER_STATEMENT = 500
#: Daily runs write whole tables anew, so they are packed tightly.
CODEC = "zstd"


class MissingTableError(RuntimeError):
    """An input table the job needs does not exist."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed input table; a missing one raises an error naming it."""
    path = landed_path(folder, name)
    if not path_exists(spark, path):
        raise MissingTableError(f"input table {name} not found at {path}")
    return spark.read.parquet(path)


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and modification time of every file of a table. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")


def clear_folders(files: DataFrame, schema: StructType) -> None:
    """Overwrite every folder that holds one of the ``files`` (file_path) with an empty table."""
    folders = files.select(F.regexp_extract("file_path", "^(.*)/[^/]*$", 1)).distinct().collect()
    for (folder,) in folders:
        files.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(unquote(folder))


def completed_at(spark: SparkSession, path: str) -> int | None:
    """When the last write to a folder was completed, in milliseconds; None if it never was."""
    fs, marker = _fs_path(spark, f"{path}/_SUCCESS")
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _schema_path(path: str) -> str:
    return f"{path}.schema"


def keep_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Keep the schema of a table beside it, as a table without rows."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(_schema_path(path))


def stored_schema(
    spark: SparkSession, path: str, partition_by: Iterable[str], hint: StructType
) -> StructType:
    """Schema of a parquet folder with its partition columns last, typed as in ``hint``.

    It is kept beside the folder. Only where it isn't yet, the columns of all
    files are merged."""
    if completed_at(spark, _schema_path(path)) is not None:
        return spark.read.parquet(_schema_path(path)).schema
    partition_by = list(partition_by)
    files = spark.read.option("mergeSchema", "true").parquet(path).schema
    data = [f for f in files.fields if f.name not in partition_by]
    return StructType(data + [hint[p] for p in partition_by])


def register(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Iterable[str] = (),
    partitions: Iterable[str] | None = None,
) -> None:
    """(Re-)register a parquet folder under ``name`` (``schema.table``) in the
    session catalog with explicit columns. The table has the given
    ``partitions``, such as ``(day='2025-01-06')``, by default all in the folder."""
    partition_by = list(partition_by)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
    spark.sql(f"CREATE TABLE {_quoted(name)} ({columns}) USING parquet{parts} LOCATION '{path}'")
    if partitions is not None:
        for some in batched(partitions, PARTITIONS_PER_STATEMENT):
            spark.sql(f"ALTER TABLE {_quoted(name)} ADD " + " ".join(f"PARTITION {p}" for p in some))
    elif partition_by:
        spark.sql(f"ALTER TABLE {_quoted(name)} RECOVER PARTITIONS")


def append_evolving(
    spark: SparkSession,
    batch: DataFrame,
    name: str,
    path: str,
    partition_by: Iterable[str] = (),
) -> None:
    """Append ``batch`` to the table, creating it when absent and adding the
    batch's new columns to the table before appending. Nothing is
    deduplicated. Columns the batch lacks are written as NULL."""
    partition_by = list(partition_by)
    ordered = batch.select(
        *[c for c in batch.columns if c not in partition_by], *partition_by
    )
    if not path_exists(spark, path):
        keep_schema(spark, path, ordered.schema)
        ordered.write.partitionBy(*partition_by).mode("append").parquet(path)
        register(spark, name, path, ordered.schema, partition_by)
        return
    stored = stored_schema(spark, path, partition_by, ordered.schema)
    added = [f for f in ordered.schema.fields if f.name not in stored.names]
    if added:
        data = [f for f in stored.fields if f.name not in partition_by]
        stored = StructType([*data, *added, *[stored[p] for p in partition_by]])
        keep_schema(spark, path, stored)
    # A new application's catalog doesn't know the table yet. Inserting adds the batch's partitions to it.
    if not spark.catalog.tableExists(name) or spark.table(name).schema.names != stored.names:
        register(spark, name, path, stored, partition_by)
    aligned = ordered.select(
        *[(F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.fields]
    )
    aligned.write.mode("append").insertInto(name)


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Iterable[str] = (),
) -> DataFrame:
    """Replace data and schema of a table; returns the table as written."""
    partition_by = list(partition_by)
    ordered = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
    ordered.write.mode("overwrite").option("compression", CODEC).partitionBy(*partition_by).parquet(path)
    register(spark, name, path, ordered.schema, partition_by)
    return spark.table(name)


def table_inventory(spark: SparkSession, folder: str, names: Iterable[str]) -> DataFrame:
    """Existence and row count of each named landed table; a missing table is
    reported with ``present`` false and a NULL count, never raised."""
    parts = []
    for name in names:
        path = landed_path(folder, name)
        if path_exists(spark, path):
            parts.append(
                spark.read.parquet(path).agg(
                    F.lit(name).alias("table_name"),
                    F.lit(True).alias("present"),
                    F.count(F.lit(1)).alias("row_count"),
                )
            )
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(False).alias("present"),
                    F.lit(None).cast("bigint").alias("row_count"),
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
