"""Physical layout of one lake: every table is a parquet folder under the
lake root, registered in a catalog schema that belongs to this lake alone.

Bronze tables are partitioned by ``ingestion_date`` so that an incremental
silver run reads one partition. Histories are kept in buckets by key, so that a
run rewrites only the buckets it changes, and split by ``is_current``, so that
gold reads only current versions.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from clinlake.sources.buckets import BucketTable
from clinlake.sources.tables import (
    MissingTableError,
    path_exists,
    register,
    remove_own_path,
    stored_schema,
)
from clinlake.specs import BRONZE_SCHEMA, ResourceSpec

BRONZE_PARTITIONS = ("ingestion_date",)


#: Landed rows for each bucket of a history, about.
BUCKET_ROWS = 5_000_000


class Lake:
    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS):
        self.bucket_rows = bucket_rows
        self.spark = spark
        self.root = root.rstrip("/")
        self._run_id = uuid.uuid4().hex[:12]
        self._scratch: list[str] = []
        self.schema = "lake_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]

    def table(self, name: str) -> str:
        """Catalog name of a table or view of this lake."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.schema}")
        return f"{self.schema}.{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def archive_root(self) -> str:
        return self.path("raw_archive")

    @property
    def stream_archive_root(self) -> str:
        """Pages that arrived as a stream, also partitioned by micro-batch."""
        return self.path("page_stream/raw_archive")

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, partition_by=(), hint=None) -> DataFrame:
        """Read a lake table by path; partition columns are typed as in
        ``hint`` rather than inferred from folder names."""
        if not self.exists(name):
            raise MissingTableError(f"table {name} not found at {self.path(name)}")
        if not partition_by:
            return self.spark.read.parquet(self.path(name))
        schema = stored_schema(self.spark, self.path(name), partition_by, hint)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def read_bronze(self, name: str) -> DataFrame:
        return self.read(name, BRONZE_PARTITIONS, BRONZE_SCHEMA)

    def register(self, name: str, schema, partition_by=(), path: str | None = None) -> None:
        register(self.spark, self.table(name), path or self.path(name), schema, partition_by)

    # Histories -----------------------------------------------------------

    def history_table(self, spec: ResourceSpec) -> BucketTable:
        return BucketTable(self.spark, self.path(spec.silver_table), spec.history_schema, spec.key, "is_current")

    def history(self, spec: ResourceSpec) -> DataFrame | None:
        """The stored history of ``spec``, columns in table order, or None
        when there is none yet."""
        table = self.history_table(spec)
        return table.read() if table.exists() else None

    def require_history(self, spec: ResourceSpec) -> DataFrame:
        history = self.history(spec)
        if history is None:
            raise MissingTableError(
                f"silver input {spec.silver_table} not found at {self.path(spec.silver_table)}"
            )
        return history

    # Scratch folders made by this run -------------------------------------

    def new_run_id(self) -> str:
        return uuid.uuid4().hex[:12]

    def scratch(self, label: str) -> str:
        path = f"{self.root}/_scratch/{self._run_id}/{label}-{self.new_run_id()}"
        self._scratch.append(path)
        return path

    def drop_scratch(self, path: str) -> None:
        if path in self._scratch:
            remove_own_path(self.spark, path)
            self._scratch.remove(path)
