"""Tables kept in buckets by a hash of their key, so that a change rewrites few files.

A bucket has two sides. One holds its present rows, and a change is written to
the other. A small list of the present folders is replaced last: until then the
table is what it was, wherever a run stops. The folders are ordinary Parquet
partitions (``side``, ``bucket`` and a boolean column of the table), so readers
scan only those they need. A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.sources.tables import CODEC, clear_folders, completed_at, register, stored_files

LIST_SCHEMA = "buckets int, side int, bucket int, flag boolean"
#: A table gets more buckets once it should have this many times as many.
REGROW = 4


def buckets_for(rows: int, bucket_rows: int) -> int:
    """Number of buckets, a power of two, that hold about ``bucket_rows`` rows each."""
    return 1 << max(0, -(-rows // bucket_rows) - 1).bit_length()


class BucketTable:
    """Rows with ``schema`` at ``root``, in buckets by ``key`` and split by the boolean column ``flag``.

    An object reads the list of folders once, and again after it has written."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, flag: str):
        self.spark, self.root, self.schema, self.key, self.flag = spark, root, schema, key, flag
        self._known: list | None = None

    def _list_path(self) -> str | None:
        """The newest complete list of folders."""
        written = {path: completed_at(self.spark, path) for path in self._list_paths()}
        complete = [path for path, at in written.items() if at is not None]
        return max(complete, key=written.get, default=None)

    def _list_paths(self) -> list[str]:
        return [f"{self.root}/folders/{side}" for side in "ab"]

    def _folders(self) -> list:
        """Present folders, two for each bucket at most; of an empty table one row that only tells the number of buckets."""
        if self._known is None:
            path = self._list_path()
            self._known = self.spark.read.schema(LIST_SCHEMA).json(path).collect() if path else []
        return self._known

    def exists(self) -> bool:
        return bool(self._folders())

    def buckets(self) -> int:
        """Number of buckets; 0 if the table doesn't exist."""
        return max((row.buckets for row in self._folders()), default=0)

    def bucket_of(self, key: Column, buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def changed_buckets(self, rows: DataFrame) -> list[int]:
        """Buckets that the keys of ``rows`` belong to."""
        return [r[0] for r in rows.select(self.bucket_of(F.col(self.key), self.buckets())).distinct().collect()]

    def _path(self, side: int, bucket: int, flag: bool) -> str:
        return f"{self.root}/data/side={side}/bucket={bucket}/{self.flag}={str(flag).lower()}"

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets. Filters on the flag skip whole folders."""
        wanted = None if buckets is None else set(buckets)
        paths = [self._path(f.side, f.bucket, f.flag) for f in self._folders() if f.bucket is not None and (wanted is None or f.bucket in wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*paths)
        return stored.select(*self.schema.names)

    def replace(self, rows: DataFrame, buckets: Iterable[int] | None = None, count: int = 1) -> None:
        """Put ``rows`` in place of the whole table, in ``count`` buckets, or of what some buckets hold.

        ``rows`` may read the present table, and must hold every row that stays in these buckets.
        """
        present = [f for f in self._folders() if f.bucket is not None]
        if buckets is None:
            # Rows may move between buckets, so they go to sides that no present folder has: 0 and 1 alternate with 2 and 3.
            kept, side = [], F.lit(2 - (present[0].side & 2) if present else 0)
        else:
            count, buckets = self.buckets(), set(buckets)
            kept = [f for f in present if f.bucket not in buckets]
            even = [f.bucket for f in present if f.side % 2 == 0]
            pair = present[0].side & 2 if present else 0
            side = F.lit(pair) + F.col("bucket").isin(even).cast("int")
        placed = rows.select(*self.schema.names).withColumn("bucket", self.bucket_of(F.col(self.key), count)).withColumn("side", side)
        if count > 1:
            placed = placed.hint("rebalance", "bucket")
        written = Observation()
        folders = F.collect_set(F.struct(F.lit(count).alias("buckets"), "side", "bucket", F.col(self.flag).alias("flag")))
        (
            placed.observe(written, folders.alias("folders"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", CODEC)
            .partitionBy("side", "bucket", self.flag)
            .parquet(f"{self.root}/data")
        )
        self._write_list([*map(tuple, kept), *map(tuple, written.get["folders"])] or [(count, None, None, None)])

    def _write_list(self, folders: list[tuple]) -> None:
        path = next(path for path in self._list_paths() if path != self._list_path())
        self.spark.createDataFrame(folders, LIST_SCHEMA).coalesce(1).write.mode("overwrite").json(path)
        self._known = None

    def clear_superseded(self) -> None:
        """Overwrite every folder that is no longer part of the table with an empty one, where old rows must not survive."""
        listed = [self._path(f.side, f.bucket, f.flag).removeprefix(self.root) for f in self._folders() if f.bucket is not None]
        folder = F.regexp_extract("file_path", rf"(/data/side=[^/]*/bucket=[^/]*/{self.flag}=[^/]*)/[^/]*$", 1)
        superseded = stored_files(self.spark, f"{self.root}/data").where(~folder.isin(listed))
        clear_folders(superseded, StructType([f for f in self.schema.fields if f.name != self.flag]))

    def register(self, name: str) -> None:
        """Make the table known to the catalog under ``name``."""
        folders = [f"(side={f.side}, bucket={f.bucket}, {self.flag}={str(f.flag).lower()})" for f in self._folders() if f.bucket is not None]
        schema = StructType([f for f in self.schema.fields if f.name != self.flag]).add("side", "integer").add("bucket", "integer").add(self.flag, "boolean")
        register(self.spark, name, f"{self.root}/data", schema, ("side", "bucket", self.flag), folders)
