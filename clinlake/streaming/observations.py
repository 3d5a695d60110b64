"""Current flattened state of every observation, from landed rows read as a
stream in their stored order.

The state is a streaming aggregation keyed by observation id holding the
maximum of the winner ordering (latest extraction, greatest last-updated
text, source page, payload), so a late row with an older extraction never
displaces a newer winner. Updated keys are written per micro-batch; since a
key's value only grows, the current state is the maximum over its updates.

After some batches their updates are folded into a table kept in buckets by key,
which rewrites only the buckets they touch. The current state is that table and the
few updates since, however many batches there were. Folding twice changes nothing,
so a run may stop anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.operators.flatten import flatten
from clinlake.plans.lake import BUCKET_ROWS
from clinlake.sources.buckets import REGROW, BucketTable, buckets_for
from clinlake.sources.tables import completed_at, path_exists
from clinlake.specs import OBSERVATION
from clinlake.streaming.common import run_until_caught_up

#: Batches whose updates are folded into the table at a time.
FOLD_EVERY = 20

OUTPUT_COLUMNS = (
    "observation_id",
    "observation_status",
    "observation_code",
    "observation_value",
    "observation_unit",
    "observation_effective",
    "patient_id",
    "extraction_timestamp",
    "resource_last_updated",
)


def _winner_struct() -> F.Column:
    spec = OBSERVATION
    order = ["extraction_timestamp", "resource_last_updated", "source_page"]
    tail = list(spec.payload_columns) + ["api_url_or_params", "ingestion_date", "patient_id"]
    return F.struct(*[F.col(c) for c in order + tail])


def current_observations_stream(bronze_stream: DataFrame) -> DataFrame:
    flat = flatten(bronze_stream, OBSERVATION)
    return flat.groupBy("observation_id").agg(F.max(_winner_struct()).alias("w"))


def _project(state: DataFrame) -> DataFrame:
    return state.select(
        "observation_id", *[F.col(f"w.{c}").alias(c) for c in OUTPUT_COLUMNS[1:]]
    )


class CurrentObservations:
    """Updates per micro-batch at ``root``, and the table that they are folded into."""

    def __init__(self, spark: SparkSession, root: str, fold_every: int = FOLD_EVERY, bucket_rows: int = BUCKET_ROWS):
        self.spark, self.root = spark, root
        self.fold_every, self.bucket_rows = fold_every, bucket_rows

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A batch without updates gets a folder too, so that batches stay numbered without gaps.
        batch.write.mode("overwrite").parquet(f"{self.root}/updates/batch_id={batch_id}")
        if batch_id - self.folded_through() >= self.fold_every:
            self.fold()

    def folded_through(self) -> int:
        """The last batch whose updates are in the table, -1 if none is."""
        path = f"{self.root}/folded"
        last = self.spark.read.parquet(path).first() if completed_at(self.spark, path) else None
        return last[0] if last else -1

    def _pending(self) -> tuple[DataFrame | None, int]:
        """Updates that are not in the table yet, and the last of their batches."""
        first = last = self.folded_through() + 1
        while path_exists(self.spark, f"{self.root}/updates/batch_id={last}"):
            last += 1
        paths = [f"{self.root}/updates/batch_id={n}" for n in range(first, last)]
        return (self.spark.read.parquet(*paths) if paths else None), last - 1

    def _table(self, schema: StructType) -> BucketTable:
        return BucketTable(self.spark, f"{self.root}/current", schema, "observation_id", "is_current")

    def fold(self) -> None:
        """Bring the table up to date with every update."""
        updates, last = self._pending()
        if updates is None:
            return
        updates = updates.withColumn("is_current", F.lit(True))
        table = self._table(updates.schema)
        stored = table.read()
        wanted = buckets_for(stored.count() + updates.count(), self.bucket_rows)
        changed = table.changed_buckets(updates) if table.exists() and wanted < REGROW * table.buckets() else None
        table.replace(_newest(table.read(changed).unionByName(updates)), changed, wanted)
        self.spark.createDataFrame([(last,)], "batch_id long").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/folded")

    def read(self) -> DataFrame:
        """The current state, one row per observation."""
        state, _ = self._pending()
        if self.folded_through() >= 0:
            path = f"{self.root}/current/data"
            stored = self._table(self.spark.read.parquet(path).drop("side", "bucket").schema).read()
            state = stored if state is None else stored.unionByName(state.withColumn("is_current", F.lit(True)))
        if state is None:
            return self.spark.createDataFrame(
                [], ", ".join(f"{c} {'timestamp' if c == 'extraction_timestamp' else 'string'}" for c in OUTPUT_COLUMNS)
            )
        return _project(_newest(state))


def _newest(state: DataFrame) -> DataFrame:
    return state.groupBy("observation_id").agg(F.max("w").alias("w"), F.lit(True).alias("is_current"))


def run_current_observations(
    spark: SparkSession, bronze_stream: DataFrame, root: str, fold_every: int = FOLD_EVERY
) -> DataFrame:
    """Run the stream to the end of its input and return the current state."""
    current = CurrentObservations(spark, root, fold_every)
    writer = current_observations_stream(bronze_stream).writeStream.outputMode("update").foreachBatch(current.take_batch)
    run_until_caught_up(writer, f"{root}/checkpoint")
    return current.read()
