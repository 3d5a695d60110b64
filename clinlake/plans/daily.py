"""The daily run: landing, silver and gold in order, stopping at the first
stage that raises. A failed fetch chain is logged by landing and is not a
stage failure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.plans.gold import run_gold
from clinlake.plans.ingestion import run_ingestion
from clinlake.plans.lake import Lake
from clinlake.plans.silver import newest_extraction_date, run_silver
from clinlake.specs import RESOURCE_TYPES, SPECS


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def run_daily(lake: Lake, pages: DataFrame) -> DataFrame:
    """Land ``pages`` into the lake, advance silver over all of bronze and
    republish gold; returns the gold row counts."""
    try:
        run_ingestion(lake, pages)
    except Exception as exc:
        raise StageFailed("landing", exc) from exc
    try:
        bronze = {r: lake.read_bronze(f"bronze_{r.lower()}") for r in RESOURCE_TYPES}
        run_silver(lake, bronze, {r: lake.path(SPECS[r].bronze_table) for r in RESOURCE_TYPES})
    except Exception as exc:
        raise StageFailed("silver", exc) from exc
    try:
        return run_gold(lake, F.lit(newest_extraction_date(bronze["Patient"])).cast("date"))
    except Exception as exc:
        raise StageFailed("gold", exc) from exc


def catch_up(lake: Lake, pages: DataFrame) -> DataFrame:
    """One daily run for each run in ``pages``, oldest first.

    Every run continues the tables that the one before it left in storage.
    Returns the gold row counts after each run."""
    counts = []
    runs = pages.select("run_ts").distinct().orderBy("run_ts")
    for micros in [r[0] for r in runs.select(F.unix_micros("run_ts")).collect()]:  # one per missed day
        of_run = pages.filter(F.unix_micros("run_ts") == micros)
        counts += [(micros, *row) for row in run_daily(Lake(lake.spark, lake.root, lake.bucket_rows), of_run).collect()]
    found = lake.spark.createDataFrame(counts, "micros long, table_name string, row_count long")
    return found.select(F.timestamp_micros("micros").alias("run_ts"), "table_name", "row_count")
