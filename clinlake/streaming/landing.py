"""Land raw search pages continuously as they arrive.

Each micro-batch archives its pages, then folds their per-chain counts into
the chain state carried from the previous batch (a small table with one row
per fetch chain). A chain is decided once its terminal page (a failure, an
invalid or missing body, or no ``next`` link) and every page before it have
arrived. Its rows are then appended to ``bronze_<type>``, or dropped if any page
failed, and one log row is written.

A chain can also stop early: its last page links onward, but nothing follows.
When the stream has caught up, chains without a new page for an hour are settled
with the pages they have. Pages that still arrive for a decided chain are landed on
their own, or dropped if it had failed.

State and archive of batch N are written as partitions of batch N, so a replay
after a crash overwrites them. A replayed batch appends only the rows that bronze
and log lack. Nothing is lost or landed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import server_key
from clinlake.plans.ingestion import LANDED_SCHEMA, LOG_TABLE, append_landed
from clinlake.plans.lake import Lake
from clinlake.sources.archive import PARTITIONS as ARCHIVE_PARTITIONS
from clinlake.sources.archive import archive_rows
from clinlake.sources.pages import (
    CHAIN_KEY,
    INVALID_BODY_ERROR,
    _next_url,
    execution_log_rows,
    landing_rows,
    with_bundle,
)
from clinlake.sources.tables import append_evolving, path_exists
from clinlake.specs import RESOURCE_TYPES
from clinlake.streaming.common import run_until_caught_up, write_batch

#: A chain without a new page for this long has stopped.
IDLE = dt.timedelta(hours=1)
#: Decided chains are remembered this long after their last page, for pages that come late.
REMEMBERED = dt.timedelta(days=30)

# ``outcome`` is NULL while a chain is undecided; pages of batches up to ``through_batch`` are dealt with.
STATE_DDL = (
    "base_url string, resource string, run_ts timestamp, pages bigint, entries bigint, "
    "retried_pages bigint, any_failed int, "
    "first_failure struct<page_number: bigint, error: string>, terminal_page bigint, "
    "start_time timestamp, end_time timestamp, outcome string, through_batch bigint"
)


def _page_counts(pages: DataFrame) -> DataFrame:
    """Per-chain partial counts of one batch of pages."""
    parsed = with_bundle(pages)
    has_next = F.coalesce(_next_url(F.col("bundle")).isNotNull(), F.lit(False))
    terminal = F.col("failed") | ~has_next
    entries = F.when(
        F.col("valid"), F.coalesce(F.size(F.col("bundle").getField("entry")), F.lit(0))
    ).otherwise(0)
    return parsed.groupBy(*CHAIN_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(entries).cast("bigint").alias("entries"),
        F.count_if(F.col("attempts") > 1).alias("retried_pages"),
        F.max(F.col("failed").cast("int")).alias("any_failed"),
        F.min(
            F.when(
                F.col("failed"),
                F.struct(
                    F.col("page_number").cast("bigint").alias("page_number"),
                    F.coalesce(F.col("error"), F.lit(INVALID_BODY_ERROR)).alias("error"),
                ),
            )
        ).alias("first_failure"),
        F.min(F.when(terminal, F.col("page_number"))).cast("bigint").alias("terminal_page"),
        F.min("fetched_at").alias("start_time"),
        F.max("fetched_at").alias("end_time"),
    )


def _merge(prev: DataFrame | None, partial: DataFrame) -> DataFrame:
    both = partial if prev is None else prev.unionByName(partial, allowMissingColumns=True)
    if prev is None:
        both = both.withColumns(
            {"outcome": F.lit(None).cast("string"), "through_batch": F.lit(None).cast("bigint")}
        )
    return both.groupBy(*CHAIN_KEY).agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("retried_pages").cast("bigint").alias("retried_pages"),
        F.max("any_failed").alias("any_failed"),
        F.min("first_failure").alias("first_failure"),
        F.min("terminal_page").alias("terminal_page"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.max("outcome").alias("outcome"),
        F.max("through_batch").alias("through_batch"),
    )


def _decide(chains: DataFrame, due: F.Column, batch_id: int) -> DataFrame:
    """Decide the chains that are ``due``: ``decided`` marks them, and their pages of
    batches after ``after_batch`` are to be landed or dropped."""
    failed = (F.col("outcome") == "FAILED") | (F.col("any_failed") == 1)
    return chains.select(
        *[c for c in chains.columns if c not in ("outcome", "through_batch")],
        due.alias("decided"),
        # The first failure of a chain is its only log row.
        F.coalesce(F.col("outcome") == "FAILED", F.lit(False)).alias("failed_before"),
        F.coalesce("through_batch", F.lit(-1)).alias("after_batch"),
        F.when(due, F.when(failed, "FAILED").otherwise("SUCCESS")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(due, F.lit(batch_id)).otherwise(F.col("through_batch")).cast("bigint").alias("through_batch"),
    )


class PageLanding:
    """The landing stream's state in a lake, and the work of one micro-batch."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark: SparkSession = lake.spark
        self.root = lake.path("page_stream")
        self.chains = f"{self.root}/chains"
        self.settled = f"{self.root}/settled"

    def state_after(self, batch_id: int) -> DataFrame | None:
        """Every remembered chain after a batch and the settlements that followed it."""
        path, settled = f"{self.chains}/batch_id={batch_id}", f"{self.settled}/batch_id={batch_id}"
        if not path_exists(self.spark, path):
            return None
        state = self.spark.read.schema(STATE_DDL).parquet(path)
        if path_exists(self.spark, settled):
            done = self.spark.read.schema(STATE_DDL).parquet(settled)
            state = state.join(done, list(CHAIN_KEY), "left_anti").unionByName(done)
        return state

    def carried(self, batch_id: int) -> DataFrame | None:
        """The state that the next batch adds to. Counts of decided chains start anew."""
        state = self.state_after(batch_id)
        if state is None:
            return None
        newest = state.agg(F.max("end_time")).first()[0]
        is_open = F.col("outcome").isNull()
        counts = {c: F.when(is_open, F.col(c)).otherwise(0) for c in ("pages", "entries", "retried_pages", "any_failed")}
        firsts = {c: F.when(is_open, F.col(c)) for c in ("first_failure", "terminal_page", "start_time")}
        recent = F.lit(True) if newest is None else F.col("end_time") >= F.lit(newest - REMEMBERED)
        return state.filter(is_open | recent).withColumns(counts | firsts)

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        replayed = path_exists(self.spark, f"{self.chains}/batch_id={batch_id}")
        write_batch(archive_rows(batch), self.lake.stream_archive_root, batch_id, *ARCHIVE_PARTITIONS)
        merged = _merge(self.carried(batch_id - 1), _page_counts(batch))
        complete = F.col("terminal_page").isNotNull() & (F.col("pages") >= F.col("terminal_page"))
        late = F.col("outcome").isNotNull() & (F.col("pages") > 0)
        due = (F.col("outcome").isNull() & complete) | late
        write_batch(_decide(merged, due, batch_id), self.chains, batch_id)
        folded = self.spark.read.parquet(f"{self.chains}/batch_id={batch_id}")
        self.land(folded.filter("decided and not failed_before"), batch_id, replayed)

    def settle(self, idle_since: dt.datetime) -> None:
        """Decide every chain that got no page since then."""
        if not path_exists(self.spark, self.chains):
            return
        batch_id = self.spark.read.parquet(self.chains).agg(F.max("batch_id")).first()[0]
        if batch_id is None:
            return
        idle = self.state_after(batch_id).filter(F.col("outcome").isNull() & (F.col("end_time") < F.lit(idle_since)))
        path = self.lake.scratch("settled")
        _decide(idle, F.lit(True), batch_id).write.parquet(path)
        stopped = self.spark.read.parquet(path)
        if not stopped.isEmpty():
            # Recorded last: a settlement that was cut short runs again and appends what is missing.
            self.land(stopped, batch_id, replayed=True)
            stopped.write.mode("append").parquet(f"{self.settled}/batch_id={batch_id}")
        self.lake.drop_scratch(path)

    def land(self, decided: DataFrame, batch_id: int, replayed: bool) -> None:
        """Append the rows and log rows of decided chains."""
        chains = decided.withColumnsRenamed({"outcome": "status"}).withColumn("error", F.col("first_failure.error"))
        # The partition columns take part in the join, so only the archive
        # partitions of decided chains are read.
        ok = chains.filter(F.col("status") == "SUCCESS").select(
            *CHAIN_KEY, "after_batch", server_key(F.col("base_url")).alias("server"), F.to_date("run_ts").alias("run_date")
        )
        stored = self.spark.read.schema(ARCHIVE_DDL).parquet(self.lake.stream_archive_root)
        pages = (
            stored.filter(F.col("batch_id") <= batch_id)
            .join(ok, [*CHAIN_KEY, "server", "run_date"])
            .filter(F.col("batch_id") > F.col("after_batch"))
            .withColumn("error", F.lit(None).cast("string"))
        )
        path = self.lake.scratch("landed")
        landing_rows(pages, chains).write.parquet(path)
        rows, log = self.spark.read.parquet(path), execution_log_rows(chains)
        if replayed:
            rows = self._lacking(rows)
            if self.lake.exists(LOG_TABLE):
                log = log.exceptAll(self.lake.read(LOG_TABLE).select(*log.columns))
        append_landed(self.lake, rows)
        append_evolving(self.spark, log, self.lake.table(LOG_TABLE), self.lake.path(LOG_TABLE))
        self.lake.drop_scratch(path)

    def _lacking(self, rows: DataFrame) -> DataFrame:
        """The rows that bronze does not hold yet, repeats counted. Only their dates are read."""
        page = ["target_table", "ingestion_date", "extraction_timestamp", "api_url_or_params"]
        held = landed_rows(self.lake).join(rows.select(*page).distinct(), page, "left_semi")
        return rows.exceptAll(held.select(*rows.columns))


ARCHIVE_DDL = (
    "base_url string, run_ts timestamp, page_number bigint, url string, fetched_at timestamp, "
    "body_chars bigint, body string, server string, resource string, run_date date, batch_id bigint"
)


def landed_rows(lake: Lake) -> DataFrame:
    """Every row of the lake's bronze tables, with the table it lies in."""
    columns = [
        "resource_id",
        "resource_type",
        "resource_json",
        "extraction_timestamp",
        "api_url_or_params",
        "source_page",
        "ingestion_date",
    ]
    rows = lake.spark.createDataFrame([], LANDED_SCHEMA).select("target_table", *columns)
    for table in (f"bronze_{r.lower()}" for r in RESOURCE_TYPES):
        if lake.exists(table):
            rows = rows.unionByName(lake.read_bronze(table).select(F.lit(table).alias("target_table"), *columns))
    return rows


def run_land_pages(lake: Lake, pages_stream: DataFrame, idle_since: dt.datetime | None = None) -> DataFrame:
    """Land everything available, settle the chains that got no page since
    ``idle_since`` (by default, for an hour) and return the lake's landed rows."""
    landing = PageLanding(lake)
    writer = pages_stream.writeStream.foreachBatch(landing.take_batch)
    run_until_caught_up(writer, f"{landing.root}/checkpoint")
    landing.settle(idle_since or dt.datetime.now(dt.timezone.utc) - IDLE)
    return landed_rows(lake)
