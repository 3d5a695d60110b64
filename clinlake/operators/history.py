"""Type-2 slowly changing dimension history.

A silver run at instant R takes, per key, the winning flattened row among
those extracted at or before R and compares its hash with the key's current
version: a new key or a different hash opens a version dated to R's UTC date
and closes the previous one with that end date; an equal hash changes
nothing, so untracked columns keep their first-written values.

Because the winner is chosen by latest extraction first, the winner at R only
changes at runs where the key was extracted, and the current hash after any
run is the hash of the key's latest winner. Replaying every run one after the
other is therefore the same as one windowed pass per key over the sequence of
per-extraction winners: a version opens wherever the hash differs from the
previous winner's. :func:`advance_history` runs that pass over the runs newer
than an existing history's watermark, seeded with each key's latest version,
so a first load, a daily increment and a rerun after an interrupted write are
the same computation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.latest import pick_winners, with_hash
from clinlake.specs import OPEN_END_DATE, ResourceSpec


@dataclass
class HistoryStep:
    """Result of one advance. ``rows`` holds the versions it opens and, with
    ``opens`` false, those it closes, so both can be stored in one pass."""

    rows: DataFrame
    spec: ResourceSpec

    @property
    def new_versions(self) -> DataFrame:
        next_open = F.col("next_open")
        return self.rows.filter("opens").select(
            *self.spec.flat_columns,
            "record_hash",
            F.to_date("order_ts").alias("effective_start_date"),
            F.coalesce(F.to_date(next_open), F.lit(OPEN_END_DATE).cast("date")).alias("effective_end_date"),
            next_open.isNull().alias("is_current"),
            F.col("order_ts").alias("created_timestamp"),
            F.coalesce(next_open, F.col("order_ts")).alias("updated_timestamp"),
            "change",
        )

    @property
    def closings(self) -> DataFrame:
        closed = self.rows.filter(~F.col("opens"))
        return closed.select(self.spec.key, F.col("order_ts").alias("created_timestamp"), F.col("next_open").alias("closed_at"))


def run_winners(flat: DataFrame, spec: ResourceSpec) -> DataFrame:
    """Winning row per (key, extraction) with its hash: the source a silver
    run at that extraction sees for the keys it extracted.

    Rows are dealt by key alone, so what follows per key needs no other shuffle."""
    winners = pick_winners(flat.repartition(F.col(spec.key)), spec, [spec.key, "extraction_timestamp"])
    return with_hash(winners, spec)


def history_watermark(history: DataFrame | None):
    """Latest run known to be complete: the newest version's creation time.
    Runs after it are (re)applied; reapplying a complete run changes nothing."""
    if history is None:
        return None
    # As microseconds, which no time zone of the driver can shift.
    micros = history.agg(F.unix_micros(F.max("created_timestamp"))).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def _seeds(history: DataFrame, keys: DataFrame, spec: ResourceSpec, watermark) -> DataFrame:
    """Latest version of each of the ``keys``: its current row or, for a key whose
    run was interrupted after closing, the row closed after the watermark."""
    # Two scans: the current partition, and only the closed versions
    # updated after the watermark (pushed down to the file scan).
    candidates = history.filter(F.col("is_current")).unionByName(
        history.filter(~F.col("is_current") & (F.col("updated_timestamp") > watermark))
    )
    latest = candidates.join(keys, spec.key, "left_semi").groupBy(spec.key).agg(
        F.max(
            F.struct(
                F.col("created_timestamp"),
                F.col("record_hash"),
                F.col("is_current"),
            )
        ).alias("v")
    )
    return latest.select(
        spec.key,
        F.col("v.created_timestamp").alias("order_ts"),
        F.col("v.record_hash").alias("record_hash"),
        F.col("v.is_current").alias("seed_current"),
    )


def advance_history(
    history: DataFrame | None, flat: DataFrame, spec: ResourceSpec
) -> HistoryStep:
    """Apply every run newer than the history's watermark.

    ``history`` is the existing history (None for a first load) and ``flat``
    the flattened landed rows; rows at or before the watermark are ignored,
    so an incremental caller may pass only the newest extraction. A broadcast
    hint on ``flat`` holds for the search of its keys in the history.
    """
    watermark = history_watermark(history)
    if watermark is not None:
        flat = flat.filter(F.col("extraction_timestamp") > watermark)
    winners = run_winners(flat, spec)
    payload = [c for c in spec.flat_columns if c != spec.key]
    seq = winners.select(
        spec.key,
        F.col("extraction_timestamp").alias("order_ts"),
        "record_hash",
        F.lit(False).alias("is_seed"),
        F.lit(None).cast("boolean").alias("seed_current"),
        *payload,
    )
    if history is not None:
        keys = flat.select(spec.key).distinct()
        seeds = _seeds(history, keys, spec, watermark).select(
            spec.key,
            "order_ts",
            "record_hash",
            F.lit(True).alias("is_seed"),
            "seed_current",
            *[F.lit(None).cast(seq.schema[c].dataType).alias(c) for c in payload],
        )
        seq = seq.unionByName(seeds)

    forward = Window.partitionBy(spec.key).orderBy("order_ts")
    previous = F.lag("record_hash").over(forward)
    opens = ~F.col("is_seed") & (previous.isNull() | (previous != F.col("record_hash")))
    flagged = seq.withColumn("opens", opens).withColumn(
        "change", F.when(previous.isNull(), "new").otherwise("changed")
    )
    # A seed is older than every winner, so the row that follows among these opens a version.
    flagged = flagged.filter(F.col("opens") | F.col("is_seed")).withColumn("next_open", F.lead("order_ts").over(forward))
    closes = F.col("seed_current") & F.col("next_open").isNotNull()
    return HistoryStep(flagged.filter(F.col("opens") | closes).drop("is_seed", "seed_current"), spec)


def apply_step(history: DataFrame, new_versions: DataFrame, closings: DataFrame, spec: ResourceSpec) -> DataFrame:
    """Next history: existing versions with the closed ones updated, plus the
    new versions. Only ``effective_end_date``, ``is_current`` and
    ``updated_timestamp`` of a closed version change."""
    cols = list(spec.history_columns)
    joined = history.join(
        closings.select(
            spec.key,
            "created_timestamp",
            F.col("closed_at").alias("_closed_at"),
        ),
        [spec.key, "created_timestamp"],
        "left",
    )
    closed = F.col("_closed_at").isNotNull()
    kept = joined.withColumns(
        {
            "effective_end_date": F.when(closed, F.to_date("_closed_at")).otherwise(
                F.col("effective_end_date")
            ),
            "is_current": F.when(closed, F.lit(False)).otherwise(F.col("is_current")),
            "updated_timestamp": F.when(closed, F.col("_closed_at")).otherwise(
                F.col("updated_timestamp")
            ),
        }
    ).select(*cols)
    return kept.unionByName(new_versions.select(*cols))


def replay_history(flat: DataFrame, spec: ResourceSpec) -> DataFrame:
    """All versions after replaying every landed run from an empty history."""
    step = advance_history(None, flat, spec)
    return step.new_versions.select(*spec.history_columns)


def current_rows(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current"))


def run_changes(history: DataFrame, runs: DataFrame, spec: ResourceSpec) -> DataFrame:
    """Per run of a replayed history: keys new, changed and unchanged against
    the history before the run, and version counts after it.

    ``runs`` holds one ``run_ts`` per landed extraction. Every key has one
    current version once it exists, so the source's keys at a run are all keys
    first seen by then and the current versions after it are as many.
    """
    firsts = history.groupBy(spec.key).agg(F.min("created_timestamp").alias("run_ts"))
    new_per_run = firsts.groupBy("run_ts").agg(F.count(F.lit(1)).alias("new_keys"))
    opened = history.groupBy(F.col("created_timestamp").alias("run_ts")).agg(
        F.count(F.lit(1)).alias("opened")
    )
    per_run = (
        runs.select("run_ts")
        .distinct()
        .join(new_per_run, "run_ts", "left")
        .join(opened, "run_ts", "left")
        .fillna(0, ["new_keys", "opened"])
        .withColumn("resource_type", F.lit(spec.resource))
    )
    so_far = Window.partitionBy("resource_type").orderBy("run_ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keys_after = F.sum("new_keys").over(so_far)
    total_after = F.sum("opened").over(so_far)
    changed = F.col("opened") - F.col("new_keys")
    return per_run.select(
        "resource_type",
        "run_ts",
        F.to_date("run_ts").alias("run_date"),
        F.col("new_keys").cast("bigint").alias("new_keys"),
        changed.cast("bigint").alias("changed_keys"),
        (keys_after - F.col("opened")).cast("bigint").alias("unchanged_keys"),
        F.col("opened").cast("bigint").alias("new_or_changed"),
        keys_after.cast("bigint").alias("current_after"),
        total_after.cast("bigint").alias("total_after"),
    )


def last_run_detect(bronze: DataFrame, flat: DataFrame, spec: ResourceSpec) -> DataFrame:
    """Every source key of the last run classified against the current
    history after the run before it: new, changed or unchanged. The last run
    is the newest of ``bronze``, even if it landed no row with an id."""
    winners = run_winners(flat, spec)
    last_run = bronze.select(F.max("extraction_timestamp")).scalar()
    per_key = winners.groupBy(spec.key).agg(
        F.max(F.struct("extraction_timestamp", "record_hash")).alias("src"),
        F.max(
            F.when(
                F.col("extraction_timestamp") < last_run,
                F.struct("extraction_timestamp", "record_hash"),
            )
        ).alias("tgt"),
    )
    source_hash = F.col("src.record_hash")
    target_hash = F.col("tgt.record_hash")
    return per_key.select(
        F.lit(spec.resource).alias("resource_type"),
        F.col(spec.key).alias("resource_id"),
        source_hash.alias("source_hash"),
        target_hash.alias("target_hash"),
        F.when(target_hash.isNull(), "new")
        .when(target_hash != source_hash, "changed")
        .otherwise("unchanged")
        .alias("change"),
    )


def as_of(history: DataFrame, date: str) -> DataFrame:
    """Versions valid on ``date``: start <= date < end (half-open)."""
    d = F.lit(date).cast("date")
    return history.filter((F.col("effective_start_date") <= d) & (d < F.col("effective_end_date")))


def change_frequency(history: DataFrame, spec: ResourceSpec, n: int = 20) -> DataFrame:
    """Keys with the most versions, ties by key ascending."""
    per_key = history.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("effective_start_date").alias("first_start"),
        F.max("effective_start_date").alias("last_start"),
    )
    return (
        per_key.select(
            spec.key,
            "versions",
            (F.col("versions") - 1).alias("changes"),
            "first_start",
            "last_start",
        )
        .orderBy(F.col("versions").desc(), F.col(spec.key).asc_nulls_last())
        .limit(n)
    )


def version_counts(history: DataFrame, table_name: str) -> DataFrame:
    """Total, current and historical versions of one history table."""
    return history.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(~F.col("is_current")).alias("historical_rows"),
    )
