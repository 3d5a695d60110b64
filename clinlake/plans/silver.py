"""Silver job: bronze -> flattened, deduplicated, hashed rows -> type-2
history per resource.

A run materialises its change set once in a scratch folder, counts it, and
rewrites only the buckets of the history that hold a changed key. A run whose
change set is empty writes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import url_host
from clinlake.operators.flatten import flatten
from clinlake.operators.history import (
    advance_history,
    apply_step,
    history_watermark,
    replay_history,
    version_counts,
)
from clinlake.plans.lake import Lake
from clinlake.sources.buckets import REGROW, BucketTable, buckets_for
from clinlake.sources.tables import stored_files
from clinlake.specs import SPECS, ResourceSpec

#: Most changes of a history that are sent to every task: about 200 MB.
SENT_ROWS = 2_000_000


def write_history(
    lake: Lake, spec: ResourceSpec, history: DataFrame, changed: list[int] | None = None, buckets: int = 1, table: BucketTable | None = None
) -> None:
    """Replace the history of ``spec``, or what its ``changed`` buckets hold. ``history`` may read the present one."""
    table = table or lake.history_table(spec)
    table.replace(history, changed, buckets)
    table.register(lake.table(spec.silver_table))


def _wanted_buckets(lake: Lake, landed: DataFrame) -> int:
    rows = landed.agg(F.sum("landed_rows")).first()[0] or 0
    return buckets_for(rows, lake.bucket_rows)


def advance_table(lake: Lake, spec: ResourceSpec, flat: DataFrame, buckets: int = 1) -> int:
    """Bring one history up to date with ``flat``; returns the number of
    versions opened (0 when nothing was written, -1 for a first load, which
    is not counted). ``buckets`` is the number that the history should have by its size."""
    table = lake.history_table(spec)
    if not table.exists():
        write_history(lake, spec, advance_history(None, flat, spec).new_versions, buckets=buckets, table=table)
        return -1

    history, delta_path = table.read(), lake.scratch(f"{spec.silver_table}_delta")
    watermark = history_watermark(history)
    newer = flat if watermark is None else flat.filter(F.col("extraction_timestamp") > watermark)
    newer, n = _stored(newer, delta_path + "/landed")
    step = advance_history(history, _sent(newer, n), spec)
    step.rows, _ = _stored(step.rows, delta_path + "/step")
    new_versions = step.new_versions
    opened = new_versions.count()
    if opened:
        # A version closes only where the next one of its key opens.
        changed = table.changed_buckets(new_versions) if buckets < REGROW * table.buckets() else None
        closings = _sent(step.closings, opened)
        write_history(lake, spec, apply_step(table.read(changed), new_versions, closings, spec), changed, buckets, table)
    lake.drop_scratch(delta_path)
    return opened


def _stored(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``rows`` written to a new folder and read from there, and their number."""
    rows.write.parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored, stored.count()


def _sent(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` with a hint to send them to every task if they are few, so that a history they are joined with isn't shuffled."""
    return F.broadcast(rows) if n <= SENT_ROWS else rows


def landings(bronze: DataFrame) -> DataFrame:
    """Landed rows per extraction and server: what a silver run has to have seen."""
    return bronze.groupBy("extraction_timestamp", url_host(F.col("api_url_or_params")).alias("server")).agg(
        F.count(F.lit(1)).alias("landed_rows")
    )


def file_landings(lake: Lake, spec: ResourceSpec, bronze: DataFrame, source: str) -> DataFrame:
    """Landings of the ``bronze`` table stored at ``source``.

    They are recorded for each file, so every file is read once for them and
    later runs read only the files that came since.
    """
    record = f"{spec.bronze_table}_files"
    files, known = stored_files(lake.spark, source), None
    # A table without rows has no file to take the columns from.
    bronze = lake.spark.read.schema(bronze.schema).parquet(source)
    if lake.exists(record):
        known = lake.read(record)
        fresh = [r.file_path for r in files.join(known, files.columns, "left_anti").collect()]
        bronze = bronze.where(F.col("_metadata.file_path").isin(fresh)) if fresh else None
    if bronze is not None:
        server = url_host(F.col("api_url_or_params")).alias("server")
        found = bronze.groupBy(*[F.col(f"_metadata.{c}").alias(c) for c in files.columns], "extraction_timestamp", server)
        found.agg(F.count(F.lit(1)).alias("landed_rows")).write.mode("append").parquet(lake.path(record))
        known = lake.read(record)
    present = known.join(files, files.columns, "left_semi")
    return present.groupBy("extraction_timestamp", "server").agg(F.sum("landed_rows").alias("landed_rows"))


def _state_of_files(lake: Lake, source: str) -> str:
    """A value that changes with the files of a table."""
    count, digest = stored_files(lake.spark, source).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    return f"{count}:{digest}"


def refresh_table(lake: Lake, spec: ResourceSpec, bronze: DataFrame, source: str | None = None) -> None:
    """Bring one history up to date with every landed row of ``bronze``.

    ``source`` is the folder of the bronze table, if ``bronze`` is a whole
    stored table. While its files stay the same, no row is read.

    The landings that a history has applied are recorded beside it. Newer runs
    continue the history. When a landing arrives late, behind a run already
    applied, the keys it holds are replayed from all their rows, so the result
    never depends on the order of arrival. Without new landings nothing is
    written. The record follows the history: a run stopped between the two is
    applied again, which changes nothing.
    """
    record = f"{spec.silver_table}_landings"
    state = _state_of_files(lake, source) if source else None
    table, recorded = lake.history_table(spec), lake.exists(record)
    exists = table.exists()
    if exists and recorded and state:
        applied = lake.read(record).select("files").first()
        if applied and applied.files == state:
            return
    landed = file_landings(lake, spec, bronze, source) if source else landings(bronze)
    buckets = _wanted_buckets(lake, landed)
    n, n_late = 1, 0
    if exists:
        pending = landed.join(lake.read(record), landed.columns, "left_anti") if recorded else landed
        watermark = history_watermark(table.read())
        late = F.lit(False) if watermark is None else F.col("extraction_timestamp") <= watermark
        n, n_late = pending.agg(F.count(F.lit(1)), F.count_if(late)).first()
    if n_late:
        server = url_host(F.col("api_url_or_params"))
        late_rows = bronze.withColumn("server", server).join(pending, ["extraction_timestamp", "server"], "left_semi")
        replay_keys(lake, spec, bronze, flatten(late_rows.select(bronze.columns), spec).select(spec.key).distinct())
    elif n:
        advance_table(lake, spec, flatten(bronze, spec), buckets)
    if n or state:
        _record(lake, spec, landed, state)


def _record(lake: Lake, spec: ResourceSpec, landed: DataFrame, state: str | None) -> None:
    rows = landed.withColumn("files", F.lit(state).cast("string"))
    rows.coalesce(1).write.mode("overwrite").parquet(lake.path(f"{spec.silver_table}_landings"))


def note_landings(lake: Lake, spec: ResourceSpec) -> None:
    """Record that the history is up to date with the lake's bronze table."""
    source = lake.path(spec.bronze_table)
    _record(lake, spec, file_landings(lake, spec, lake.read_bronze(spec.bronze_table), source), _state_of_files(lake, source))


def replay_keys(lake: Lake, spec: ResourceSpec, bronze: DataFrame, keys: DataFrame) -> None:
    """Rebuild the versions of some keys from their rows in ``bronze``; other keys keep theirs."""
    keys_path = lake.scratch(f"{spec.silver_table}_keys")
    keys.write.parquet(keys_path)
    keys = lake.spark.read.parquet(keys_path)
    table = lake.history_table(spec)
    if changed := table.changed_buckets(keys):
        versions = replay_history(flatten(bronze, spec).join(keys, spec.key, "left_semi"), spec)
        kept = table.read(changed).join(keys, spec.key, "left_anti")
        write_history(lake, spec, kept.unionByName(versions), changed, table=table)
    lake.drop_scratch(keys_path)


def run_silver(lake: Lake, bronze: Mapping[str, DataFrame], sources: Mapping[str, str] | None = None) -> DataFrame:
    """Advance the history of every resource in ``bronze`` (resource name ->
    bronze table) and return version counts per history table. ``sources`` has
    the folders of tables that are passed whole."""
    def advance(resource: str) -> None:
        refresh_table(lake, SPECS[resource], bronze[resource], (sources or {}).get(resource))

    # The histories are independent: their jobs run side by side, so small
    # tables do not wait behind the largest one.
    with ThreadPoolExecutor(max_workers=len(bronze)) as pool:
        list(pool.map(advance, bronze))
    counts = [
        version_counts(lake.history(SPECS[r]), SPECS[r].silver_table) for r in bronze
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def newest_extraction_date(bronze: DataFrame):
    """UTC date of the newest extraction, the date at which ages are taken."""
    return bronze.agg(F.to_date(F.max("extraction_timestamp"))).first()[0]
