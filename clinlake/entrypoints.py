"""Ready-to-run jobs and reports over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed parquet
tables (``bronze_patient``, ``bronze_encounter``, ``bronze_observation``,
``bronze_condition``, ``ingest_log``, ``fhir_pages``) and returns a
DataFrame. Jobs that keep state (histories, gold tables, archives, stream
checkpoints) keep it in a lake folder of the input folder, where the
next application continues it, under the root named by ``spark.clinlake.lakeRoot`` or,
when unset, the cluster's checkpoint folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import analytics as an
from clinlake.operators import bronze as br
from clinlake.operators import gold as g
from clinlake.operators import history as h
from clinlake.operators import latest as lt
from clinlake.operators import quality as q
from clinlake.operators import reports as rp
from clinlake.operators.extract import deidentified_facts
from clinlake.operators.flatten import flatten, resource_field_map as field_map
from clinlake.plans import gold as gold_job
from clinlake.plans.daily import catch_up, run_daily
from clinlake.plans.ingestion import run_ingestion, seed_from_landed
from clinlake.plans.lake import Lake
from clinlake.plans.silver import newest_extraction_date, refresh_table, run_silver
from clinlake.session import lake_for_source, pseudonym_secret, use_utc
from clinlake.sources import archive as ar
from clinlake.sources import pages as pg
from clinlake.sources.tables import landed_path, read_landed, table_inventory as inventory
from clinlake.specs import (
    CONDITION,
    ENCOUNTER,
    FACT_SPECS,
    OBSERVATION,
    PATIENT,
    RESOURCE_TYPES,
    SPECS,
    ResourceSpec,
)

DEFAULT_LOOKBACK_DAYS = 3
DEFAULT_AS_OF_DATE = "2025-02-01"
INVENTORY_TABLES = (
    "bronze_patient",
    "bronze_encounter",
    "bronze_observation",
    "bronze_condition",
    "ingest_log",
    "fhir_pages",
    "silver_patient",
    "gold_patient_summary",
)


def _start(spark: SparkSession) -> None:
    use_utc(spark)


def _bronze(spark: SparkSession, source_dir: str, spec: ResourceSpec) -> DataFrame:
    return read_landed(spark, source_dir, spec.bronze_table)


def _flat(spark: SparkSession, source_dir: str, spec: ResourceSpec) -> DataFrame:
    return flatten(_bronze(spark, source_dir, spec), spec)


def _all_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {r: _bronze(spark, source_dir, SPECS[r]) for r in RESOURCE_TYPES}


def landed_lake(spark: SparkSession, source_dir: str) -> Lake:
    """Lake holding the histories and gold tables of the landed tables."""
    return Lake(spark, lake_for_source(spark, source_dir, "landed"))


def history(spark: SparkSession, source_dir: str, spec: ResourceSpec) -> DataFrame:
    """The type-2 history of ``spec`` over every landed run, advanced in
    place when the landed input has runs it has not applied yet."""
    _start(spark)
    lake = landed_lake(spark, source_dir)
    refresh_table(lake, spec, _bronze(spark, source_dir, spec), landed_path(source_dir, spec.bronze_table))
    return lake.require_history(spec)


def _current(spark, source_dir, spec) -> DataFrame:
    return history(spark, source_dir, spec).filter(F.col("is_current"))


def _run_date(spark: SparkSession, source_dir: str) -> Column:
    """Date at which ages are taken: the UTC date of the newest patient
    extraction."""
    bronze = _bronze(spark, source_dir, PATIENT)
    return F.lit(newest_extraction_date(bronze)).cast("date")


def _gold_patient_df(spark, source_dir) -> DataFrame:
    return g.gold_patient(_current(spark, source_dir, PATIENT), _run_date(spark, source_dir))


def _gold_encounter_df(spark, source_dir) -> DataFrame:
    return g.gold_encounter(_current(spark, source_dir, ENCOUNTER))


def _gold_observation_df(spark, source_dir) -> DataFrame:
    return g.gold_observation(_current(spark, source_dir, OBSERVATION))


def _gold_condition_df(spark, source_dir) -> DataFrame:
    return g.gold_condition(_current(spark, source_dir, CONDITION))


def _summary_df(spark, source_dir) -> DataFrame:
    return g.patient_summary(
        _gold_patient_df(spark, source_dir),
        _gold_encounter_df(spark, source_dir),
        _gold_observation_df(spark, source_dir),
        _gold_condition_df(spark, source_dir),
    )


def _published(spark, source_dir, table: str, df: DataFrame) -> DataFrame:
    lake = landed_lake(spark, source_dir)
    return gold_job.publish(lake, table, df)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Landing ---------------------------------------------------------------------


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    _start(spark)
    return read_landed(spark, source_dir, "fhir_pages")


def land_raw_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the raw pages, land successful chains into bronze and log
    every chain; returns the landed rows with their target table."""
    lake = Lake(spark, lake_for_source(spark, source_dir, "landing"))
    return run_ingestion(lake, _pages(spark, source_dir)).landed


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive raw pages by server, resource and run date, then list it."""
    root = Lake(spark, lake_for_source(spark, source_dir, "archive")).archive_root
    ar.archive_pages(_pages(spark, source_dir), root)
    return ar.list_archive(spark, root)


def lookback_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last-updated search window of each landed run date."""
    from clinlake.sources.search import lookback_windows as windows

    _start(spark)
    log = read_landed(spark, source_dir, "ingest_log")
    return windows(log.select(F.col("ingestion_date")), DEFAULT_LOOKBACK_DAYS)


def lookback_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose updates every successful run missed."""
    from clinlake.sources.search import lookback_gaps as gaps

    _start(spark)
    return gaps(read_landed(spark, source_dir, "ingest_log"), DEFAULT_LOOKBACK_DAYS)


def fetch_chain_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return pg.chain_status(_pages(spark, source_dir)).drop("start_time", "end_time")


def next_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return pg.next_links(_pages(spark, source_dir))


def bundle_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return pg.bundle_entries(_pages(spark, source_dir))


def execution_log_from_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of the raw-page runs, appended to the log table."""
    from clinlake.sources.tables import append_evolving

    lake = Lake(spark, lake_for_source(spark, source_dir, "execution_log"))
    rows = pg.execution_log_rows(pg.chain_status(_pages(spark, source_dir)))
    path = lake.path(f"runs/{lake.new_run_id()}")
    rows.write.parquet(path)
    written = spark.read.parquet(path)
    append_evolving(spark, written, lake.table("ingest_log"), lake.path("ingest_log"))
    return written


# Flattening and hashing -------------------------------------------------------


def flatten_patient(spark, source_dir):
    _start(spark)
    return _flat(spark, source_dir, PATIENT)


def flatten_encounter(spark, source_dir):
    _start(spark)
    return _flat(spark, source_dir, ENCOUNTER)


def flatten_observation(spark, source_dir):
    _start(spark)
    return _flat(spark, source_dir, OBSERVATION)


def flatten_condition(spark, source_dir):
    _start(spark)
    return _flat(spark, source_dir, CONDITION)


def resource_field_map(spark, source_dir):
    _start(spark)
    return _union(
        [field_map(df, SPECS[r].bronze_table) for r, df in _all_bronze(spark, source_dir).items()]
    )


def latest_resource_rows(spark, source_dir):
    _start(spark)
    return _union(
        [
            lt.latest_resource_rows(
                flatten(
                    _bronze(spark, source_dir, s),
                    s,
                    [s.key, "extraction_timestamp", "resource_last_updated", "source_page"],
                ),
                s,
            )
            for s in SPECS.values()
        ]
    )


def record_hashes(spark, source_dir):
    _start(spark)
    return _union([lt.record_hashes(_flat(spark, source_dir, s), s) for s in SPECS.values()])


# Histories --------------------------------------------------------------------


def scd2_patient_history(spark, source_dir):
    return history(spark, source_dir, PATIENT)


def scd2_encounter_history(spark, source_dir):
    return history(spark, source_dir, ENCOUNTER)


def scd2_observation_history(spark, source_dir):
    return history(spark, source_dir, OBSERVATION)


def scd2_condition_history(spark, source_dir):
    return history(spark, source_dir, CONDITION)


def build_silver_history(spark, source_dir):
    """Build (or continue) the four histories and report version counts."""
    _start(spark)
    lake = landed_lake(spark, source_dir)
    return run_silver(lake, _all_bronze(spark, source_dir), {r: landed_path(source_dir, SPECS[r].bronze_table) for r in SPECS})


def scd2_run_changes(spark, source_dir):
    parts = []
    for spec in SPECS.values():
        runs = _bronze(spark, source_dir, spec).select(
            F.col("extraction_timestamp").alias("run_ts")
        )
        parts.append(h.run_changes(history(spark, source_dir, spec), runs, spec))
    return _union(parts)


def scd2_last_run_detect(spark, source_dir):
    _start(spark)
    return _union([h.last_run_detect(_bronze(spark, source_dir, s), _flat(spark, source_dir, s), s) for s in SPECS.values()])


def silver_quality(spark, source_dir):
    return _union(
        [
            q.silver_quality(history(spark, source_dir, s), s.silver_table, s.key)
            for s in SPECS.values()
        ]
    )


def history_integrity(spark, source_dir):
    """Per history table: versions that leave a gap or overlap with the next
    version of their key, and keys without exactly one current version."""
    return _union(
        [
            q.history_integrity(history(spark, source_dir, s), s.silver_table, s.key)
            for s in SPECS.values()
        ]
    )


def patient_history_preview(spark, source_dir):
    return rp.history_preview(history(spark, source_dir, PATIENT), 20)


def patients_as_of(spark, source_dir, as_of_date: str = DEFAULT_AS_OF_DATE):
    versions = h.as_of(history(spark, source_dir, PATIENT), as_of_date)
    return versions.select(
        "patient_id",
        "patient_full_name",
        "patient_gender",
        "patient_birth_date",
        "patient_city",
        "patient_state",
        "patient_country",
        "effective_start_date",
        "effective_end_date",
    )


def patient_change_frequency(spark, source_dir):
    return h.change_frequency(history(spark, source_dir, PATIENT), PATIENT, 20)


# Gold -------------------------------------------------------------------------


def publish_gold(spark, source_dir):
    """Publish all gold tables and views from the histories; row counts."""
    _start(spark)
    for spec in SPECS.values():
        history(spark, source_dir, spec)
    return gold_job.run_gold(landed_lake(spark, source_dir), _run_date(spark, source_dir))


def gold_patient(spark, source_dir):
    return _published(spark, source_dir, "gold_patient", _gold_patient_df(spark, source_dir))


def gold_encounter(spark, source_dir):
    return _published(spark, source_dir, "gold_encounter", _gold_encounter_df(spark, source_dir))


def gold_observation(spark, source_dir):
    return _published(
        spark, source_dir, "gold_observation", _gold_observation_df(spark, source_dir)
    )


def gold_condition(spark, source_dir):
    return _published(spark, source_dir, "gold_condition", _gold_condition_df(spark, source_dir))


def gold_patient_summary(spark, source_dir):
    return _published(spark, source_dir, "gold_patient_summary", _summary_df(spark, source_dir))


def gold_clinical_summary(spark, source_dir):
    df = g.clinical_summary(
        _gold_patient_df(spark, source_dir),
        _gold_encounter_df(spark, source_dir),
        _gold_observation_df(spark, source_dir),
        _gold_condition_df(spark, source_dir),
    )
    return _published(spark, source_dir, "gold_clinical_summary", df)


def encounter_rollup(spark, source_dir):
    return g.encounter_rollup(_gold_encounter_df(spark, source_dir))


def observation_rollup(spark, source_dir):
    return g.observation_rollup(_gold_observation_df(spark, source_dir))


def condition_rollup(spark, source_dir):
    return g.condition_rollup(_gold_condition_df(spark, source_dir))


def gold_quality(spark, source_dir):
    tables = [
        ("gold_patient", "patient_id", _gold_patient_df),
        ("gold_encounter", "encounter_id", _gold_encounter_df),
        ("gold_observation", "observation_id", _gold_observation_df),
        ("gold_condition", "condition_id", _gold_condition_df),
    ]
    return _union([q.gold_quality(fn(spark, source_dir), name, key) for name, key, fn in tables])


# Reports ----------------------------------------------------------------------


def top_patients(spark, source_dir):
    return rp.top_patients(_summary_df(spark, source_dir), 20)


def top_observations(spark, source_dir):
    return rp.top_observations(_gold_observation_df(spark, source_dir), 20)


def top_conditions(spark, source_dir):
    return rp.top_conditions(_gold_condition_df(spark, source_dir), 20)


def encounter_mix(spark, source_dir):
    return rp.encounter_mix(_gold_encounter_df(spark, source_dir))


def recent_bronze(spark, source_dir):
    _start(spark)
    return rp.recent_bronze(_bronze(spark, source_dir, PATIENT), 20)


def bronze_duplicates(spark, source_dir):
    _start(spark)
    return _union(
        [
            rp.bronze_duplicates(df, SPECS[r].bronze_table, 20)
            for r, df in _all_bronze(spark, source_dir).items()
        ]
    )


def execution_history(spark, source_dir):
    _start(spark)
    return rp.execution_history(read_landed(spark, source_dir, "ingest_log"))


def latest_execution(spark, source_dir):
    _start(spark)
    return rp.latest_execution(read_landed(spark, source_dir, "ingest_log"))


def table_inventory(spark, source_dir):
    _start(spark)
    return inventory(spark, source_dir, INVENTORY_TABLES)


def stage_preview(spark, source_dir):
    _start(spark)
    return rp.preview(
        _flat(spark, source_dir, PATIENT),
        ["patient_id", "patient_full_name", "patient_gender"],
        10,
    )


# Bronze and log checks --------------------------------------------------------


def ingest_log_reconciliation(spark, source_dir):
    _start(spark)
    log = read_landed(spark, source_dir, "ingest_log")
    return br.ingest_log_reconciliation(log, _all_bronze(spark, source_dir))


def lookback_overlap(spark, source_dir):
    _start(spark)
    return _union(
        [
            br.lookback_overlap(df, SPECS[r].bronze_table)
            for r, df in _all_bronze(spark, source_dir).items()
        ]
    )


def stale_extractions(spark, source_dir):
    _start(spark)
    return _union(
        [
            br.stale_extractions(
                flatten(
                    _bronze(spark, source_dir, s),
                    s,
                    [s.key, "extraction_timestamp", "resource_last_updated"],
                ),
                s.key,
                s.resource,
            )
            for s in SPECS.values()
        ]
    )


def bronze_exact_dedup(spark, source_dir):
    """Compact every bronze table into the lake without exact repeats; the
    result lists each distinct row with its number of copies."""
    _start(spark)
    lake = Lake(spark, lake_for_source(spark, source_dir, "compacted"))
    parts = []
    for r, df in _all_bronze(spark, source_dir).items():
        name = SPECS[r].bronze_table
        deduped = br.exact_dedup(df, name)
        # One aggregation, written once: the copy counts are the result and
        # the compacted table is read from them.
        counted_path = lake.path(name + "_counted")
        deduped.write.mode("overwrite").parquet(counted_path)
        counted = spark.read.schema(deduped.schema).parquet(counted_path)
        compacted = counted.drop("table_name", "copies")
        gold_job.publish_partitioned(lake, name, compacted, ["ingestion_date"])
        parts.append(counted)
    return _union(parts)


def unresolved_references(spark, source_dir):
    facts = {s.resource: _current(spark, source_dir, s) for s in FACT_SPECS}
    return an.unresolved_references(facts, _gold_patient_df(spark, source_dir))


def patient_fact_load(spark, source_dir):
    _start(spark)
    flats = {
        s.resource.lower(): flatten(_bronze(spark, source_dir, s), s, ["patient_id"])
        for s in FACT_SPECS
    }
    return br.patient_fact_load(flats, 20)


# Clinical analytics -----------------------------------------------------------


def observation_value_stats(spark, source_dir):
    return an.observation_value_stats(_gold_observation_df(spark, source_dir))


def latest_observation_per_patient(spark, source_dir):
    return an.latest_observation_per_patient(_gold_observation_df(spark, source_dir))


def encounter_duration_by_class(spark, source_dir):
    return an.encounter_duration_by_class(_gold_encounter_df(spark, source_dir))


def daily_encounter_volume(spark, source_dir):
    return an.daily_encounter_volume(_gold_encounter_df(spark, source_dir))


def condition_prevalence_by_state(spark, source_dir):
    return an.condition_prevalence_by_state(
        _gold_condition_df(spark, source_dir), _gold_patient_df(spark, source_dir)
    )


def approx_patients_per_code(spark, source_dir):
    return an.approx_patients_per_code(_gold_observation_df(spark, source_dir))


def approx_value_quantiles(spark, source_dir):
    return an.approx_value_quantiles(_gold_observation_df(spark, source_dir))


def encounter_readmissions(spark, source_dir):
    return an.encounter_readmissions(_gold_encounter_df(spark, source_dir))


def observation_trend(spark, source_dir):
    return an.observation_trend(_gold_observation_df(spark, source_dir))


def daily_census(spark, source_dir):
    """Encounters in care on each day that the landed encounters cover."""
    extracted = F.col("extraction_timestamp")
    days = _bronze(spark, source_dir, ENCOUNTER).agg(
        F.to_date(F.min(extracted)).alias("first_day"), F.to_date(F.max(extracted)).alias("last_day")
    )
    return an.daily_census(_gold_encounter_df(spark, source_dir), days)


def overdue_observations(
    spark, source_dir, condition_code: str = "D002.2", observation_code: str = "L1009-0", max_days: int = 30
):
    """Patients to recall, because an active condition wasn't monitored lately."""
    newest = newest_extraction_date(_bronze(spark, source_dir, OBSERVATION))
    return an.overdue_observations(
        _gold_patient_df(spark, source_dir),
        _gold_condition_df(spark, source_dir),
        _gold_observation_df(spark, source_dir),
        F.lit(newest).cast("date"),
        condition_code,
        observation_code,
        max_days,
    )


def condition_pairs(spark, source_dir):
    """Conditions that occur together in the same patients, against chance."""
    return an.condition_pairs(_gold_condition_df(spark, source_dir))


def changes_since(spark, source_dir, since: str = DEFAULT_AS_OF_DATE):
    """Changes of the current records since a system was last served, with their gold rows."""
    for spec in SPECS.values():
        history(spark, source_dir, spec)
    return gold_job.deliver_changes(landed_lake(spark, source_dir), _run_date(spark, source_dir), since)


def deidentified_extract(spark, source_dir, secret: str | None = None):
    """Write the research extract of all current facts of known patients."""
    secret = secret or pseudonym_secret(spark, landed_lake(spark, source_dir).path("pseudonym_secret"))
    facts = deidentified_facts(
        _gold_patient_df(spark, source_dir),
        _gold_encounter_df(spark, source_dir),
        _gold_observation_df(spark, source_dir),
        _gold_condition_df(spark, source_dir),
        secret,
    )
    return _published(spark, source_dir, "research_extract", facts)


def bronze_partition_profile(spark, source_dir):
    _start(spark)
    return _union(
        [
            br.partition_profile(df, SPECS[r].bronze_table)
            for r, df in _all_bronze(spark, source_dir).items()
        ]
    )


# The whole daily run ------------------------------------------------------------


def run_end_to_end(spark, source_dir):
    """Land the raw pages on top of the landed history, advance silver and
    publish gold; returns gold row counts."""
    return run_daily(seeded_lake(spark, source_dir, "daily"), _pages(spark, source_dir))


def seeded_lake(spark, source_dir, scope: str) -> Lake:
    """A lake of its own that begins with the landed tables."""
    _start(spark)
    lake = Lake(spark, lake_for_source(spark, source_dir, scope))
    tables = {SPECS[r].bronze_table: df for r, df in _all_bronze(spark, source_dir).items()}
    seed_from_landed(lake, tables | {"ingest_log": read_landed(spark, source_dir, "ingest_log")})
    return lake


def daily_catch_up(spark, source_dir):
    """One daily run for every run of the raw pages, on top of the landed
    history; returns the gold row counts after each."""
    return catch_up(seeded_lake(spark, source_dir, f"catch_up/{uuid4().hex}"), _pages(spark, source_dir))


# Streams ------------------------------------------------------------------------


def stream_land_pages(spark, source_dir):
    """Land the raw pages as a stream; returns every landed row."""
    from clinlake.streaming.common import read_table_stream
    from clinlake.streaming.landing import run_land_pages

    _start(spark)
    lake = Lake(spark, lake_for_source(spark, source_dir, "page_landing"))
    return run_land_pages(lake, read_table_stream(spark, source_dir, "fhir_pages"))


def stream_current_observations(spark, source_dir):
    """Current flattened state of every observation, kept by a stream."""
    from clinlake.streaming.common import read_table_stream
    from clinlake.streaming.observations import run_current_observations

    _start(spark)
    root = lake_for_source(spark, source_dir, "stream_observations")
    stream = read_table_stream(spark, source_dir, OBSERVATION.bronze_table)
    return run_current_observations(spark, stream, root)


def stream_ingest_health(spark, source_dir):
    """Ingestion health per server and resource type, kept by a stream."""
    from clinlake.streaming.common import read_table_stream
    from clinlake.streaming.health import run_ingest_health

    _start(spark)
    root = lake_for_source(spark, source_dir, "stream_health")
    return run_ingest_health(spark, read_table_stream(spark, source_dir, "ingest_log"), root)
