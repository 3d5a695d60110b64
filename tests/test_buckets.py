"""Histories in key buckets, and the landings that are recorded for each bronze file."""

import json
import uuid

import pytest
from pyspark.sql import functions as F
from clinlake.plans.lake import Lake
from clinlake.plans.silver import refresh_table
from clinlake.sources.buckets import BucketTable
from clinlake.specs import BRONZE_SCHEMA, PATIENT


@pytest.fixture
def folder(spark):
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex}"


def landed(spark, day, ids, city="Ulm"):
    """Bronze rows of one made-up run."""
    url = "https://fhir.example.test/Patient"
    rows = [(str(k), "Patient", json.dumps({"resourceType": "Patient", "id": str(k), "address": [{"city": city}]}), url, 1, day) for k in ids]
    columns = "resource_id string, resource_type string, resource_json string, api_url_or_params string, source_page long, ingestion_date string"
    frame = spark.createDataFrame(rows, columns).withColumn("extraction_timestamp", F.col("ingestion_date").cast("timestamp"))
    return frame.select(*BRONZE_SCHEMA.names)


def add(frame, path):
    frame.write.mode("append").parquet(path)
    return frame.sparkSession.read.parquet(path)


def test_a_small_change_rewrites_only_its_buckets(spark, folder):
    lake, source = Lake(spark, folder, bucket_rows=10), f"{folder}/landed"
    refresh_table(lake, PATIENT, add(landed(spark, "2025-01-06", range(100)), source), source)
    before = set(lake.require_history(PATIENT).inputFiles())
    assert lake.history_table(PATIENT).buckets() == 16
    refresh_table(lake, PATIENT, add(landed(spark, "2025-01-07", [3], "Bonn"), source), source)
    history = lake.require_history(PATIENT)
    after = set(history.inputFiles())
    assert len(before - after) == 1 and len(after - before) == 2  # a current version was split from a closed one
    assert history.count() == 101 and spark.table(lake.table("silver_patient")).count() == 101
    found = history.where("patient_id = '3'").orderBy("created_timestamp").select("patient_city", "is_current", F.col("effective_end_date").cast("string")).collect()
    assert [tuple(r) for r in found] == [("Ulm", False, "2025-01-07"), ("Bonn", True, "9999-12-31")]


def test_a_change_is_applied_without_shuffling_the_history(spark, folder, monkeypatch):
    lake, source, plans = Lake(spark, folder), f"{folder}/landed", []
    refresh_table(lake, PATIENT, add(landed(spark, "2025-01-06", range(100)), source), source)
    replace = BucketTable.replace

    def noting_the_plan(table, rows, *more):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(table, rows, *more)

    monkeypatch.setattr(BucketTable, "replace", noting_the_plan)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")  # as if the history were large
    try:
        refresh_table(lake, PATIENT, add(landed(spark, "2025-01-07", [3, 100], "Bonn"), source), source)
    finally:
        spark.conf.unset(threshold)
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]
    assert lake.require_history(PATIENT).count() == 102 and lake.require_history(PATIENT).where("is_current").count() == 101


def test_more_buckets_as_the_table_grows(spark, folder):
    lake, source = Lake(spark, folder, bucket_rows=10), f"{folder}/landed"
    refresh_table(lake, PATIENT, add(landed(spark, "2025-01-06", range(10)), source), source)
    assert lake.history_table(PATIENT).buckets() == 1
    refresh_table(lake, PATIENT, add(landed(spark, "2025-01-07", range(5, 70)), source), source)
    assert lake.history_table(PATIENT).buckets() == 8
    assert lake.require_history(PATIENT).count() == lake.require_history(PATIENT).select("patient_id").distinct().count() == 70


def test_no_row_is_read_while_the_files_stay_the_same(spark, folder):
    lake, source = Lake(spark, folder), f"{folder}/landed"
    bronze = add(landed(spark, "2025-01-06", range(5)), source)
    refresh_table(lake, PATIENT, bronze, source)
    unreadable = bronze.withColumn("resource_json", F.raise_error(F.lit("read")).cast("string"))
    refresh_table(lake, PATIENT, unreadable, source)
    files = set(lake.read("bronze_patient_files").inputFiles())
    bronze = add(landed(spark, "2025-01-07", [9]), source)
    refresh_table(lake, PATIENT, bronze, source)
    new = set(lake.read("bronze_patient_files").inputFiles()) - files
    recorded = spark.read.parquet(*new)
    assert [r.landed_rows for r in recorded.collect()] == [1]  # only the new file was read for its landings
    assert lake.require_history(PATIENT).count() == 6


def test_stopped_and_superseded_writes(spark, folder):
    table = BucketTable(spark, folder, spark.createDataFrame([], "id long, old boolean").schema, "id", "old")
    rows = spark.range(40).withColumn("old", F.col("id") < 20)
    table.replace(rows, count=4)
    changed = table.changed_buckets(rows.where("id = 1"))
    assert len(changed) == 1
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read(changed).withColumn("id", F.raise_error(F.lit("stopped")).cast("long")), changed)
    assert sorted(table.read().collect()) == sorted(rows.collect())
    table.replace(table.read(changed).where("id <> 1 and not old"), changed)
    kept = {r.id for r in table.read().collect()}
    assert 1 not in kept and len(kept) < 40
    everything = lambda: {r.id for r in spark.read.parquet(f"{folder}/data").collect()}
    assert 1 in everything()
    table.clear_superseded()
    assert everything() == kept == {r.id for r in table.read().collect()}
    table.replace(table.read().where("false"))
    assert table.exists() and table.read().isEmpty()
