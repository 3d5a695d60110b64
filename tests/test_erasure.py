"""Erasing patients from a whole lake."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from clinlake.operators.flatten import flatten
from clinlake.operators.history import replay_history
from clinlake.plans.daily import run_daily
from clinlake.plans.erasure import entry_spans, erase_patients, is_about, without_entries
from clinlake.plans.lake import Lake
from clinlake.sources.tables import read_landed
from clinlake.specs import SPECS


@pytest.fixture
def folder(spark):
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex}"


@pytest.mark.parametrize(
    ("resource", "about"),
    [
        ({"resourceType": "Patient", "id": "7"}, True),
        ({"resourceType": "Patient", "id": "77"}, False),
        ({"resourceType": "Observation", "id": "7"}, False),
        ({"subject": {"reference": "Patient/7"}}, True),
        ({"subject": {"reference": "patient/7/_history/3"}}, True),
        ({"subject": {"reference": "https://a.example.test/r4/PATIENT/7"}}, True),
        ({"subject": {"reference": "Patient/71"}}, False),
        ({"subject": {"reference": "Patient/7/x"}}, False),
        ({"subject": {"reference": "OtherPatient/7"}}, False),
        ({"subject": {"reference": "Group/7"}}, False),
        ({"subject": "Patient/7"}, False),
        ({}, False),
    ],
)
def test_resources_about_a_patient(spark, resource, about):
    row = spark.createDataFrame([(json.dumps(resource),)], "r string").select(is_about(F.col("r"), ["7", "8"])).first()
    assert row[0] is about


def test_entries_are_cut_out_of_a_page_and_nothing_else():
    body = '{"id": "x, [", "entry" : [ {"a": [1.10, "]"]} , {"b": "\\"}"}, {}], "link": [{"entry": [1]}]}'
    assert [body[a:b] for a, b in entry_spans(body)] == ['{"a": [1.10, "]"]}', '{"b": "\\"}"}', "{}"]
    assert without_entries(body, [1]) == body.replace(' , {"b": "\\"}"}, {}', ",{}")
    assert json.loads(without_entries(body, [0, 1, 2]))["entry"] == []
    assert entry_spans('{"a": 1}') == entry_spans("[]") == entry_spans('{"entry": []}') == []


def test_no_layer_keeps_an_erased_patient(spark, sf001, folder):
    lake = Lake(spark, folder, bucket_rows=500)
    pages = read_landed(spark, sf001, "fhir_pages")
    about = F.contains("body", F.lit('Patient/1000000000"')) & (F.col("resource") == "Observation")
    pages = pages.where(F.col("run_ts") == pages.where(about).select(F.max("run_ts")).scalar())
    cut_off = pages.where("resource = 'Patient' and body is not null").orderBy("page_id").limit(1)
    broken = cut_off.withColumns({"base_url": F.lit("https://b.example.test"), "body": F.lit('{"entry": [{"id": "1000000000"')})
    run_daily(lake, pages.unionByName(broken))
    before = {s.bronze_table: lake.read_bronze(s.bronze_table) for s in SPECS.values()}
    kept = {t: b.where(~is_about(F.col("resource_json"), ["1000000000"])).count() for t, b in before.items()}
    held = {t: b.count() for t, b in before.items()}
    report = {r.table_name: tuple(r)[1:] for r in erase_patients(lake, ["1000000000"]).collect()}
    assert {t: report[t] for t in kept} == {t: (held[t], held[t] - kept[t], kept[t]) for t in kept}
    assert report["bronze_observation"][1] > 0 and report["raw_archive"][1] > 0
    everything = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    for table in [*before, "raw_archive", *[s.silver_table for s in SPECS.values()], "gold_patient", "gold_observation", "landings"]:
        path = lake.path(table) + ("/data" if table.startswith("silver") else "")
        stored = everything.option("mergeSchema", "true").parquet(path)
        text = F.to_json(F.struct("*"))
        assert stored.where(text.rlike(r"(?i)patient(/|_id\W+)1000000000\b")).isEmpty(), table
    for spec in SPECS.values():
        again = replay_history(flatten(lake.read_bronze(spec.bronze_table), spec), spec).select(*spec.history_columns)
        assert sorted(map(repr, lake.require_history(spec).collect())) == sorted(map(repr, again.collect()))
    assert {r.erased_rows for r in erase_patients(lake, ["1000000000", "unknown"]).collect()} == {0}


def test_an_escaped_reference_is_found(spark):
    # Made-up resources; the first spells the digit 7 as an escape.
    rows = [(r'{"subject": {"reference": "Patient\/7"}}',), (r'{"subject": {"reference": "Patient\/8"}}',)]
    found = spark.createDataFrame(rows, "r string").select(is_about(F.col("r"), ["7"])).collect()
    assert [r[0] for r in found] == [True, False]
