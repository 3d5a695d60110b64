"""Landings behind a silver run, page bodies with faults, and instants."""

import uuid

import pytest
from pyspark.sql import functions as F

from clinlake.functions.json import is_valid_json
from clinlake.functions.temporal import parse_instant
from clinlake.operators.flatten import flatten
from clinlake.operators.history import replay_history
from clinlake.plans.lake import Lake
from clinlake.plans.silver import refresh_table, write_history
from clinlake.sources.tables import read_landed
from clinlake.specs import PATIENT


@pytest.fixture
def folder(spark):
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex}"


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_late_runs_and_servers_give_the_full_history(spark, sf001, folder):
    bronze = read_landed(spark, sf001, PATIENT.bronze_table)
    runs = [r[0] for r in bronze.select("extraction_timestamp").distinct().orderBy(F.desc("extraction_timestamp")).limit(2).collect()]
    late_run = F.col("extraction_timestamp") == F.lit(runs[1])
    other_server = (F.col("extraction_timestamp") == F.lit(runs[0])) & (F.col("source_page") == 1)
    lake = Lake(spark, folder)
    refresh_table(lake, PATIENT, bronze.where(~late_run & ~other_server))
    refresh_table(lake, PATIENT, bronze.where(~late_run))
    refresh_table(Lake(spark, folder), PATIENT, bronze)
    expected = rows(replay_history(flatten(bronze, PATIENT), PATIENT).select(*PATIENT.history_columns))
    assert rows(lake.require_history(PATIENT)) == expected
    files = sorted(lake.require_history(PATIENT).inputFiles())
    refresh_table(lake, PATIENT, bronze)
    assert sorted(lake.require_history(PATIENT).inputFiles()) == files


def test_a_stopped_write_leaves_the_history_in_place(spark, sf001, folder):
    lake = Lake(spark, folder)
    refresh_table(lake, PATIENT, read_landed(spark, sf001, PATIENT.bronze_table))
    before = rows(lake.require_history(PATIENT))
    broken = lake.require_history(PATIENT).withColumn(PATIENT.key, F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_history(lake, PATIENT, broken)
    assert rows(Lake(spark, folder).require_history(PATIENT)) == before
    write_history(lake, PATIENT, lake.require_history(PATIENT).where("is_current"))
    assert {r.is_current for r in lake.require_history(PATIENT).collect()} == {True}


@pytest.mark.parametrize(
    ("text", "valid"),
    [('{"a": [1]}', True), (" [1] ", True), ("3", True), ('{"a": 1} <html>502</html>', False), ('{"a": 1}, 2', False), ("[1]]", False), ('{"a": ', False), ("", False), (None, None)],
)
def test_text_after_a_document_makes_it_invalid(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_valid_json(F.col("t"))).first()[0] is valid


def test_a_bare_time_is_no_instant(spark):
    texts = spark.createDataFrame([("08:30",), ("T08:30:00Z",), ("2025-01-02T03:04:05+01:00",), ("2025-01-02",), ("2025",)], "t string")
    found = [r[0] for r in texts.select(parse_instant(F.col("t")).cast("string")).collect()]
    assert found == [None, None, "2025-01-02 02:04:05", "2025-01-02 00:00:00", "2025-01-01 00:00:00"]
