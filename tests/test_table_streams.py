"""Streams over landed tables that are stored as folders of files or as single
files. All rows are made up for the tests."""

import datetime as dt
import shutil
import tempfile
from glob import glob

import pytest

from clinlake import entrypoints as q
from clinlake.specs import BRONZE_SCHEMA

RUN = dt.datetime(2024, 2, 1, 2, 0)


@pytest.fixture(params=["folder", "file"])
def land(request):
    """Stores a table in the given layout and returns the folder of the landed tables."""

    def store(df, name):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        if request.param == "folder":
            df.repartition(2).write.parquet(f"{folder}/{name}.parquet")
        else:
            df.coalesce(1).write.parquet(f"{folder}/other/parts")
            shutil.copy(glob(f"{folder}/other/parts/*.parquet")[0], f"{folder}/{name}.parquet")
        return folder

    return store


def test_current_observations(spark, land):
    rows = [
        (k, "Observation", f'{{"id": "{k}", "status": "{status}"}}', RUN + dt.timedelta(days=day), "https://a.example.test/r4", 1, "2024-02-01")
        for k, status, day in [("o1", "final", 1), ("o1", "draft", 0), ("o2", "final", 0)]
    ]
    folder = land(spark.createDataFrame(rows, BRONZE_SCHEMA), "bronze_observation")
    found = q.stream_current_observations(spark, folder).select("observation_id", "observation_status").collect()
    assert sorted(map(tuple, found)) == [("o1", "final"), ("o2", "final")]


def test_ingest_health(spark, land):
    rows = [("https://a.example.test/r4", "Patient", s, n, "2024-02-01", RUN + dt.timedelta(hours=n)) for s, n in [("FAILED", 0), ("SUCCESS", 7)]]
    log = spark.createDataFrame(
        rows, "api_url_or_params string, resource_name string, status string, records_written long, ingestion_date string, execution_timestamp timestamp"
    )
    found = q.stream_ingest_health(spark, land(log, "ingest_log")).collect()
    assert list(map(tuple, found)) == [("a.example.test", "Patient", 2, 1, 7, "2024-02-01", "SUCCESS")]
