"""Spark queries against reference SQL run by DuckDB on the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from clinlake import entrypoints as q
from clinlake.reference_sql import reference_sql

TABLES = (
    "bronze_patient",
    "bronze_encounter",
    "bronze_observation",
    "bronze_condition",
    "ingest_log",
    "fhir_pages",
)


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, sf01, duck, name):
    sql = reference_sql()[name]
    want = duck.execute(sql).fetchall()
    got_df = getattr(q, name)(spark, sf01)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got[0]) == len(want[0]) if got and want else True
    assert _rows(got) == _rows(want)
