"""The windowed one-pass history equals a run-by-run replay in plain Python,
and the incremental and restart paths equal the full replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinlake.operators.flatten import flatten
from clinlake.operators.history import advance_history, apply_step, replay_history
from clinlake.specs import BRONZE_SCHEMA, OBSERVATION, SPECS
from tests import replay as ref


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df, cols):
    return sorted(
        (tuple(_naive(r[c]) for c in cols) for r in df.select(*cols).collect()),
        key=repr,
    )


@pytest.mark.parametrize("resource", list(SPECS))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_history_matches_run_by_run_replay(spark, request, folder, resource):
    src = request.getfixturevalue(folder)
    spec = SPECS[resource]
    bronze = spark.read.parquet(f"{src}/{spec.bronze_table}.parquet")
    got = replay_history(flatten(bronze, spec), spec)
    expected = ref.replay(ref.flatten_rows(ref.read_bronze(src, spec.bronze_table), spec), spec)
    cols = list(spec.history_columns)
    want = sorted((tuple(v[c] for c in cols) for v in expected), key=repr)
    assert _rows(got, cols) == want


def test_flatten_matches_python(spark, odd):
    for spec in SPECS.values():
        bronze = spark.read.parquet(f"{odd}/{spec.bronze_table}.parquet")
        got = _rows(flatten(bronze, spec), list(spec.flat_columns))
        rows = ref.flatten_rows(ref.read_bronze(odd, spec.bronze_table), spec)
        want = sorted((tuple(r[c] for c in spec.flat_columns) for r in rows), key=repr)
        assert got == want, spec.resource


def test_incremental_and_restart_equal_full_replay(spark, odd):
    spec = SPECS["Patient"]
    flat = flatten(spark.read.parquet(f"{odd}/{spec.bronze_table}.parquet"), spec)
    full = replay_history(flat, spec)
    last = flat.agg(F.max("extraction_timestamp")).first()[0]
    before = replay_history(flat.filter(F.col("extraction_timestamp") < F.lit(last)), spec)
    before = spark.createDataFrame(before.collect(), spec.history_schema)
    cols = list(spec.history_columns)

    # Incremental: only the newest extraction is read.
    step = advance_history(before, flat.filter(F.col("extraction_timestamp") == F.lit(last)), spec)
    incremental = apply_step(before, step.new_versions, step.closings, spec)
    assert _rows(incremental, cols) == _rows(full, cols)

    # Stopped after closing, before appending: a rerun repairs the history.
    stopped = apply_step(before, step.new_versions.limit(0), step.closings, spec)
    stopped = spark.createDataFrame(stopped.collect(), spec.history_schema)
    rerun = advance_history(stopped, flat, spec)
    repaired = apply_step(stopped, rerun.new_versions, rerun.closings, spec)
    assert _rows(repaired, cols) == _rows(full, cols)

    # Repeating a complete run changes nothing.
    again = advance_history(spark.createDataFrame(full.collect(), spec.history_schema), flat, spec)
    assert again.new_versions.count() == 0
    assert again.closings.count() == 0


@pytest.mark.parametrize("resource", list(SPECS))
def test_latest_rows_match_python_winners(spark, odd, resource):
    from clinlake.operators.latest import latest_resource_rows

    spec = SPECS[resource]
    bronze = spark.read.parquet(f"{odd}/{spec.bronze_table}.parquet")
    got = latest_resource_rows(flatten(bronze, spec), spec)
    rows = ref.flatten_rows(ref.read_bronze(odd, spec.bronze_table), spec)
    best, seen = {}, {}
    for r in rows:
        k = r[spec.key]
        seen[k] = seen.get(k, 0) + 1
        if k not in best or ref.winner_key(r, spec) > ref.winner_key(best[k], spec):
            best[k] = r
    want = sorted(
        (
            (spec.resource, k, r["extraction_timestamp"], r["resource_last_updated"], r["source_page"], seen[k])
            for k, r in best.items()
        ),
        key=repr,
    )
    assert _rows(got, got.columns) == want


def _winner(rows, spec):
    best = {}
    for r in rows:
        k = r[spec.key]
        if k not in best or ref.winner_key(r, spec) > ref.winner_key(best[k], spec):
            best[k] = r
    return best


@pytest.mark.parametrize("resource", ["Patient", "Condition"])
def test_run_changes_and_last_run_match_replay(spark, odd, resource):
    from clinlake.operators.history import last_run_detect, run_changes

    spec = SPECS[resource]
    bronze = spark.read.parquet(f"{odd}/{spec.bronze_table}.parquet")
    flat = flatten(bronze, spec)
    history = replay_history(flat, spec)
    runs = bronze.select(F.col("extraction_timestamp").alias("run_ts"))
    got = {r.run_ts: r for r in run_changes(history, runs, spec).collect()}

    rows = ref.flatten_rows(ref.read_bronze(odd, spec.bronze_table), spec)
    all_runs = sorted({r["extraction_timestamp"] for r in ref.read_bronze(odd, spec.bronze_table)})
    current = {}
    total = 0
    for run in all_runs:
        source = _winner([r for r in rows if r["extraction_timestamp"] <= run], spec)
        new = changed = 0
        for k, r in source.items():
            h = ref.row_hash(r, spec)
            if k not in current:
                new += 1
            elif current[k] != h:
                changed += 1
            current[k] = h
        total += new + changed
        g = got[run]
        assert (g.new_keys, g.changed_keys, g.unchanged_keys) == (new, changed, len(source) - new - changed)
        assert (g.current_after, g.total_after) == (len(current), total)

    last = all_runs[-1]
    source = _winner(rows, spec)
    target = _winner([r for r in rows if r["extraction_timestamp"] < last], spec)
    detected = {r.resource_id: r for r in last_run_detect(flat, flat, spec).collect()}
    assert set(detected) == set(source)
    for k, r in source.items():
        s_hash = ref.row_hash(r, spec)
        t_hash = ref.row_hash(target[k], spec) if k in target else None
        change = "new" if t_hash is None else ("changed" if t_hash != s_hash else "unchanged")
        assert (detected[k].source_hash, detected[k].target_hash, detected[k].change) == (s_hash, t_hash, change)


def test_a_history_takes_one_shuffle(spark):
    bronze = spark.createDataFrame([], BRONZE_SCHEMA).unionByName(spark.range(9).selectExpr(
        "string(id) resource_id", "'Observation' resource_type", "concat('{\"id\": \"', id, '\"}') resource_json", "timestamp'2024-02-01' extraction_timestamp",
        "'x' api_url_or_params", "1L source_page", "'2024-02-01' ingestion_date"))
    plan = replay_history(flatten(bronze, OBSERVATION), OBSERVATION)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
