"""A patient history kept over several daily runs through the silver job:
created, changed, unchanged on an untracked change, changed back, repeated.
All records are made up for the tests."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from clinlake.operators.flatten import flatten
from clinlake.plans.lake import Lake
from clinlake.plans.silver import advance_table
from clinlake.specs import BRONZE_SCHEMA, PATIENT


def patient(pid, city, deceased=False, updated="2024-01-30T10:00:00Z"):
    return json.dumps(
        {
            "resourceType": "Patient",
            "id": pid,
            "meta": {"lastUpdated": updated},
            "gender": "female",
            "deceasedBoolean": deceased,
            "name": [{"family": "Stone", "given": ["Ada"]}],
            "address": [{"city": city, "state": "WY", "country": "GB"}],
        }
    )


def test_daily_runs_keep_a_type_2_history(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")
    landed = []
    runs = [
        (dt.datetime(2024, 2, 1), [patient("p1", "Leeds"), patient("p2", "Hull")], (2, 2, 0)),
        (dt.datetime(2024, 2, 2), [patient("p1", "York"), patient("p2", "Hull"), patient("p3", "Ely")], (4, 3, 1)),
        (dt.datetime(2024, 2, 3), [patient("p2", "Hull", deceased=True)], (4, 3, 1)),
        (dt.datetime(2024, 2, 4), [patient("p1", "Leeds")], (5, 3, 2)),
    ]
    for run, docs, (total, current, closed) in runs:
        landed += [(json.loads(d)["id"], "Patient", d, run, "u", 1, run.strftime("%Y-%m-%d")) for d in docs]
        bronze = spark.createDataFrame(landed, BRONZE_SCHEMA)
        advance_table(lake, PATIENT, flatten(bronze, PATIENT))
        h = lake.history(PATIENT)
        assert (h.count(), h.filter("is_current").count(), h.filter("not is_current").count()) == (
            total,
            current,
            closed,
        ), run

    # Nothing new: the table is not rewritten.
    before = lake.history(PATIENT).inputFiles()
    opened = advance_table(lake, PATIENT, flatten(spark.createDataFrame(landed, BRONZE_SCHEMA), PATIENT))
    assert opened == 0 and lake.history(PATIENT).inputFiles() == before

    p1 = lake.history(PATIENT).filter(F.col("patient_id") == "p1").orderBy("created_timestamp").collect()
    assert [(r.patient_city, r.effective_start_date, r.effective_end_date, r.is_current) for r in p1] == [
        ("Leeds", dt.date(2024, 2, 1), dt.date(2024, 2, 2), False),
        ("York", dt.date(2024, 2, 2), dt.date(2024, 2, 4), False),
        ("Leeds", dt.date(2024, 2, 4), dt.date(9999, 12, 31), True),
    ]
    assert p1[0].record_hash == p1[2].record_hash
    assert p1[0].updated_timestamp == dt.datetime(2024, 2, 2)
    p2 = lake.history(PATIENT).filter(F.col("patient_id") == "p2").collect()
    assert len(p2) == 1 and p2[0].patient_deceased == "false"


def test_history_integrity_is_clean_and_finds_faults(spark, odd):
    from clinlake.operators.history import replay_history
    from clinlake.operators.quality import history_integrity

    bronze = spark.read.parquet(f"{odd}/{PATIENT.bronze_table}.parquet")
    history = replay_history(flatten(bronze, PATIENT), PATIENT)
    clean = history_integrity(history, "silver_patient", "patient_id").first()
    assert clean.keys > 0 and clean.versions == history.count()
    assert (clean.gaps, clean.overlaps, clean.current_not_last, clean.closed_but_open) == (0, 0, 0, 0)
    assert (clean.keys_without_current, clean.keys_with_many_current) == (0, 0)

    broken = history.withColumn("is_current", F.lit(True))
    faults = history_integrity(broken, "silver_patient", "patient_id").first()
    assert faults.keys_with_many_current > 0 and faults.current_not_last > 0
