"""Gaps of the search window, overdue observations and the research extract, on made-up rows."""

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from clinlake.functions.hashing import keyed_hash
from clinlake.operators.analytics import overdue_observations
from clinlake.operators.extract import deidentified_facts

DAY = dt.date(2025, 3, 1)


def on(n):
    return DAY + dt.timedelta(days=n)


def facts(spark):
    patients = [("p1", "Ann", "female", "BY", 34), ("p2", "Bo", "male", None, 97), ("p3", "Cy", None, "NI", None), ("p4", "Di", None, None, 89)]
    conditions = [("p1", "C", "active", on(9)), ("p1", "C", "active", None), ("p2", "C", "active", None), ("p3", "C", "resolved", on(2)), ("p9", "C", "active", on(1))]
    observations = [
        ("p1", "O", None, on(3), 1.5, "mg"), ("p1", "O", "entered-in-error", on(8), 2.0, "mg"), ("p1", "O", "final", on(30), 2.0, "mg"),
        ("p2", "O", "final", on(3), None, "mg"), ("p2", "X", "final", on(3), 4.0, None), (None, "O", "final", on(3), 4.0, None),
    ]
    encounters = [("p1", "finished", "AMB", on(-4)), ("p3", None, None, None)]
    return (
        spark.createDataFrame(patients, "patient_id string, patient_full_name string, patient_gender string, patient_state string, patient_age long"),
        spark.createDataFrame(encounters, "patient_id string, encounter_status string, encounter_class string, encounter_date date"),
        spark.createDataFrame(observations, "patient_id string, observation_code string, observation_status string, observation_date date, observation_value_numeric double, observation_unit string"),
        spark.createDataFrame(conditions, "patient_id string, condition_code string, condition_clinical_status string, onset_date date"),
    )


def test_patients_whose_observation_is_overdue(spark):
    patients, _, observations, conditions = facts(spark)
    found = lambda day, most: sorted(map(tuple, overdue_observations(patients, conditions, observations, F.lit(day), "C", "O", most).collect()))
    assert found(on(10), 7) == [("p1", "Ann", on(3), 7, False), ("p2", "Bo", None, None, True)]
    assert found(on(10), 6)[0] == ("p1", "Ann", on(3), 7, True)


def test_extract_names_no_patient_and_no_day(spark):
    extract = deidentified_facts(*facts(spark), "made-up secret")
    key = lambda patient: hmac.new(b"made-up secret", patient.encode(), "sha256").hexdigest()
    rows = sorted(map(tuple, extract.collect()), key=str)
    expected = [
        (key("p1"), "encounter", "finished", "AMB", None, None, "female", "BY", 34, 0),
        (key("p1"), "observation", None, "O", 1.5, "mg", "female", "BY", 34, 7),
        (key("p1"), "observation", "entered-in-error", "O", 2.0, "mg", "female", "BY", 34, 12),
        (key("p1"), "observation", "final", "O", 2.0, "mg", "female", "BY", 34, 34),
        (key("p1"), "condition", "active", "C", None, None, "female", "BY", 34, 13),
        (key("p1"), "condition", "active", "C", None, None, "female", "BY", 34, None),
        (key("p2"), "observation", "final", "O", None, "mg", "male", None, 90, 0),
        (key("p2"), "observation", "final", "X", 4.0, None, "male", None, 90, 0),
        (key("p2"), "condition", "active", "C", None, None, "male", None, 90, None),
        (key("p3"), "encounter", None, None, None, None, None, "NI", None, None),
        (key("p3"), "condition", "resolved", "C", None, None, None, "NI", None, 0),
    ]
    assert rows == sorted(expected, key=str)


def test_keyed_hash_of_any_text_and_secret(spark):
    for secret in ("s", "é" * 40, "x" * 64):
        found = spark.createDataFrame([("",), ("日本",), (None,)], "t string").select(keyed_hash(F.col("t"), secret)).collect()
        assert [r[0] for r in found] == [*[hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in ("", "日本")], None]
