"""Rollups, summaries and top lists on made-up rows, with ties, facts of nobody and patients without facts."""

import datetime as dt

import pytest

from clinlake.operators import gold, reports

DAY = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    patient = "patient_id string, patient_full_name string, patient_gender string, birth_date date, patient_age long, patient_city string, patient_state string, patient_country string"
    patients = [(f"p{k}", f"N{k}", "female", DAY, k, "Ulm", "BW", "DE") for k in (1, 2, 3, 10)]
    encounters = [("e1", "p1", DAY), ("e2", "p1", None), ("e3", "p2", DAY), ("e4", "p2", DAY + dt.timedelta(days=4)), ("e5", "p10", None), ("e6", None, DAY), ("e7", "gone", DAY)]
    return (
        spark.createDataFrame(patients, patient),
        spark.createDataFrame(encounters, "encounter_id string, patient_id string, encounter_date date"),
        spark.createDataFrame([("o1", "p1"), ("o2", "p1"), ("o3", "p1"), ("o4", None)], "observation_id string, patient_id string"),
        spark.createDataFrame([("c1", "p3")], "condition_id string, patient_id string"),
    )


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_rollups_count_facts_without_a_patient_too(tables):
    _, encounters, observations, conditions = tables
    assert rows(gold.encounter_rollup(encounters)) == sorted(
        [("p1", 2, DAY, DAY), ("p2", 2, DAY, DAY + dt.timedelta(days=4)), ("p10", 1, None, None), (None, 1, DAY, DAY), ("gone", 1, DAY, DAY)], key=str
    )
    assert rows(gold.observation_rollup(observations)) == sorted([("p1", 3), (None, 1)], key=str)
    assert rows(gold.condition_rollup(conditions)) == [("p3", 1)]


def test_summaries_have_one_row_for_each_patient(tables):
    summary = gold.patient_summary(*tables)
    totals = summary.select("patient_id", "total_encounters", "total_observations", "total_conditions", "last_encounter_date")
    assert rows(totals) == sorted(
        [("p1", 2, 3, 0, DAY), ("p2", 2, 0, 0, DAY + dt.timedelta(days=4)), ("p3", 0, 0, 1, None), ("p10", 1, 0, 0, None)], key=str
    )
    assert rows(gold.clinical_summary(*tables)) == sorted(
        [("p1", "female", 1, "BW", 2, 3, 0), ("p2", "female", 2, "BW", 2, 0, 0), ("p3", "female", 3, "BW", 0, 0, 1), ("p10", "female", 10, "BW", 1, 0, 0)], key=str
    )


def test_busiest_patients_first(tables):
    top = reports.top_patients(gold.patient_summary(*tables), 3).collect()
    assert [(r.patient_id, r.total_encounters) for r in top] == [("p1", 2), ("p2", 2), ("p10", 1)]


def test_most_frequent_codes_first(spark):
    observed = [("b", "B"), ("a", None), ("b", "B"), ("a", "A"), (None, None)]
    top = reports.top_observations(spark.createDataFrame(observed, "observation_code string, observation_display string"), 2).collect()
    assert [tuple(r)[:2] for r in top] == [("b", "B"), ("a", "A")] and top[0][2] == 2
