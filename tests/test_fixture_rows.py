"""Hand-written resources with known hashes and gold values, and the edge
cases of flattening and typing. All records are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clinlake.operators import gold as g
from clinlake.operators import quality as q
from clinlake.operators.flatten import flatten
from clinlake.operators.history import replay_history
from clinlake.specs import BRONZE_SCHEMA, CONDITION, ENCOUNTER, OBSERVATION, PATIENT

RUN = dt.datetime(2024, 2, 1, 0, 0)

PATIENT_JSON = (
    '{"resourceType":"Patient","id":"p1","meta":{"lastUpdated":"2024-01-30T10:00:00Z"},'
    '"active":true,"gender":" Female ","birthDate":"1980-06-15",'
    '"name":[{"family":"Stone","given":["Ada","Mae"]}],'
    '"address":[{"city":"Leeds","state":"WY","country":"GB"}]}'
)
ENCOUNTER_JSON = (
    '{"resourceType":"Encounter","id":"e1","status":"Finished","class":{"code":"AMB"},'
    '"period":{"start":"2024-01-01T23:30:00-05:00","end":"2024-01-02T00:15:30-05:00"},'
    '"subject":{"reference":"Patient/p1"}}'
)
OBSERVATION_JSON = (
    '{"resourceType":"Observation","id":"o1","status":"final",'
    '"code":{"coding":[{"code":"8867-4","display":"Heart rate"}]},'
    '"valueQuantity":{"value":72.50,"unit":"beats/min"},'
    '"effectiveDateTime":"2024-01-02T08:00:00Z","subject":{"reference":"Patient/p1"}}'
)
CONDITION_JSON = (
    '{"resourceType":"Condition","id":"c1","clinicalStatus":{"coding":[{"code":"Active"}]},'
    '"verificationStatus":{"coding":[{"code":"confirmed"}]},'
    '"code":{"coding":[{"code":"38341003","display":"Hypertension"}]},'
    '"onsetDateTime":"2020-05","subject":{"reference":"Patient/p1"}}'
)


def bronze(spark, *docs, run=RUN, page=1):
    rows = []
    for doc in docs:
        text = doc if isinstance(doc, str) else json.dumps(doc)
        rid = json.loads(text).get("id") if text.startswith("{") else None
        rows.append((rid, "X", text, run, "https://fhir.example.test/base/X", page, run.strftime("%Y-%m-%d")))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_hashes_of_the_four_resources(spark):
    cases = [
        (PATIENT, PATIENT_JSON, "b8c74d22b22d2b7268c163f137dee6c2248e42ef620778f08ab78b4acafe6145"),
        (ENCOUNTER, ENCOUNTER_JSON, "3839f741638cf3194120deb8e72e30db5b8c3ade898bca8f6acb40a0c12aef97"),
        (OBSERVATION, OBSERVATION_JSON, "97937764d241ea0e88f485940e26275603bf1020612b1641f13bb8453fe0b16e"),
        (CONDITION, CONDITION_JSON, "a8561837b0decf7a163b409302e77ecfc2d47415973c4a9bb720cc3173b01b80"),
    ]
    for spec, doc, expected in cases:
        history = replay_history(flatten(bronze(spark, doc), spec), spec)
        assert one(history).record_hash == expected, spec.resource


def test_gold_values_of_the_hand_written_rows(spark):
    as_of = F.lit("2024-02-01").cast("date")
    p = one(g.gold_patient(replay_history(flatten(bronze(spark, PATIENT_JSON), PATIENT), PATIENT), as_of))
    assert p.patient_age == 43 and p.birth_date == dt.date(1980, 6, 15)
    assert p.patient_gender == "female" and p.patient_full_name == "Ada Stone"
    e = one(g.gold_encounter(replay_history(flatten(bronze(spark, ENCOUNTER_JSON), ENCOUNTER), ENCOUNTER)))
    assert e.encounter_date == dt.date(2024, 1, 2)
    assert e.encounter_duration_minutes == 45.5
    assert e.patient_id == "p1" and e.encounter_status == "finished" and e.encounter_class == "AMB"
    o = one(g.gold_observation(replay_history(flatten(bronze(spark, OBSERVATION_JSON), OBSERVATION), OBSERVATION)))
    assert o.observation_value == "72.5" and o.observation_value_numeric == 72.5
    c = one(g.gold_condition(replay_history(flatten(bronze(spark, CONDITION_JSON), CONDITION), CONDITION)))
    assert c.onset_date == dt.date(2020, 5, 1) and c.condition_clinical_status == "active"


def test_nameless_patient_hashes_twelve_pipes(spark):
    row = one(flatten(bronze(spark, '{"id":"p2","name":[]}'), PATIENT))
    assert row.patient_full_name == ""
    assert row.patient_family_name is None and row.patient_gender is None
    h = one(replay_history(flatten(bronze(spark, '{"id":"p2","name":[]}'), PATIENT), PATIENT))
    import hashlib

    assert h.record_hash == hashlib.sha256(b"|" * 12).hexdigest()


def test_flatten_edge_cases(spark):
    docs = [
        {"id": "o2", "valueString": "high", "subject": {"reference": "Patient/p1/_history/2"}},
        {"id": "o3", "valueQuantity": {"value": 25200000.0}, "subject": {"reference": "Group/g1"}},
        {"id": "o4", "status": "\tFinal ", "code": {"coding": [{"code": "x"}, "junk"]}},
        {"id": "", "status": " FINAL "},
        {"resourceType": "Observation"},
    ]
    rows = {r.observation_id: r for r in flatten(bronze(spark, *docs, "[1,2]", "{}"), OBSERVATION).collect()}
    assert set(rows) == {"o2", "o3", "o4", ""}
    assert rows["o2"].observation_value is None and rows["o2"].patient_id == "p1/_history/2"
    assert rows["o3"].observation_value == "2.52E7" and rows["o3"].patient_id == "Group/g1"
    assert rows["o3"].observation_effective is None
    assert rows["o4"].observation_status == "\tfinal"
    assert rows["o4"].observation_code == "x"
    assert rows["o4"].patient_id is None
    assert rows[""].observation_status == "final"


def test_birth_dates_and_ages(spark):
    df = spark.createDataFrame(
        [("1980", "2024-02-01"), ("junk", "2024-02-01"), (None, "2024-02-01"),
         ("2000-02-29", "2023-02-28"), ("2000-02-29", "2024-02-28"), ("2030-01-01", "2024-02-01"),
         ("1980-5", "2024-02-01"), ("2024-03-01T23:30:00-05:00", "2024-03-02")],
        "b string, a string",
    )
    from clinlake.functions.temporal import age_in_years, leading_date

    out = df.select(
        leading_date(F.col("b")).alias("d"),
        age_in_years(leading_date(F.col("b")), F.col("a").cast("date")).alias("age"),
    ).collect()
    assert [r.age for r in out] == [44, None, None, 23, 23, -6, 43, 0]
    assert out[6].d == dt.date(1980, 5, 1)
    assert out[7].d == dt.date(2024, 3, 1)


def test_durations_and_numeric_values(spark):
    from clinlake.functions.temporal import parse_instant, whole_minutes_between
    from clinlake.functions.text import decimal_or_null

    df = spark.createDataFrame(
        [("2024-01-01T10:00:00Z", None, ">5"), ("2024-01-01T10:00:00Z", "2024-01-01T09:00:00Z", " 1e3 "),
         ("2024-01-01", "2024-01-01T00:30:59.9Z", "NaN")],
        "s string, e string, v string",
    )
    out = df.select(
        whole_minutes_between(parse_instant(F.col("s")), parse_instant(F.col("e"))).alias("m"),
        decimal_or_null(F.col("v")).alias("n"),
    ).collect()
    assert out[0].m is None and out[0].n is None
    assert out[1].m == -60.0 and out[1].n == 1000.0
    assert out[2].m == 30.98333333333333 or abs(out[2].m - 30.9833333) < 1e-6
    assert out[2].n is None


def test_gold_quality_counts_duplicated_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "patient_id string")
    r = one(q.gold_quality(df, "gold_patient", "patient_id"))
    assert (r.total_rows, r.null_key_rows, r.duplicate_keys) == (6, 2, 2)


def test_later_extraction_wins_even_when_older(spark):
    older = '{"id":"p1","meta":{"lastUpdated":"2024-01-30T10:00:00Z"},"gender":"male"}'
    newer = '{"id":"p1","meta":{"lastUpdated":"2024-01-31T10:00:00Z"},"gender":"female"}'
    nolu = '{"id":"p1","gender":"other"}'
    later = dt.datetime(2024, 2, 2)
    df = bronze(spark, newer).unionByName(bronze(spark, older, run=later)).unionByName(bronze(spark, nolu, run=later))
    history = replay_history(flatten(df, PATIENT), PATIENT)
    current = one(history.filter("is_current"))
    assert current.patient_gender == "male"
    assert history.count() == 2


def test_flatten_subset_equals_full_flatten(spark, odd):
    from clinlake.specs import SPECS

    for spec in SPECS.values():
        b = spark.read.parquet(f"{odd}/{spec.bronze_table}.parquet")
        cols = [spec.key, "extraction_timestamp", "resource_last_updated"]
        if spec.is_fact:
            cols.append("patient_id")
        full = flatten(b, spec).select(*cols)
        assert sorted(map(tuple, full.collect()), key=repr) == sorted(
            map(tuple, flatten(b, spec, cols).collect()), key=repr
        )
