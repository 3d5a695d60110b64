"""Readmissions, trends and census on small rows with known results."""

from datetime import datetime

from pyspark.sql import functions as F

from clinlake.operators import analytics as an


def instant(text):
    return text and datetime.fromisoformat(text + "+00:00")


def encounters(spark, rows):
    made = [(p, c, s, instant(a), instant(b)) for p, c, s, a, b in rows]
    frame = spark.createDataFrame(made, "patient_id string, encounter_class string, encounter_status string, encounter_start timestamp, encounter_end timestamp")
    return frame.withColumn("encounter_date", F.to_date("encounter_start"))


def test_readmissions_within_thirty_days(spark):
    found = an.encounter_readmissions(encounters(spark, [
        ("p", "imp", "finished", "2025-01-01T00:00", "2025-01-02T00:00"),
        ("p", "amb", None, "2025-02-01T00:00", "2025-02-01T00:00"),  # exactly 30 days later, and without duration
        ("p", "amb", "finished", "2025-02-01T00:00", None),  # starts together with the one before
        ("p", "amb", "finished", "2025-03-03T00:01", None),  # one minute late
        ("p", "amb", "planned", "2025-02-02T00:00", None),
        ("q", None, "finished", "2025-01-05T00:00", "2025-01-04T00:00"),
        ("q", None, "finished", "2025-01-06T00:00", None),
    ]))
    assert {r.encounter_class: (r.encounters, r.readmissions) for r in found.collect()} == {"imp": (1, 0), "amb": (3, 2), None: (2, 0)}


def test_trend_compares_equal_units_only(spark):
    schema = "observation_id string, patient_id string, observation_code string, observation_status string, observation_effective timestamp, observation_unit string, observation_value_numeric double"
    rows = [("b", 1.0, "kg", "T00:00:00.9"), ("a", 3.0, "kg", "T00:00:02"), ("c", 2.0, "kg", "T00:00:02"), ("d", 5.0, None, "T00:01:00"), ("e", None, "kg", "T00:02:00")]
    table = spark.createDataFrame([(i, "p", "w", None, instant("2025-01-01" + t), u, v) for i, v, u, t in rows], schema)
    found = {r.observation_id: (r.previous_observation_id, r.value_change, r.seconds_between) for r in an.observation_trend(table).collect()}
    assert found == {"b": (None, None, None), "a": ("b", 2.0, 2), "c": ("a", -1.0, 0), "d": ("c", None, 58)}


def test_census_covers_open_and_clipped_stays(spark):
    days = spark.sql("select date'2025-01-02' first_day, date'2025-01-04' last_day")
    found = an.daily_census(encounters(spark, [
        ("p", "imp", "finished", "2024-12-30T00:00", "2025-01-02T10:00"),
        ("p", "imp", "in-progress", "2025-01-03T00:00", None),
        ("q", "imp", "finished", "2025-01-03T00:00", None),
        ("q", "imp", "cancelled", "2025-01-03T00:00", None),
    ]), days)
    assert {str(r.census_date): (r.encounters, r.patients) for r in found.collect()} == {"2025-01-02": (1, 1), "2025-01-03": (2, 2), "2025-01-04": (1, 1)}
