"""Research extract of current facts that names no person, place or day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.hashing import keyed_hash

#: Greatest age that is told; few people are older.
TOP_AGE = 90


def deidentified_facts(
    patients: DataFrame, encounters: DataFrame, observations: DataFrame, conditions: DataFrame, secret: str
) -> DataFrame:
    """Facts of known patients under a pseudonym that only ``secret`` can reproduce.

    Days count from the patient's first fact of any type."""

    def facts(rows: DataFrame, kind: str, status: str, code: str, date: str, value=None, unit=None) -> DataFrame:
        return rows.select(
            "patient_id",
            F.lit(kind).alias("fact_type"),
            F.col(status).alias("status"),
            F.col(code).alias("code"),
            (F.lit(None) if value is None else F.col(value)).cast("double").alias("value"),
            (F.lit(None) if unit is None else F.col(unit)).cast("string").alias("unit"),
            F.col(date).alias("day"),
        )

    every = (
        facts(encounters, "encounter", "encounter_status", "encounter_class", "encounter_date")
        .unionByName(facts(observations, "observation", "observation_status", "observation_code", "observation_date", "observation_value_numeric", "observation_unit"))
        .unionByName(facts(conditions, "condition", "condition_clinical_status", "condition_code", "onset_date"))
    )
    # One row per patient, folded before the join, so a patient with many facts is no burden.
    first = every.groupBy("patient_id").agg(F.min("day").alias("first_day"))
    known = patients.select(
        "patient_id",
        keyed_hash(F.col("patient_id"), secret).alias("subject_key"),
        F.col("patient_gender").alias("gender"),
        F.col("patient_state").alias("state"),
        F.when(F.col("patient_age") > TOP_AGE, TOP_AGE).otherwise(F.col("patient_age")).cast("bigint").alias("age"),
    ).join(first, "patient_id")
    return every.join(known, "patient_id").select(
        "subject_key", "fact_type", "status", "code", "value", "unit", "gender", "state",
        "age",
        F.datediff("day", "first_day").alias("event_day"),
    )
