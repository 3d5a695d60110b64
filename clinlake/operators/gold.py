"""Current-state gold tables from the silver histories.

Facts are typed from their text; summaries join one pre-aggregated row per
patient to the patient dimension, so a patient with a huge number of facts is
folded by partial aggregation before any join and never skews it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.temporal import (
    age_in_years,
    leading_date,
    parse_instant,
    utc_date,
    whole_minutes_between,
)
from clinlake.functions.text import decimal_or_null

VALIDITY = ("effective_start_date", "effective_end_date", "is_current")


def _current(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current"))


def gold_patient(history: DataFrame, as_of: Column) -> DataFrame:
    """Current patients with a typed birth date and age in whole years at
    ``as_of`` (a date column or literal)."""
    birth = leading_date(F.col("patient_birth_date"))
    return _current(history).select(
        "patient_id",
        "patient_full_name",
        "patient_gender",
        birth.alias("birth_date"),
        "patient_active",
        "patient_deceased",
        "patient_city",
        "patient_state",
        "patient_country",
        *VALIDITY,
        "created_timestamp",
        "updated_timestamp",
        age_in_years(birth, as_of).alias("patient_age"),
    )


def gold_encounter(history: DataFrame) -> DataFrame:
    start = parse_instant(F.col("encounter_start"))
    end = parse_instant(F.col("encounter_end"))
    return (
        _current(history)
        .select(
            "encounter_id",
            "patient_id",
            "encounter_status",
            "encounter_class",
            start.alias("encounter_start"),
            end.alias("encounter_end"),
            *VALIDITY,
        )
        .withColumns(
            {
                "encounter_date": utc_date(F.col("encounter_start")),
                "encounter_duration_minutes": whole_minutes_between(
                    F.col("encounter_start"), F.col("encounter_end")
                ),
            }
        )
    )


def gold_observation(history: DataFrame) -> DataFrame:
    effective = parse_instant(F.col("observation_effective"))
    return (
        _current(history)
        .select(
            "observation_id",
            "patient_id",
            "observation_status",
            "observation_code",
            "observation_display",
            "observation_value",
            "observation_unit",
            effective.alias("observation_effective"),
            *VALIDITY,
        )
        .withColumns(
            {
                "observation_date": utc_date(F.col("observation_effective")),
                "observation_value_numeric": decimal_or_null(F.col("observation_value")),
            }
        )
    )


def gold_condition(history: DataFrame) -> DataFrame:
    return _current(history).select(
        "condition_id",
        "patient_id",
        "condition_clinical_status",
        "condition_verification_status",
        "condition_code",
        "condition_display",
        leading_date(F.col("onset_date")).alias("onset_date"),
        *VALIDITY,
    )


def encounter_rollup(encounters: DataFrame) -> DataFrame:
    """Per patient_id (NULL a group): encounters and first/last date."""
    return encounters.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.min("encounter_date").alias("first_encounter_date"),
        F.max("encounter_date").alias("last_encounter_date"),
    )


def observation_rollup(observations: DataFrame) -> DataFrame:
    return observations.groupBy("patient_id").agg(F.count(F.lit(1)).alias("total_observations"))


def condition_rollup(conditions: DataFrame) -> DataFrame:
    return conditions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("total_conditions"))


def _with_rollups(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    # Rollups are one row per patient_id; orphan facts fall out in the joins.
    return (
        patients.join(encounter_rollup(encounters), "patient_id", "left")
        .join(observation_rollup(observations), "patient_id", "left")
        .join(condition_rollup(conditions), "patient_id", "left")
    )


def patient_summary(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    joined = _with_rollups(patients, encounters, observations, conditions)
    return joined.select(
        "patient_id",
        "patient_full_name",
        "patient_gender",
        "birth_date",
        "patient_age",
        "patient_city",
        "patient_state",
        "patient_country",
        F.coalesce("total_encounters", F.lit(0)).cast("bigint").alias("total_encounters"),
        F.coalesce("total_observations", F.lit(0)).cast("bigint").alias("total_observations"),
        F.coalesce("total_conditions", F.lit(0)).cast("bigint").alias("total_conditions"),
        "first_encounter_date",
        "last_encounter_date",
    )


def clinical_summary(
    patients: DataFrame,
    encounters: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
) -> DataFrame:
    joined = _with_rollups(patients, encounters, observations, conditions)
    return joined.select(
        "patient_id",
        "patient_gender",
        "patient_age",
        "patient_state",
        F.coalesce("total_encounters", F.lit(0)).cast("bigint").alias("encounter_count"),
        F.coalesce("total_observations", F.lit(0)).cast("bigint").alias("observation_count"),
        F.coalesce("total_conditions", F.lit(0)).cast("bigint").alias("condition_count"),
    )
