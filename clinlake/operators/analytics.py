"""Clinical analytics over the gold facts. Every grouping pre-aggregates
before any shuffle or join, so a patient or code holding a large share of the
facts is folded map-side instead of landing whole in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.text import reference_form


def observation_value_stats(observations: DataFrame) -> DataFrame:
    v = F.col("observation_value_numeric")
    return observations.groupBy("observation_code", "observation_unit").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(v).alias("numeric_values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.count_distinct(F.col("patient_id")).alias("patients"),
    )


def latest_observation_per_patient(observations: DataFrame) -> DataFrame:
    """Most recent observation per (patient, code); ties by smallest id.

    A min over (negated instant, id, payload) is an aggregate with partial
    aggregation, so a patient with a huge share of observations is reduced
    map-side instead of being sorted in one task."""
    rows = observations.filter(
        F.col("patient_id").isNotNull()
        & F.col("observation_code").isNotNull()
        & F.col("observation_effective").isNotNull()
    )
    best = rows.groupBy("patient_id", "observation_code").agg(
        F.min(
            F.struct(
                (-F.unix_micros("observation_effective")).alias("neg_micros"),
                F.col("observation_id"),
                F.col("observation_effective"),
                F.col("observation_value_numeric"),
                F.col("observation_unit"),
            )
        ).alias("b")
    )
    return best.select(
        "patient_id",
        "observation_code",
        F.col("b.observation_id").alias("observation_id"),
        F.col("b.observation_effective").alias("observation_effective"),
        F.col("b.observation_value_numeric").alias("observation_value_numeric"),
        F.col("b.observation_unit").alias("observation_unit"),
    )


def encounter_duration_by_class(encounters: DataFrame) -> DataFrame:
    d = F.col("encounter_duration_minutes")
    ok = F.when(d >= 0, d)
    return encounters.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count(d).alias("with_duration"),
        F.count_if(d < 0).alias("negative_durations"),
        F.avg(ok).alias("mean_minutes"),
        F.min(ok).alias("min_minutes"),
        F.max(ok).alias("max_minutes"),
    )


def daily_encounter_volume(encounters: DataFrame) -> DataFrame:
    return (
        encounters.filter(F.col("encounter_date").isNotNull())
        .groupBy("encounter_date", "encounter_class")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def condition_prevalence_by_state(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients with an active condition per patient state and code.

    Conditions are first folded to one row per (patient, code), so the join
    to patients carries at most one row per pair whatever the skew."""
    per_pair = (
        conditions.filter(F.col("condition_clinical_status") == "active")
        .groupBy("patient_id", "condition_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_pair.join(patients.select("patient_id", "patient_state"), "patient_id")
    return joined.groupBy("patient_state", "condition_code").agg(
        F.count_distinct("patient_id").alias("patients"),
        F.sum("n").cast("bigint").alias("conditions"),
    )


def unresolved_references(
    facts: dict[str, DataFrame], patients: DataFrame
) -> DataFrame:
    """Current facts by form of patient reference, and how many resolve to a
    current patient. ``facts`` maps resource type -> current fact versions."""
    parts = []
    for resource_type, df in facts.items():
        parts.append(
            df.select(
                F.lit(resource_type).alias("resource_type"),
                reference_form(F.col("patient_reference")).alias("reference_form"),
                "patient_id",
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # Fold to one row per (type, form, patient_id) before the join.
    folded = rows.groupBy("resource_type", "reference_form", "patient_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = patients.select("patient_id").distinct().withColumn("matched", F.lit(True))
    joined = folded.join(known, "patient_id", "left")
    return joined.groupBy("resource_type", "reference_form").agg(
        F.sum("n").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("matched_rows"),
    )


def approx_patients_per_code(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per code (relative
    standard deviation ``rsd``), beside the exact row count."""
    return observations.groupBy("observation_code").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients"),
        F.count(F.lit(1)).alias("observations"),
    )


def approx_value_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile per code and unit from a mergeable
    quantile sketch with rank error about 1/``accuracy``."""
    v = F.col("observation_value_numeric")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        observations.filter(v.isNotNull())
        .groupBy("observation_code", "observation_unit")
        .agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
        .select(
            "observation_code",
            "observation_unit",
            "values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


#: Encounters of these statuses did not take place.
NOT_HELD = ("planned", "cancelled", "entered-in-error")
READMISSION_SECONDS = 30 * 24 * 3600


def _held(encounters: DataFrame) -> DataFrame:
    held = F.col("encounter_status").isNull() | ~F.col("encounter_status").isin(*NOT_HELD)
    return encounters.filter(held & F.col("encounter_start").isNotNull())


def encounter_readmissions(encounters: DataFrame) -> DataFrame:
    """Per class, encounters that start within 30 days of the end of an
    earlier encounter of the same patient.

    Starts and ends of a patient form one sequence, so the latest earlier end
    is a running maximum and encounters are never paired. An end sorts before
    the starts of its instant, unless its own encounter began then too."""
    rows = _held(encounters).filter(F.col("patient_id").isNotNull())
    start, end = F.col("encounter_start"), F.col("encounter_end")
    no_end = F.lit(None).cast("timestamp")
    starts = rows.select("patient_id", "encounter_class", start.alias("at"), F.lit(1).alias("turn"), no_end.alias("ended"))
    ends = rows.filter(end >= start).select(
        "patient_id", "encounter_class", end.alias("at"), F.when(end > start, 0).otherwise(2).alias("turn"), end.alias("ended")
    )
    before = Window.partitionBy("patient_id").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, -1)
    last_end = starts.unionByName(ends).withColumn("last_end", F.max("ended").over(before)).filter("turn = 1")
    gap = F.unix_micros("at") - F.unix_micros("last_end")
    return last_end.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(gap <= READMISSION_SECONDS * 1_000_000).alias("readmissions"),
    ).withColumn("readmission_rate", F.col("readmissions") / F.col("encounters"))


def observation_trend(observations: DataFrame) -> DataFrame:
    """Each numeric observation beside the one before it of the same patient
    and code. Values in different units have no difference."""
    needed = ["patient_id", "observation_code", "observation_effective", "observation_value_numeric"]
    status = F.col("observation_status")
    rows = observations.dropna(subset=needed).filter(status.isNull() | (status != "entered-in-error"))
    series = Window.partitionBy("patient_id", "observation_code").orderBy("observation_effective", "observation_id")
    value, unit = F.col("observation_value_numeric"), F.col("observation_unit")
    same_unit = unit.eqNullSafe(F.lag(unit).over(series))
    seconds = F.unix_timestamp("observation_effective") - F.unix_timestamp(F.lag("observation_effective").over(series))
    return rows.select(
        "observation_id",
        "patient_id",
        "observation_code",
        "observation_effective",
        "observation_unit",
        value.alias("value"),
        F.lag("observation_id").over(series).alias("previous_observation_id"),
        F.lag("observation_effective").over(series).alias("previous_effective"),
        F.lag(value).over(series).alias("previous_value"),
        F.when(same_unit, value - F.lag(value).over(series)).alias("value_change"),
        seconds.alias("seconds_between"),
    )


def daily_census(encounters: DataFrame, days: DataFrame) -> DataFrame:
    """Encounters and patients in care on each day, per class. ``days`` has
    one row with ``first_day`` and ``last_day``. An encounter without an end
    lasts until the last day, unless it is finished."""
    start, end = F.col("encounter_start"), F.col("encounter_end")
    finished = F.coalesce(F.col("encounter_status") == "finished", F.lit(False))
    until = F.when(end.isNotNull(), F.to_date(end)).when(finished, F.col("encounter_date")).otherwise(F.col("last_day"))
    spans = (
        _held(encounters)
        .filter(end.isNull() | (end >= start))
        .crossJoin(F.broadcast(days))  # one row
        .select("encounter_class", "patient_id", F.greatest("encounter_date", "first_day").alias("a"), F.least(until, F.col("last_day")).alias("b"))
        .filter("a <= b")
    )
    each = spans.select("encounter_class", "patient_id", F.explode(F.sequence("a", "b")).alias("census_date"))
    return each.groupBy("census_date", "encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients")
    )


def overdue_observations(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    as_of: Column,
    condition_code: str,
    observation_code: str,
    max_days: int,
) -> DataFrame:
    """Patients with an active condition, and whether the observation that monitors it is overdue at a date."""
    active = (F.col("condition_code") == condition_code) & (F.col("condition_clinical_status") == "active")
    status, day = F.col("observation_status"), F.col("observation_date")
    usable = (
        (F.col("observation_code") == observation_code)
        & F.col("observation_value_numeric").isNotNull()
        & (status.isNull() | (status != "entered-in-error"))
        & (day <= as_of)
    )
    last = observations.filter(usable).groupBy("patient_id").agg(F.max(day).alias("last_observation_date"))
    monitored = patients.join(conditions.filter(active), "patient_id", "left_semi").join(last, "patient_id", "left")
    days = F.datediff(as_of, "last_observation_date")
    return monitored.select(
        "patient_id",
        "patient_full_name",
        "last_observation_date",
        days.alias("days_since"),
        F.coalesce(days > max_days, F.lit(True)).alias("overdue"),
    )


def condition_pairs(conditions: DataFrame) -> DataFrame:
    """Pairs of conditions that patients have together, and how much more often than by chance.

    Refuted and mistaken entries don't count. ``lift`` is above 1 where the pair is
    more frequent than two independent conditions would be.
    """
    verification = F.lower("condition_verification_status")
    real = conditions.where(F.coalesce(~verification.isin("refuted", "entered-in-error"), F.lit(True)))
    held = real.where("patient_id is not null and condition_code is not null").select("patient_id", "condition_code").distinct()
    # Patients with the same conditions count as one row with a weight: pairs are formed once for each set.
    sets = held.groupBy("patient_id").agg(F.sort_array(F.collect_set("condition_code")).alias("codes"))
    weighted = sets.groupBy("codes").agg(F.count(F.lit(1)).alias("patients"))
    each = weighted.select("codes", "patients", F.posexplode("codes").alias("place", "condition_a"))
    later = F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("condition_b")
    both = each.select("patients", "condition_a", later).groupBy("condition_a", "condition_b").agg(F.sum("patients").alias("patients_both"))
    one = each.groupBy("condition_a").agg(F.sum("patients").alias("patients_a"))
    everyone = weighted.agg(F.sum("patients").alias("everyone"))
    lift = F.col("patients_both") * F.col("everyone") / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return (
        both.join(one, "condition_a")
        .join(one.withColumnsRenamed({"condition_a": "condition_b", "patients_a": "patients_b"}), "condition_b")
        .join(F.broadcast(everyone))  # one row
        .select("condition_a", "condition_b", "patients_a", "patients_b", "patients_both", lift.alias("lift"))
    )
