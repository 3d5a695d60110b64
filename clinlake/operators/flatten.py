"""Bronze -> flattened silver rows: one JSON parse per row, then the spec's
columns as text, cleansed, with the patient reference resolved."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.json import json_field_map, parse_json_columns
from clinlake.functions.text import resolve_patient_reference, strip_lower
from clinlake.specs import (
    CONDITION,
    ENCOUNTER,
    LINEAGE_COLUMNS,
    OBSERVATION,
    PATIENT,
    ResourceSpec,
)

_GIVEN = "$given_name"
_FAMILY = "$family_name"


def flatten(
    bronze: DataFrame, spec: ResourceSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per bronze row whose JSON has a non-NULL ``$.id`` (an empty id
    is kept; text that is not a JSON object has none), repeats included.

    ``columns`` restricts the output (and the parse) to those flattened
    columns, for jobs that read only a few of them."""
    if columns is not None:
        wanted = set(columns) | {spec.key}
        if "patient_id" in wanted and spec.is_fact:
            wanted.add("patient_reference")
        spec = replace(
            spec,
            fields=tuple((n, p) for n, p in spec.fields if n in wanted),
            normalised=tuple(n for n in spec.normalised if n in wanted),
        )
    paths = {name: path for name, path in spec.fields if path != ("$full_name",)}
    paths["resource_last_updated"] = ("meta", "lastUpdated")
    if any(p == ("$full_name",) for _, p in spec.fields):
        paths.setdefault(_GIVEN, ("name", 0, "given", 0))
        paths.setdefault(_FAMILY, ("name", 0, "family"))
    keep = [c for c in LINEAGE_COLUMNS[1:]]
    parsed, extracted = parse_json_columns(bronze, "resource_json", paths, keep)

    out = []
    for name, path in spec.fields:
        if path == ("$full_name",):
            full = F.concat_ws(" ", extracted[_GIVEN], extracted[_FAMILY])
            col = F.btrim(full, F.lit(" "))
        elif name in spec.normalised:
            col = strip_lower(extracted[name])
        else:
            col = extracted[name]
        out.append(col.alias(name))
    out.append(extracted["resource_last_updated"].alias("resource_last_updated"))
    out.extend(F.col(c) for c in LINEAGE_COLUMNS[1:])
    if spec.is_fact and "patient_reference" in extracted:
        out.append(resolve_patient_reference(extracted["patient_reference"]).alias("patient_id"))
    flat = parsed.filter(extracted[spec.key].isNotNull()).select(*out)
    return flat if columns is None else flat.select(*columns)


def flatten_patient(bronze: DataFrame) -> DataFrame:
    return flatten(bronze, PATIENT)


def flatten_encounter(bronze: DataFrame) -> DataFrame:
    return flatten(bronze, ENCOUNTER)


def flatten_observation(bronze: DataFrame) -> DataFrame:
    return flatten(bronze, OBSERVATION)


def flatten_condition(bronze: DataFrame) -> DataFrame:
    return flatten(bronze, CONDITION)


def resource_field_map(bronze: DataFrame, source_table: str) -> DataFrame:
    """Top-level JSON fields of every landed row as a text map."""
    return bronze.select(
        F.lit(source_table).alias("source_table"),
        "resource_id",
        "extraction_timestamp",
        json_field_map(F.col("resource_json")).alias("fields"),
    )
