"""Column expressions built only from Spark built-ins, so every operator
stays inside whole-stage code generation with no Python on the hot path."""

from clinlake.functions.hashing import hash_input, record_hash
from clinlake.functions.json import (
    is_valid_json,
    json_field_map,
    json_paths,
)
from clinlake.functions.temporal import (
    age_in_years,
    leading_date,
    parse_instant,
    utc_date,
    whole_minutes_between,
)
from clinlake.functions.text import (
    decimal_or_null,
    reference_form,
    resolve_patient_reference,
    strip_lower,
    url_host,
)

__all__ = [
    "age_in_years",
    "decimal_or_null",
    "hash_input",
    "is_valid_json",
    "json_field_map",
    "json_paths",
    "leading_date",
    "parse_instant",
    "record_hash",
    "reference_form",
    "resolve_patient_reference",
    "strip_lower",
    "url_host",
    "utc_date",
    "whole_minutes_between",
]
