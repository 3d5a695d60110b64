"""Text normalisation and classification of FHIR values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or E-notation number, surrounding white space allowed.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_lower(text: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs stay), lower-case."""
    return F.lower(F.btrim(text, F.lit(" ")))


def strip_spaces(text: Column) -> Column:
    return F.btrim(text, F.lit(" "))


def resolve_patient_reference(reference: Column) -> Column:
    """Patient id from a reference: one leading ``Patient/`` is removed,
    case-sensitively; every other form passes unchanged."""
    return F.when(
        reference.startswith("Patient/"), F.substring(reference, 9, 1 << 30)
    ).otherwise(reference)


def reference_form(reference: Column) -> Column:
    """Shape of a subject reference: missing, local, versioned, absolute,
    urn or other (case-sensitive)."""
    rest = F.substring(reference, 9, 1 << 30)
    return (
        F.when(reference.isNull(), "missing")
        .when(reference.startswith("Patient/") & ~rest.contains("/"), "local")
        .when(reference.startswith("Patient/"), "versioned")
        .when(
            reference.startswith("http://") | reference.startswith("https://"),
            "absolute",
        )
        .when(reference.startswith("urn:"), "urn")
        .otherwise("other")
    )


def server_key(base_url: Column) -> Column:
    """A base URL as a name for partitions, different for each URL."""
    return F.url_encode(base_url)


def url_host(url: Column) -> Column:
    """Text of a URL between ``://`` and the next ``/``."""
    return F.regexp_extract(url, r"://([^/]*)", 1)


def decimal_or_null(text: Column) -> Column:
    """``text`` as a double when the whole text is a decimal or E-notation
    number, else NULL (so '>5', 'NaN' or '1d' give NULL)."""
    return F.when(text.rlike(_DECIMAL), F.trim(text).try_cast("double"))
