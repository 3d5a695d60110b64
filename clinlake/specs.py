"""Per-resource specifications: the JSON paths each silver table extracts,
the columns normalised to trimmed lower case, and the columns whose values
make up the change-detection hash.

A path is a tuple of object keys and array indexes, read from the resource
JSON text. Only element 0 of any array is ever read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RESOURCE_TYPES = ("Patient", "Encounter", "Observation", "Condition")

# Lineage columns that every flattened row carries after its payload.
LINEAGE_COLUMNS = (
    "resource_last_updated",
    "extraction_timestamp",
    "api_url_or_params",
    "source_page",
    "ingestion_date",
)

# Validity and audit columns that every history version carries.
VERSION_COLUMNS = (
    "record_hash",
    "effective_start_date",
    "effective_end_date",
    "is_current",
    "created_timestamp",
    "updated_timestamp",
)

OPEN_END_DATE = "9999-12-31"

BRONZE_SCHEMA = StructType(
    [
        StructField("resource_id", StringType()),
        StructField("resource_type", StringType()),
        StructField("resource_json", StringType()),
        StructField("extraction_timestamp", TimestampType()),
        StructField("api_url_or_params", StringType()),
        StructField("source_page", LongType()),
        StructField("ingestion_date", StringType()),
    ]
)

LOG_SCHEMA = StructType(
    [
        StructField("pipeline_name", StringType()),
        StructField("resource_name", StringType()),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("records_read", LongType()),
        StructField("pages_read", LongType()),
        StructField("records_written", LongType()),
        StructField("status", StringType()),
        StructField("api_url_or_params", StringType()),
        StructField("error_message", StringType()),
        StructField("ingestion_date", StringType()),
        StructField("execution_timestamp", TimestampType()),
    ]
)

INGESTION_PIPELINE_NAME = "resource_ingestion"


@dataclass(frozen=True)
class ResourceSpec:
    """How one FHIR resource type is flattened, keyed and versioned."""

    resource: str
    key: str
    # Silver payload columns in table order: name -> JSON path. The special
    # path ("$full_name",) marks the derived full name of a patient.
    fields: tuple[tuple[str, tuple], ...]
    normalised: tuple[str, ...]
    tracked: tuple[str, ...]
    is_fact: bool = True
    extra_paths: tuple[tuple[str, tuple], ...] = field(default=())

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.resource.lower()}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.resource.lower()}"

    @property
    def gold_table(self) -> str:
        return f"gold_{self.resource.lower()}"

    @property
    def payload_columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fields if name != self.key)

    @property
    def flat_columns(self) -> tuple[str, ...]:
        """Columns of the flattened table, in order."""
        cols = [name for name, _ in self.fields] + list(LINEAGE_COLUMNS)
        if self.is_fact:
            cols.append("patient_id")
        return tuple(cols)

    @property
    def history_columns(self) -> tuple[str, ...]:
        return self.flat_columns + VERSION_COLUMNS

    @property
    def history_schema(self) -> StructType:
        types = {
            "extraction_timestamp": TimestampType(),
            "source_page": LongType(),
            "effective_start_date": DateType(),
            "effective_end_date": DateType(),
            "is_current": BooleanType(),
            "created_timestamp": TimestampType(),
            "updated_timestamp": TimestampType(),
        }
        return StructType(
            [StructField(c, types.get(c, StringType())) for c in self.history_columns]
        )


PATIENT = ResourceSpec(
    resource="Patient",
    key="patient_id",
    fields=(
        ("patient_id", ("id",)),
        ("patient_full_name", ("$full_name",)),
        ("patient_family_name", ("name", 0, "family")),
        ("patient_given_name", ("name", 0, "given", 0)),
        ("patient_gender", ("gender",)),
        ("patient_birth_date", ("birthDate",)),
        ("patient_active", ("active",)),
        ("patient_deceased", ("deceasedBoolean",)),
        ("patient_city", ("address", 0, "city")),
        ("patient_state", ("address", 0, "state")),
        ("patient_country", ("address", 0, "country")),
    ),
    normalised=("patient_gender",),
    tracked=(
        "patient_full_name",
        "patient_gender",
        "patient_birth_date",
        "patient_active",
        "patient_city",
        "patient_state",
        "patient_country",
    ),
    is_fact=False,
)

ENCOUNTER = ResourceSpec(
    resource="Encounter",
    key="encounter_id",
    fields=(
        ("encounter_id", ("id",)),
        ("encounter_status", ("status",)),
        ("encounter_class", ("class", "code")),
        ("encounter_start", ("period", "start")),
        ("encounter_end", ("period", "end")),
        ("patient_reference", ("subject", "reference")),
    ),
    normalised=("encounter_status",),
    tracked=(
        "encounter_status",
        "encounter_class",
        "encounter_start",
        "encounter_end",
        "patient_id",
    ),
)

OBSERVATION = ResourceSpec(
    resource="Observation",
    key="observation_id",
    fields=(
        ("observation_id", ("id",)),
        ("observation_status", ("status",)),
        ("observation_code", ("code", "coding", 0, "code")),
        ("observation_display", ("code", "coding", 0, "display")),
        ("observation_value", ("valueQuantity", "value")),
        ("observation_unit", ("valueQuantity", "unit")),
        ("observation_effective", ("effectiveDateTime",)),
        ("patient_reference", ("subject", "reference")),
    ),
    normalised=("observation_status",),
    tracked=(
        "observation_status",
        "observation_code",
        "observation_display",
        "observation_value",
        "observation_unit",
        "observation_effective",
        "patient_id",
    ),
)

CONDITION = ResourceSpec(
    resource="Condition",
    key="condition_id",
    fields=(
        ("condition_id", ("id",)),
        ("condition_clinical_status", ("clinicalStatus", "coding", 0, "code")),
        ("condition_verification_status", ("verificationStatus", "coding", 0, "code")),
        ("condition_code", ("code", "coding", 0, "code")),
        ("condition_display", ("code", "coding", 0, "display")),
        ("onset_date", ("onsetDateTime",)),
        ("patient_reference", ("subject", "reference")),
    ),
    normalised=("condition_clinical_status",),
    tracked=(
        "condition_clinical_status",
        "condition_verification_status",
        "condition_code",
        "condition_display",
        "onset_date",
        "patient_id",
    ),
)

SPECS: dict[str, ResourceSpec] = {
    s.resource: s for s in (PATIENT, ENCOUNTER, OBSERVATION, CONDITION)
}
FACT_SPECS = (ENCOUNTER, OBSERVATION, CONDITION)


def spec_for(resource: str) -> ResourceSpec:
    try:
        return SPECS[resource]
    except KeyError as exc:
        raise ValueError(f"unknown resource type {resource!r}") from exc
