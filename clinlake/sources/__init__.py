"""Sources and sinks: landed parquet tables, FHIR search pages, the raw page
archive, the ingestion log and the lake's own tables."""
