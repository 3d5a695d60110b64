-- The 20 newest landed patient rows.
SELECT resource_id, resource_type, extraction_timestamp, ingestion_date, source_page
FROM bronze_patient
ORDER BY extraction_timestamp DESC, resource_id ASC NULLS LAST, source_page ASC
LIMIT 20
