-- Landed Condition JSON flattened into the silver text columns.
WITH f AS (
  SELECT json_extract_string(resource_json, '$.id') AS condition_id,
         lower(trim(json_extract_string(resource_json, '$.clinicalStatus.coding[0].code'), ' '))
           AS condition_clinical_status,
         json_extract_string(resource_json, '$.verificationStatus.coding[0].code')
           AS condition_verification_status,
         json_extract_string(resource_json, '$.code.coding[0].code') AS condition_code,
         json_extract_string(resource_json, '$.code.coding[0].display') AS condition_display,
         json_extract_string(resource_json, '$.onsetDateTime') AS onset_date,
         json_extract_string(resource_json, '$.subject.reference') AS patient_reference,
         json_extract_string(resource_json, '$.meta.lastUpdated') AS resource_last_updated,
         extraction_timestamp, api_url_or_params, source_page, ingestion_date
  FROM bronze_condition)
SELECT *,
       CASE WHEN starts_with(patient_reference, 'Patient/') THEN substr(patient_reference, 9)
            ELSE patient_reference END AS patient_id
FROM f WHERE condition_id IS NOT NULL
