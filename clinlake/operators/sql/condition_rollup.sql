-- Current conditions per patient_id.
WITH flat AS (
  SELECT * FROM (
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
  )
),
winners AS (
  SELECT *, sha256(concat_ws('||', coalesce(condition_clinical_status, ''),
                   coalesce(condition_verification_status, ''), coalesce(condition_code, ''),
                   coalesce(condition_display, ''), coalesce(onset_date, ''),
                   coalesce(patient_id, ''))) AS record_hash
  FROM flat
  QUALIFY row_number() OVER (
    PARTITION BY condition_id, extraction_timestamp
    ORDER BY resource_last_updated DESC NULLS LAST, source_page DESC NULLS LAST,
             condition_clinical_status DESC NULLS LAST, condition_verification_status DESC NULLS LAST,
             condition_code DESC NULLS LAST, condition_display DESC NULLS LAST,
             onset_date DESC NULLS LAST, patient_reference DESC NULLS LAST,
             api_url_or_params DESC NULLS LAST, ingestion_date DESC NULLS LAST,
             patient_id DESC NULLS LAST) = 1),
opened AS (
  SELECT * FROM winners
  QUALIFY coalesce(lag(record_hash) OVER (PARTITION BY condition_id ORDER BY extraction_timestamp), '')
          <> record_hash),
current_ AS (
  SELECT * FROM opened
  QUALIFY row_number() OVER (PARTITION BY condition_id ORDER BY extraction_timestamp DESC) = 1),
gold AS (
  SELECT condition_id, patient_id, condition_clinical_status, condition_verification_status,
         condition_code, condition_display,
         TRY_CAST(CASE
           WHEN regexp_matches(onset_date, '^[0-9]{4}([T ].*)?$') THEN substr(onset_date, 1, 4) || '-01-01'
           WHEN regexp_matches(onset_date, '^[0-9]{4}-[0-9]{1,2}([T ].*)?$')
             THEN regexp_extract(onset_date, '^([0-9]{4}-[0-9]{1,2})', 1) || '-01'
           ELSE regexp_extract(onset_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?$', 1)
         END AS DATE) AS onset_date,
         CAST(timezone('UTC', extraction_timestamp) AS DATE) AS effective_start_date,
         DATE '9999-12-31' AS effective_end_date,
         true AS is_current
  FROM current_)
SELECT patient_id, count(*) AS total_conditions FROM gold GROUP BY patient_id
