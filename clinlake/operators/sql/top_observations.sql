-- The 20 most frequent current observation code and display pairs.
WITH flat AS (
  SELECT *,
         CASE WHEN starts_with(patient_reference, 'Patient/') THEN substr(patient_reference, 9)
              ELSE patient_reference END AS patient_id
  FROM (
    SELECT
         json_extract_string(resource_json, '$.id') AS observation_id,
         lower(trim(json_extract_string(resource_json, '$.status'), ' ')) AS observation_status,
         json_extract_string(resource_json, '$.code.coding[0].code') AS observation_code,
         json_extract_string(resource_json, '$.code.coding[0].display') AS observation_display,
         json_extract_string(resource_json, '$.valueQuantity.value') AS observation_value,
         json_extract_string(resource_json, '$.valueQuantity.unit') AS observation_unit,
         json_extract_string(resource_json, '$.effectiveDateTime') AS observation_effective,
         json_extract_string(resource_json, '$.subject.reference') AS patient_reference,
         json_extract_string(resource_json, '$.meta.lastUpdated') AS resource_last_updated,
         extraction_timestamp, api_url_or_params, source_page, ingestion_date
    FROM bronze_observation)
  WHERE observation_id IS NOT NULL),
winners AS (
  SELECT *, sha256(concat_ws('||', coalesce(observation_status, ''), coalesce(observation_code, ''), coalesce(observation_display, ''), coalesce(observation_value, ''), coalesce(observation_unit, ''), coalesce(observation_effective, ''), coalesce(patient_id, ''))) AS record_hash
  FROM flat
  QUALIFY row_number() OVER (
    PARTITION BY observation_id, extraction_timestamp
    ORDER BY resource_last_updated DESC NULLS LAST,
             source_page DESC NULLS LAST,
             observation_status DESC NULLS LAST,
             observation_code DESC NULLS LAST,
             observation_display DESC NULLS LAST,
             observation_value DESC NULLS LAST,
             observation_unit DESC NULLS LAST,
             observation_effective DESC NULLS LAST,
             patient_reference DESC NULLS LAST,
             api_url_or_params DESC NULLS LAST,
             ingestion_date DESC NULLS LAST,
             patient_id DESC NULLS LAST) = 1),
opened AS (
  SELECT * FROM winners
  QUALIFY coalesce(lag(record_hash) OVER (PARTITION BY observation_id ORDER BY extraction_timestamp), '')
          <> record_hash),
current_ AS (
  SELECT * FROM opened
  QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY extraction_timestamp DESC) = 1)
SELECT observation_code, observation_display, count(*) AS observation_count
FROM current_ GROUP BY ALL
ORDER BY observation_count DESC, observation_code ASC NULLS LAST, observation_display ASC NULLS LAST
LIMIT 20
