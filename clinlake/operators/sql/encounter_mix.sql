-- Current encounters by status and class, largest first, no limit.
WITH flat AS (
  SELECT *,
         CASE WHEN starts_with(patient_reference, 'Patient/') THEN substr(patient_reference, 9)
              ELSE patient_reference END AS patient_id
  FROM (
    SELECT
         json_extract_string(resource_json, '$.id') AS encounter_id,
         lower(trim(json_extract_string(resource_json, '$.status'), ' ')) AS encounter_status,
         json_extract_string(resource_json, '$.class.code') AS encounter_class,
         json_extract_string(resource_json, '$.period.start') AS encounter_start,
         json_extract_string(resource_json, '$.period.end') AS encounter_end,
         json_extract_string(resource_json, '$.subject.reference') AS patient_reference,
         json_extract_string(resource_json, '$.meta.lastUpdated') AS resource_last_updated,
         extraction_timestamp, api_url_or_params, source_page, ingestion_date
    FROM bronze_encounter)
  WHERE encounter_id IS NOT NULL),
winners AS (
  SELECT *, sha256(concat_ws('||', coalesce(encounter_status, ''), coalesce(encounter_class, ''), coalesce(encounter_start, ''), coalesce(encounter_end, ''), coalesce(patient_id, ''))) AS record_hash
  FROM flat
  QUALIFY row_number() OVER (
    PARTITION BY encounter_id, extraction_timestamp
    ORDER BY resource_last_updated DESC NULLS LAST,
             source_page DESC NULLS LAST,
             encounter_status DESC NULLS LAST,
             encounter_class DESC NULLS LAST,
             encounter_start DESC NULLS LAST,
             encounter_end DESC NULLS LAST,
             patient_reference DESC NULLS LAST,
             api_url_or_params DESC NULLS LAST,
             ingestion_date DESC NULLS LAST,
             patient_id DESC NULLS LAST) = 1),
opened AS (
  SELECT * FROM winners
  QUALIFY coalesce(lag(record_hash) OVER (PARTITION BY encounter_id ORDER BY extraction_timestamp), '')
          <> record_hash),
current_ AS (
  SELECT * FROM opened
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY extraction_timestamp DESC) = 1)
SELECT encounter_status, encounter_class, count(*) AS encounter_count
FROM current_ GROUP BY ALL
ORDER BY encounter_count DESC, encounter_status ASC NULLS LAST, encounter_class ASC NULLS LAST
