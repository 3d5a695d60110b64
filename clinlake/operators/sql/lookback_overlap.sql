-- Per bronze table and extraction: rows, distinct versions and first-seen versions.
WITH rows_ AS (
  SELECT 'bronze_patient' AS table_name, * FROM bronze_patient
  UNION ALL SELECT 'bronze_encounter', * FROM bronze_encounter
  UNION ALL SELECT 'bronze_observation', * FROM bronze_observation
  UNION ALL SELECT 'bronze_condition', * FROM bronze_condition),
versions AS (
  SELECT DISTINCT table_name, extraction_timestamp, resource_id,
         json_extract_string(resource_json, '$.meta.lastUpdated') AS lu
  FROM rows_ WHERE resource_id IS NOT NULL),
firsts AS (
  SELECT table_name, resource_id, lu, min(extraction_timestamp) AS first_extraction
  FROM versions GROUP BY ALL),
landed AS (SELECT table_name, extraction_timestamp, count(*) AS landed_rows FROM rows_ GROUP BY ALL),
per_ext AS (SELECT table_name, extraction_timestamp, count(*) AS distinct_versions FROM versions GROUP BY ALL),
first_seen AS (
  SELECT table_name, first_extraction AS extraction_timestamp, count(*) AS first_seen
  FROM firsts GROUP BY ALL)
SELECT l.table_name, l.extraction_timestamp, l.landed_rows,
       coalesce(p.distinct_versions, 0) AS distinct_versions,
       coalesce(f.first_seen, 0) AS first_seen,
       coalesce(p.distinct_versions, 0) - coalesce(f.first_seen, 0) AS seen_before
FROM landed l
LEFT JOIN per_ext p USING (table_name, extraction_timestamp)
LEFT JOIN first_seen f USING (table_name, extraction_timestamp)
