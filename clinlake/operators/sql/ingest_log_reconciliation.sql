-- Logged written counts against landed rows per host, resource type and run date.
WITH logged AS (
  SELECT regexp_extract(api_url_or_params, '://([^/]*)', 1) AS host, resource_name, ingestion_date,
         count(*) AS log_rows, sum(records_written)::BIGINT AS logged_written,
         count(*) FILTER (WHERE status = 'FAILED') AS failed_rows
  FROM ingest_log GROUP BY ALL),
landed AS (
  SELECT regexp_extract(api_url_or_params, '://([^/]*)', 1) AS host, 'Patient' AS resource_name,
         ingestion_date, count(*) AS landed_rows FROM bronze_patient GROUP BY ALL
  UNION ALL
  SELECT regexp_extract(api_url_or_params, '://([^/]*)', 1), 'Encounter', ingestion_date, count(*)
  FROM bronze_encounter GROUP BY ALL
  UNION ALL
  SELECT regexp_extract(api_url_or_params, '://([^/]*)', 1), 'Observation', ingestion_date, count(*)
  FROM bronze_observation GROUP BY ALL
  UNION ALL
  SELECT regexp_extract(api_url_or_params, '://([^/]*)', 1), 'Condition', ingestion_date, count(*)
  FROM bronze_condition GROUP BY ALL)
SELECT coalesce(l.host, b.host) AS host,
       coalesce(l.resource_name, b.resource_name) AS resource_name,
       coalesce(l.ingestion_date, b.ingestion_date) AS ingestion_date,
       coalesce(l.log_rows, 0) AS log_rows,
       coalesce(l.logged_written, 0)::BIGINT AS logged_written,
       coalesce(l.failed_rows, 0) AS failed_rows,
       coalesce(b.landed_rows, 0) AS landed_rows,
       (coalesce(b.landed_rows, 0) - coalesce(l.logged_written, 0))::BIGINT AS difference
FROM logged l FULL OUTER JOIN landed b
  ON l.host = b.host AND l.resource_name = b.resource_name AND l.ingestion_date = b.ingestion_date
