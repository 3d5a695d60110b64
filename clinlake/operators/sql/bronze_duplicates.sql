-- Per bronze table, the 20 resource ids landed most often (more than once).
WITH counted AS (
  SELECT 'bronze_patient' AS table_name, resource_id, count(*) AS record_count FROM bronze_patient GROUP BY ALL
  UNION ALL
  SELECT 'bronze_encounter', resource_id, count(*) FROM bronze_encounter GROUP BY ALL
  UNION ALL
  SELECT 'bronze_observation', resource_id, count(*) FROM bronze_observation GROUP BY ALL
  UNION ALL
  SELECT 'bronze_condition', resource_id, count(*) FROM bronze_condition GROUP BY ALL)
SELECT table_name, resource_id, record_count FROM counted
WHERE record_count > 1
QUALIFY row_number() OVER (PARTITION BY table_name
                           ORDER BY record_count DESC, resource_id ASC NULLS LAST) <= 20
