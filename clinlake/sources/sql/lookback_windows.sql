-- Search window of each landed run date, three-day lookback, half-open.
SELECT CAST(ingestion_date AS DATE) AS run_date,
       CAST(CAST(ingestion_date AS DATE) - INTERVAL 3 DAY AS TIMESTAMP) AS window_start,
       CAST(CAST(ingestion_date AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       4 AS days_covered
FROM (SELECT DISTINCT ingestion_date FROM ingest_log
      WHERE regexp_matches(ingestion_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        AND TRY_CAST(ingestion_date AS DATE) IS NOT NULL)
