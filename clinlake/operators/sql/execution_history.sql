-- The whole ingestion log, newest first.
SELECT * FROM ingest_log ORDER BY execution_timestamp DESC
