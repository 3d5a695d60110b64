-- Log rows written at the latest execution timestamp.
SELECT resource_name, records_read, records_written, pages_read, status
FROM ingest_log
WHERE execution_timestamp = (SELECT max(execution_timestamp) FROM ingest_log)
