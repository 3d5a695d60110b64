"""Jobs: the daily ingestion, silver and gold steps, composed from the
operators. Only jobs write tables."""
