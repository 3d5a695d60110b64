"""Structured Streaming jobs: landing raw pages as they arrive, keeping the
current state of every observation, and ingestion health per server.

State is written per micro-batch into a partition keyed by the batch id, so a
batch replayed after a failure replaces its own output instead of duplicating it.
Together with the query checkpoint this gives exactly-once results."""
