"""clinlake: a Spark-native lakehouse for HL7 FHIR R4 clinical records.

Raw search pages are landed into append-only bronze tables, flattened and
versioned as type-2 slowly changing dimensions in silver, and published as
typed current-state facts, per-patient summaries, reports and data-quality
checks in gold. Every operator is a function from DataFrames to a DataFrame;
the jobs in :mod:`clinlake.plans` compose them and own all table writes.
"""

__version__ = "0.1.0"
