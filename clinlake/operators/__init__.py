"""Operators: pure functions from DataFrames to a DataFrame, driven by the
per-resource specifications in :mod:`clinlake.specs`."""
