"""What changed in the current records since a receiving system was last served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.specs import ResourceSpec


def changes_since(history: DataFrame, spec: ResourceSpec, since: str) -> DataFrame:
    """One row per key whose current version differs from the one valid on ``since``.

    ``change`` is 'added', 'removed' or 'changed', and ``changed_columns`` names the
    tracked columns whose text differs. Several changes of a key give one row, and a key
    that changed back gives none.
    """
    day = F.lit(since).cast("date")
    was_valid = (F.col("effective_start_date") <= day) & (day < F.col("effective_end_date"))
    # A version that was valid then and still is has not changed, so most records are never shuffled.
    moved = history.where(was_valid != F.col("is_current"))
    version = F.struct("record_hash", *[F.coalesce(c, F.lit("")).alias(c) for c in spec.tracked])
    pairs = moved.groupBy(spec.key).agg(
        F.max(F.when(~F.col("is_current"), version)).alias("old"), F.max(F.when(F.col("is_current"), version)).alias("new")
    )
    old_hash, new_hash = F.col("old.record_hash"), F.col("new.record_hash")
    differing = F.array_compact(F.array(*[F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), c) for c in spec.tracked]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.where(~old_hash.eqNullSafe(new_hash)).select(
        F.lit(spec.resource).alias("resource_type"),
        F.col(spec.key).alias("resource_id"),
        change.alias("change"),
        F.when(change == "changed", differing).alias("changed_columns"),
        old_hash.alias("old_hash"),
        new_hash.alias("new_hash"),
    )
