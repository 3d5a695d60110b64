"""Connected components of a large graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import durable


def _star(both: DataFrame, pairs: DataFrame) -> DataFrame:
    """Link the neighbours in ``pairs`` (u, v) to the least of all neighbours of u in ``both``."""
    least = both.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("least"))
    return pairs.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least id that each linked id reaches: (id, component), for ``links`` (a, b) between ids.

    Large and small stars alternate until every id hangs on the least one of its
    component, which takes about as many rounds as the logarithm of the longest
    chain. Neighbours are only aggregated, never gathered.
    """
    edges = durable(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, both.where("v > u"))  # only larger neighbours move
        small = large.unionByName(large.select("u", F.col("u").alias("v")))
        edges = durable(_star(large, small))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
