"""Mix sources towards target weights by dependent rounding of copy counts.

A source whose target is 1.4 times its size gives each of its documents one
copy and 0.4 of another. Pairs of documents then trade that fraction, weighted
by size, until one of the two has none or a whole copy; the direction is drawn
so that every document keeps its expected number of copies. Trading preserves
the source's words, so only the last document's fraction is left to chance.
Buckets of documents are rounded in parallel, and their last documents meet in
further passes, each over a thousandth of the buckets of the one before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.text import durable, word_count

MAX_REPEATS = 3
#: Documents rounded together in one task, about.
BUCKET_ROWS = 50_000
#: Buckets whose last documents meet in one bucket of the next pass.
FAN_IN = 1000


def cyclic_weights(order: Column) -> Column:
    """Weights 1, 2, 3, 1, ... for sources numbered from 1."""
    return (order - 1) % 3 + 1


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS, weights=cyclic_weights) -> DataFrame:
    """Add each source's ``target`` to (source, source_size).

    Targets share the total of all sizes by weight. None exceeds
    ``max_repeats`` times its source; what is cut goes to the others by
    weight. ``weights`` maps a source's place in code-point order, null last,
    to its weight. The frame has one row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    ranked = sources.withColumn("weight", weights(F.row_number().over(order)).cast("double"))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources reach their limit in order of limit per weight; a source is cut if its share of what the
    # earlier ones leave over is at least its limit.
    whole = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0.0))
    total = F.sum("source_size").over(whole)
    level = (total - before("most")) / (F.sum("weight").over(whole) - before("weight"))
    cut = ranked.withColumn("total", total).withColumn("is_cut", F.col("most") <= F.col("weight") * level)
    kept = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))).over(whole), F.lit(0.0))
    rest = (F.col("total") - kept("most", F.col("is_cut"))) / F.nullif(kept("weight", ~F.col("is_cut")), F.lit(0.0))
    target = F.when(F.col("is_cut"), F.col("most")).otherwise(F.least("most", F.col("weight") * rest))
    return cut.select("source", "source_size", target.alias("target"))


def round_shares(shares: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Trade fractions of copies until at most one of them is neither 0 nor 1.

    Keeps the sum of ``shares * sizes`` and each share's expected value.
    """
    out, draws = shares.copy(), random.random(len(shares))
    open_at = -1
    for k in np.flatnonzero((shares > 0) & (shares < 1)).tolist():
        if open_at < 0:
            open_at = k
            continue
        a, b, size_a, size_b = out[open_at], out[k], sizes[open_at], sizes[k]
        up = min((1 - a) * size_a, b * size_b)  # words that can move to a
        down = min(a * size_a, (1 - b) * size_b)  # and to b
        move = up if draws[k] * (up + down) < down else -down
        a, b = a + move / size_a, b - move / size_b
        a, b = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (a, b))
        out[open_at], out[k] = a, b
        if 0 < b < 1:
            open_at = k
        elif not 0 < a < 1:
            open_at = -1
    return out


def _round_bucket(seed: int, last: bool):
    def apply(key: tuple, rows: pa.Table) -> pa.Table:
        # Large documents trade first, so that a small one keeps the fraction left over.
        rows = rows.sort_by([("size", "descending"), ("row_hash", "ascending")])
        random = np.random.default_rng([seed, key[1].as_py(), rows["row_hash"][0].as_py() & 0xFFFFFFFF])
        share = round_shares(rows["share"].to_numpy(), rows["size"].to_numpy(), random)
        if last:  # the source's one remaining fraction
            share = np.where((share > 0) & (share < 1), random.random(len(share)) < share, share)
        return rows.set_column(rows.column_names.index("share"), "share", pa.array(share, pa.float64()))

    return apply


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def mix_sources(docs: DataFrame, max_repeats: int = MAX_REPEATS, weights=cyclic_weights, seed: int = 11) -> DataFrame:
    """Decide how often the mix repeats each document.

    Returns doc_id, size (words), source, source_size, target, row_hash and
    copies, one row per row of ``docs``. The hash covers id, source and text. Null and empty texts have size 0; as they
    move no target, they are kept once. Results depend on the rows alone, not on
    their order or partitions.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _row_hash().alias("row_hash"))
    sized = durable(sized)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    largest = sources.agg(F.max("n")).first()[0] or 0
    targets = source_targets(sources.drop("n"), max_repeats, weights).withColumnRenamed("source", "of")
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.col("target") / F.col("source_size"))
    rated = rated.withColumn("rate", rate).withColumn("copies", F.floor("rate")).withColumn("share", F.col("rate") - F.col("copies"))
    buckets = -(-largest // BUCKET_ROWS) or 1
    open_rows = rated.withColumn("bucket", F.pmod("row_hash", F.lit(buckets))).drop("rate")
    done = None
    while True:
        last = buckets <= 1
        rounded = durable(open_rows.groupBy("source", "bucket").applyInArrow(_round_bucket(seed, last), open_rows.schema))
        whole = F.col("share").isin(0.0, 1.0)
        done = rounded.where(whole) if done is None else done.unionByName(rounded.where(whole))
        if last:
            break
        buckets = -(-buckets // FAN_IN)
        open_rows = rounded.where(~whole).withColumn("bucket", F.pmod("bucket", F.lit(buckets)))
    return done.select("doc_id", "size", "source", "source_size", "target", "row_hash", (F.col("copies") + F.col("share")).cast("long").alias("copies"))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, as often as the mix takes them.

    Of rows with equal id, source and text, the first is repeated for all of them.
    """
    key = F.struct("doc_id", _row_hash().alias("row_hash"))
    taken = mix_sources(docs, **options).groupBy(F.struct("doc_id", "row_hash").alias("_mix_row")).agg(F.sum("copies").cast("int").alias("_mix_copies"))
    rows = docs.withColumn("_mix_row", key).dropDuplicates(["_mix_row"]).join(taken, "_mix_row")
    return rows.withColumn("_mix_copies", F.explode(F.array_repeat(F.lit(True), F.col("_mix_copies")))).select(*docs.columns)
