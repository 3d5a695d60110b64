"""Exact Jaccard join of documents on their word shingles, region by region.

Regions form around pivot documents. A document belongs to every pivot with
which it shares a minimum key, a hash of several minima of its shingle set: two
documents with a similarity of 0.8 miss all common keys less than once in a
thousand million pairs, and unrelated documents hardly ever share one. In its
region a document is compared with the pivot first. Documents near the pivot
are linked through it, and only those further out are compared with others,
within the window of distances that the triangle inequality leaves open.

Large regions are dealt out in parts that all hold the pivot. Documents that
their part doesn't connect to the pivot then meet the rest of the region in
rings of similar distance, again part by part. So no region has to fit one
task, and copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.components import components
from clinlake.llm.text import durable

SHINGLE_WORDS = 5
#: Documents are linked when 100 * intersection >= SIMILAR * union.
SIMILAR = 80
KEYS, MINIMA = 40, 4
#: Documents of a region that meet in one task, about.
PART = 800
#: Width of a ring of distances; a little over the largest distance between linked documents.
RING = 0.21

_random = np.random.default_rng(2024)
_BYTES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = _random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_MINIMA = _random.integers(0, 1 << 63, KEYS * MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.flatnonzero(~((data == 32) | ((data >= 9) & (data <= 13))))
    if not inside.size:
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.r_[True, np.diff(inside) > 1])
    place = np.arange(inside.size) - np.repeat(first, np.diff(first, append=inside.size))
    # Places beyond the table use it again with another multiplier.
    weight = _PLACES[place & 255] + (place >> 8).astype(np.uint64) * _MIX * np.uint64(2)
    return _mixed(np.add.reduceat(_BYTES[data[inside]] * weight, first))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole sequence if it is shorter."""
    words = word_hashes(text)
    if not words.size:
        return words
    size = min(len(words), SHINGLE_WORDS)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k : len(words) - size + 1 + k] * _WORDS[k]
    return np.unique(_mixed(total))


def minimum_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys that similar sets are all but sure to share."""
    least = np.full(len(_MINIMA), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, at : at + 2048] * _MINIMA[:, None]).min(axis=1), out=least)
    grouped = _mixed(least).reshape(KEYS, MINIMA) * _WORDS[:MINIMA]
    return _mixed(grouped.sum(axis=1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


class Region:
    """Shingle sets of the documents that meet in one task."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        self.flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.marked = np.zeros(self.flat.max() + 1, bool)

    def common(self, k: int, low: int = 0, high: int | None = None) -> np.ndarray:
        """Shingles that document k shares with each of the documents from low to high."""
        high = len(self.sizes) if high is None else high
        own = self.flat[self.ends[k] - self.sizes[k] : self.ends[k]]
        begin = self.ends[low] - self.sizes[low]
        self.marked[own] = True
        hits = np.add.reduceat(self.marked[self.flat[begin : self.ends[high - 1]]], self.ends[low:high] - self.sizes[low:high] - begin, dtype=np.int64)
        self.marked[own] = False
        return hits

    def linked(self, k: int, low: int = 0, high: int | None = None) -> np.ndarray:
        common = self.common(k, low, high)
        return 100 * common >= SIMILAR * (self.sizes[low:high] + self.sizes[k] - common)


def _root(parent: list[int], k: int) -> int:
    while parent[k] != k:
        parent[k] = k = parent[parent[k]]
    return k


def join_part(sets: list[np.ndarray], pivot: int) -> tuple[np.ndarray, np.ndarray]:
    """Distance of each set to the pivot, and the least member of its component.

    Every pair with a similarity over the limit ends in one component.
    """
    common = Region(sets).common(pivot)
    sizes = np.array([len(s) for s in sets])
    distance = 1 - common / (sizes + sizes[pivot] - common)
    near = 100 * common >= SIMILAR * (sizes + sizes[pivot] - common)
    parent = np.where(near, pivot, np.arange(len(sets))).tolist()
    outside = len(sets) - int(near.sum())
    if outside:
        order = np.argsort(distance, kind="stable")
        region, sorted_distance = Region([sets[k] for k in order]), distance[order]
        for k in np.flatnonzero(~near[order]).tolist():
            low, high = np.searchsorted(sorted_distance, [sorted_distance[k] - RING, sorted_distance[k] + RING])
            for other in np.flatnonzero(region.linked(k, int(low), int(high))).tolist():
                a, b = _root(parent, int(order[k])), _root(parent, int(order[low + other]))
                parent[max(a, b)] = min(a, b)
    return distance, np.array([_root(parent, k) for k in range(len(sets))])


def _join_region(rows: pa.Table) -> pa.Table:
    """Links and distances of one part of a pivot's region."""
    ids = rows["id"].to_numpy()
    distance, root = join_part(_sets(rows), int(np.flatnonzero(ids == rows["pivot"][0].as_py())[0]))
    inside = root == root[np.flatnonzero(ids == rows["pivot"][0].as_py())[0]]
    return pa.table({"pivot": rows["pivot"], "part": rows["part"], "id": ids, "link": ids[root], "distance": distance, "outside": ~inside})


def _join_ring(rows: pa.Table) -> pa.Table:
    """Links between outside documents and one part of a ring."""
    ids, asks, region = rows["id"].to_numpy(), np.flatnonzero(rows["asks"].to_numpy(zero_copy_only=False)), Region(_sets(rows))
    found = [(k, np.flatnonzero(region.linked(int(k)))) for k in asks]
    return pa.table({"id": np.concatenate([np.full(len(f), ids[k]) for k, f in found] or [ids[:0]]), "link": np.concatenate([ids[f] for _, f in found] or [ids[:0]])})


def _sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]


def _with_shingles(docs: DataFrame, places: DataFrame) -> DataFrame:
    """One row per place of a document, with its shingle set. ``places`` has id and a struct ``place``."""

    @F.pandas_udf("binary")
    def shingles(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shingle_set(t).tobytes() for t in batch])

    per_document = places.groupBy("id").agg(F.collect_set("place").alias("places"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(per_document, "id")
    return texts.select("id", shingles("text").alias("shingles"), "places").select("id", "shingles", F.explode("places").alias("p")).select("id", "shingles", "p.*")


def _parts(rows: Column) -> Column:
    return F.ceil(rows / F.lit(PART)).cast("int")


def similar_links(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """Links (a, b) that connect every pair of similar documents, directly or through others.

    ``keyed`` has one row for each distinct shingle set: id and its minimum keys.
    """
    posted = keyed.select("id", F.explode("keys").alias("key"))
    pivots = posted.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last")
    members = durable(posted.join(pivots, "key").select("pivot", "id").distinct())
    sizes = members.groupBy("pivot").agg(_parts(F.count("*")).alias("parts"))
    every = lambda n: F.sequence(F.lit(0), n - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    dealt = members.join(sizes, "pivot").withColumn("part", F.explode(F.when(F.col("id") == F.col("pivot"), every(F.col("parts"))).otherwise(F.array(own(F.col("parts"))))))
    placed = durable(_with_shingles(docs, dealt.select("id", F.struct("pivot", "part").alias("place"))))
    joined = placed.groupBy("pivot", "part").applyInArrow(_join_region, "pivot long, part int, id long, link long, distance double, outside boolean")
    joined = durable(joined)
    links = joined.where("id <> link").select(F.col("id").alias("a"), F.col("link").alias("b"))

    # What a part of a large region leaves unconnected meets the other parts.
    split = joined.join(sizes.where("parts > 1"), "pivot").withColumn("ring", F.floor(F.col("distance") / F.lit(RING)).cast("int"))
    outside = split.where("outside").withColumn("ring", F.explode(F.array(F.col("ring") - 1, F.col("ring"), F.col("ring") + 1)))
    if outside.isEmpty():
        return links
    rings = split.groupBy("pivot", "ring").agg(_parts(F.count("*")).alias("ring_parts"))
    asking = outside.groupBy("pivot", "ring").agg(_parts(F.count("*")).alias("ask_parts"))
    grid = rings.join(asking, ["pivot", "ring"])
    member = ["pivot", "part", "id"]
    stay = split.join(grid, ["pivot", "ring"]).select(*member, "ring", own(F.col("ring_parts")).alias("x"), F.explode(every(F.col("ask_parts"))).alias("y"), F.lit(False).alias("asks"))
    ask = outside.join(grid, ["pivot", "ring"]).select(*member, "ring", F.explode(every(F.col("ring_parts"))).alias("x"), own(F.col("ask_parts")).alias("y"), F.lit(True).alias("asks"))
    met = stay.unionByName(ask).join(placed, member)
    more = met.groupBy("pivot", "ring", "x", "y").applyInArrow(_join_ring, "id long, link long")
    return links.unionByName(more.where("id <> link").select(F.col("id").alias("a"), F.col("link").alias("b")))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents whose shingle sets are linked at a similarity of 0.8 or more.

    Returns doc_id (long), n_shingles and component_id, the smallest doc_id that
    a document reaches by links, itself included; one row per row of ``docs``.
    Texts without words are linked with nothing. Rows without a doc_id get no
    component. Ids should be unique: rows that share one may join two groups.
    """

    @F.pandas_udf("n_shingles long, low long, high long, keys array<long>")
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                found = shingle_set(text)
                if found.size:
                    rows.append((len(found), *np.array([found.sum(), _mixed(found).sum()]).view(np.int64).tolist(), minimum_keys(found)))
                else:
                    rows.append((0, 0, 0, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "low", "high", "keys"])

    described = durable(docs.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*"))
    same = ["n_shingles", "low", "high"]
    distinct = described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min(F.struct("doc_id", "keys")).alias("least"))
    distinct = durable(distinct.select(*same, F.col("least.doc_id").alias("id"), F.col("least.keys").alias("keys")))
    reached = components(similar_links(docs, distinct.select("id", "keys")))
    classes = distinct.drop("keys").join(reached, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return described.drop("keys").join(classes, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))
