"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Components become integers, so results are the same in any order of summation.
A vector is cut into equal parts, and every part position has a codebook that is
improved in rounds: each part goes to its nearest entry, and each entry then
becomes the mean of its parts.

The nearest entry is found by slices. A codebook keeps, for every dimension, its
coordinates in order and, for every place in that order, a bit mask of the
entries before it. The distance to some good entry is the initial radius: a
nearer entry lies within it in every dimension. Two lookups give the mask of a
dimension's range, and the masks of all dimensions combined leave the candidates,
of which none that could be nearest is missing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import durable

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are multiples of 1/SCALE, and larger ones than LARGEST/SCALE count as that. Distances then stay exact.
SCALE, LARGEST = 1024, 1 << 22
#: Parts of vectors that are compared at a time.
BLOCK = 2048
RESULT = {"code": "string", "error": "long", "label_error": "long", "codebooks_sha256": "string"}


class Codebook:
    """Entries of one part position (entries x dimensions, whole numbers) with their slices."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, order, axis=0)
        words = -(-len(entries) // 64)
        bits = np.zeros((len(entries), words), np.uint64)
        at = np.arange(len(entries))
        bits[at, at // 64] = np.uint64(1) << (at % 64).astype(np.uint64)
        # before[d, k] has the bits of the k entries with the smallest coordinates in dimension d.
        self.before = np.zeros((entries.shape[1], len(entries) + 1, words), np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Whether each entry lies within the radius of each part in every dimension."""
        left = np.full((len(parts), self.before.shape[2]), ~np.uint64(0))
        for d, coordinates in enumerate(self.sorted.T):
            low = np.searchsorted(coordinates, parts[:, d] - radius, "left")
            high = np.searchsorted(coordinates, parts[:, d] + radius, "right")
            left &= self.before[d, high] ^ self.before[d, low]
        bits = np.unpackbits(left.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, : len(self.entries)].astype(bool)

    def guess(self, parts: np.ndarray) -> np.ndarray:
        """An entry that is near each part in the dimension where the part is largest."""
        widest = np.abs(parts).argmax(axis=1)
        found = np.empty(len(parts), np.int64)
        for d in np.unique(widest):
            of = widest == d
            place = np.searchsorted(self.sorted[:, d], parts[of, d]).clip(0, len(self.entries) - 1)
            mask = self.before[d, place + 1] ^ self.before[d, place]
            found[of] = np.unpackbits(mask.astype("<u8").view(np.uint8), axis=1, bitorder="little").argmax(axis=1)
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry with the least squared distance to each part, ties to the lower index, and that distance."""
        entry, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), BLOCK):
            some = parts[at : at + BLOCK].astype(np.float64)
            radius = np.sqrt(((some - self.entries[self.guess(some)]) ** 2).sum(axis=1))
            row, candidate = np.nonzero(self.candidates(some, np.ceil(radius)))
            distance = np.einsum("ij,ij->i", *[some[row] - self.entries[candidate]] * 2)
            # Candidates of a part stand together by rising index; the guess is always among them.
            first = np.flatnonzero(np.r_[True, np.diff(row) > 0])
            least = np.minimum.reduceat(distance, first)
            best = np.flatnonzero(distance == np.repeat(least, np.diff(first, append=len(row))))
            best = best[np.r_[True, np.diff(row[best]) > 0]]
            entry[at : at + BLOCK], error[at : at + BLOCK] = candidate[best], least
        return entry, error


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _part(vectors: np.ndarray, part: int) -> np.ndarray:
    width = vectors.shape[1] // PARTS
    return vectors[:, part * width : (part + 1) * width]


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of the parts nearest to them, rounded down; unused ones stay."""
    width = codebooks.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks]
        total = np.zeros((PARTS, codebooks.shape[1], width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch["vector"])
                for p, book in enumerate(books):
                    parts = _part(found, p)
                    np.add.at(total[p], book.nearest(parts)[0], np.c_[parts, np.ones(len(parts), np.int64)])
        part, entry = np.nonzero(total[:, :, -1])
        columns = [part, entry, *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", *names])

    names = [f"s{d}" for d in range(width)] + ["n"]
    partial = vectors.select("vector").mapInArrow(sums, ", ".join(f"{c} long" for c in ["part", "entry", *names]))
    # One row for each entry at most.
    means = partial.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect()
    codebooks = codebooks.copy()
    for row in means:
        codebooks[row.part, row.entry] = np.array(row[2:-1]) // row.n
    return codebooks


def whole_numbers(vector: Column) -> Column:
    """Components as integers, floor(1024 * x)."""
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    return F.transform(vector, lambda x: scaled(x).cast("int"))


def compress_vectors(table: DataFrame) -> DataFrame:
    """Codes of the vectors in ``table`` (vec_id, embedding, label).

    Returns vec_id, code (two hex digits for each part), error (squared
    distance between the vector and its code), label_error (errors summed over
    equal labels; rows without a label belong together) and codebooks_sha256, a
    digest of all codebook entries. Vectors that are null or empty, or hold null
    or non-finite components, are left out. All others need the same length, a
    multiple of four. Repeated rows are each returned. Components beyond 4096
    count as 4096. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where((F.size("embedding") > 0) & finite)
    vectors = durable(usable.select("vec_id", "label", whole_numbers(F.col("embedding")).alias("vector")))
    first = np.array([r.vector for r in vectors.select("vector", "vec_id").orderBy("vec_id", "vector").limit(ENTRIES).collect()], np.int64)
    if not len(first):
        return vectors.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in RESULT.items()])
    codebooks = np.stack(np.split(first, PARTS, axis=1))
    for _ in range(ROUNDS):
        codebooks = _improved(vectors, codebooks)

    @F.pandas_udf("code string, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        books = [Codebook(b) for b in codebooks]
        for batch in batches:
            found = np.stack(batch.to_numpy()).astype(np.int64)
            entries, errors = zip(*[book.nearest(_part(found, p)) for p, book in enumerate(books)], strict=True)
            codes = np.stack(entries, axis=1).astype(np.uint8)
            yield pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": np.sum(errors, axis=0)})

    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = durable(vectors.select("vec_id", "label", encode("vector").alias("c")).select("vec_id", "label", "c.*"))
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(sums, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
