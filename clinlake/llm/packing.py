"""Pack documents into as few training sequences as possible.

Documents become pieces of at most one sequence. Pieces are dealt to buckets,
and each bucket is packed on its own: best fit by falling length first, then a
local search that empties sequences. The search exchanges documents between
underfull sequences (one for one, one for two) or moves them, always so that a
fuller sequence gets fuller, until the emptiest one has no document left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import durable
from clinlake.llm.tokens import encoding, read_vocabulary, token_ids

SEQUENCE = 2048
#: Token id after each document.
SEPARATOR = 0
#: Pieces packed together in one task, about.
BUCKET_PIECES = 60_000
#: Effort of the local search: steps in all, and bins that each step may take tokens from.
STEPS = 4000
SOURCES = 40


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Encode whole texts and cut those longer than a sequence.

    Returns doc_id, piece, start, length, ids_crc32 and, on request, ids (32-bit
    little-endian). Only the first piece of a long document is shorter than a
    sequence. A null or empty text is one piece with the separator alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, tokenizer_file))
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = token_ids(tokenizer, text).astype("<u4", copy=False).tobytes() + end
                first = len(ids) % (4 * sequence) or 4 * sequence
                parts = [ids[:first], *(ids[k : k + 4 * sequence] for k in range(first, len(ids), 4 * sequence))]
                rows.append(([len(p) // 4 for p in parts], [zlib.crc32(p) for p in parts], parts if with_ids else None))
            yield pd.DataFrame(rows, columns=["length", "ids_crc32", "ids"])

    cutter = F.pandas_udf(cut, "length array<long>, ids_crc32 array<long>, ids array<binary>")
    encoded = docs.select("doc_id", cutter("text").alias("cut"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * sequence).cast("long")
    each = encoded.select("doc_id", "cut", F.col("cut.length")[0].alias("first"), F.posexplode("cut.length").alias("piece", "length"))
    columns = ["doc_id", "piece", start.alias("start"), "length", F.col("cut.ids_crc32")[F.col("piece")].alias("ids_crc32")]
    return each.select(*columns, *([F.col("cut.ids")[F.col("piece")].alias("ids")] if with_ids else []))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length: longest first, each into the fullest bin that still holds it."""
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of rooms: there is a bin with r tokens left
    order = np.argsort(-lengths, kind="stable")
    for k, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, made = capacity, made, made + 1
        bins[k] = at
        if room > n:
            by_room[room - n].append(at)
            rooms |= 1 << (room - n)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: move tokens from emptier to fuller bins until bins have no document left.

    Each step raises the sum of squared fills, so the search ends. It stops at
    the fewest bins that the total length allows, after ``STEPS`` steps, or when
    none of the ``SOURCES`` emptiest bins has a step left.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    for _ in range(STEPS):
        if np.count_nonzero(fill) <= least:
            break
        emptiest = np.flatnonzero((fill > 0) & (fill < capacity))
        emptiest = emptiest[np.argsort(fill[emptiest], kind="stable")][:SOURCES]
        if not any(_improve(lengths, bins, fill, int(k), capacity) for k in emptiest):
            break
    return bins


def _improve(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, victim: int, capacity: int) -> bool:
    """One step that takes tokens out of the victim: a move, else an exchange for one or for two documents."""
    open_bins = np.where((fill >= fill[victim]) & (fill < capacity), capacity - fill, 0)
    open_bins[victim] = 0
    own = np.flatnonzero(bins == victim)
    own = own[np.argsort(-lengths[own])]
    others = np.flatnonzero(open_bins[bins] > 0)
    room = open_bins[bins[others]]
    for mine in own:
        n = lengths[mine]
        fits = np.flatnonzero(open_bins >= n)
        if len(fits):
            target, back = fits[open_bins[fits].argmin()], others[:0]
        else:
            gain = n - lengths[others]
            good = np.flatnonzero((gain > 0) & (gain <= room))
            if len(good):
                back = others[good[gain[good].argmax()]][None]
            else:
                back = _two_for_one(lengths, bins, open_bins, others, int(n))
                if not len(back):
                    continue
            target = bins[back[0]]
        taken = lengths[back].sum()
        bins[mine], bins[back] = target, victim
        fill[target] += n - taken
        fill[victim] -= n - taken
        return True
    return False


def _two_for_one(lengths: np.ndarray, bins: np.ndarray, open_bins: np.ndarray, others: np.ndarray, n: int) -> np.ndarray:
    """Two documents of one bin that a document of n tokens can replace, making that bin fuller."""
    order = others[np.lexsort((lengths[others], bins[others]))]
    for gap in (1, 2):  # neighbours by length within a bin
        a, b = order[:-gap], order[gap:]
        gain = n - lengths[a] - lengths[b]
        good = np.flatnonzero((bins[a] == bins[b]) & (gain > 0) & (gain <= open_bins[bins[a]]))
        if len(good):
            best = good[gain[good].argmax()]
            return np.array([a[best], b[best]])
    return order[:0]


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add sequence_id and offset (its place there, gapless from 0) to pieces with a ``length`` up to ``sequence``."""
    pieces = durable(pieces)
    buckets = -(-pieces.count() // BUCKET_PIECES) or 1

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        bins = empty_bins(lengths, best_fit(lengths, sequence), sequence)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.r_[True, np.diff(bins[order]) > 0]
        begins = ends - lengths[order]
        offset = np.empty(len(order), np.int64)
        offset[order] = begins - np.maximum.accumulate(np.where(first, begins, 0))
        rows = rows.drop_columns("bucket")
        return rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offset))

    # The rows are stored, so their running number is the same whenever a task is repeated.
    dealt = pieces.withColumn("bucket", F.monotonically_increasing_id() % buckets)
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return dealt.groupBy("bucket").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs``; see :func:`token_pieces` and :func:`pack_pieces` for the columns.

    Ids take no part in the packing, so that no task holds those of a whole bucket.
    """
    pieces = token_pieces(docs, tokenizer_file, sequence, with_ids)
    if not with_ids:
        return pack_pieces(pieces, sequence)
    # The rows are stored with their numbers, which therefore stay the same for the join.
    numbered = durable(pieces.withColumn("number", F.monotonically_increasing_id()))
    places = pack_pieces(numbered.select("number", "length"), sequence).drop("length")
    return numbered.join(places, "number").drop("number")
