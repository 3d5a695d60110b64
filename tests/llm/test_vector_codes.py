import hashlib
import math

import numpy as np
import pytest

from clinlake.llm.vector_codes import Codebook, compress_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error double"


def plain_codes(rows):
    """The same codes by comparing every part with every entry, in plain Python."""
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(1024 * x) for x in r[1]] for r in kept]
    width = len(whole[0]) // 4
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(4)]
    first = sorted(zip([r[0] for r in kept], whole))[:256]
    books = [[cut(v)[p] for _, v in first] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda book, x: min((far(x, e), k) for k, e in enumerate(book))
    for _ in range(4):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in whole:
                own[nearest(book, cut(v)[p])[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(c) for c in zip(*parts)] if parts else entry for parts, entry in zip(own, book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out = []
    for r, v in zip(kept, whole):
        found = [nearest(book, x) for book, x in zip(books, cut(v))]
        out.append((r[0], "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), r[2]))
    return sorted((i, c, e, sum(x[2] for x in out if x[3] == label), digest) for i, c, e, label in out)


@pytest.mark.parametrize("n", [3, 330])
def test_codes_equal_plain_search(spark, n):
    draw = np.random.default_rng(n)
    rows = [(k, [round(float(x), 2) for x in draw.normal(0, 0.1, 8)], k % 3 or None, "x", 0.5) for k in range(n)]
    rows += [(900, None, 1, "x", 0.5), (901, [0.1, None] * 4, 1, "x", 0.5), (902, [float("nan")] * 8, 1, "x", 0.5), (903, [float("-inf")] * 8, 1, "x", 0.5), (904, [], 1, "x", 0.5)]
    rows += [rows[2], (905, rows[1][1], None, None, None), (906, [0.0] * 8, 1, None, None)]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == plain_codes(rows)


def test_empty_table_gives_no_codes(spark):
    found = compress_vectors(spark.createDataFrame([(1, None, 1, None, None)], SCHEMA))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and found.isEmpty()


def test_slices_leave_few_candidates_of_spread_entries():
    draw = np.random.default_rng(1)
    entries = draw.integers(-1000, 1000, (256, 3))
    parts = entries[draw.integers(0, 256, 500)] + draw.integers(-3, 4, (500, 3))
    entry, error = Codebook(entries).nearest(parts)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (error == every.min(axis=1)).all()
    assert Codebook(entries).candidates(parts, np.sqrt(error)).mean() < 0.02
