"""Changes since a delivery and pairs of conditions, on small rows with known results."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clinlake.operators.analytics import condition_pairs
from clinlake.operators.changes import changes_since
from clinlake.specs import PATIENT

DAY = dt.date(2025, 2, 1)
OPEN = dt.date(9999, 12, 31)


def versions(spark, rows):
    """Made-up patient versions: id, hash, city, first day and last day (None: current)."""
    on = lambda n: DAY + dt.timedelta(days=n)
    made = [(i, h, c, on(a), OPEN if b is None else on(b), b is None) for i, h, c, a, b in rows]
    found = spark.createDataFrame(
        made, "patient_id string, record_hash string, patient_city string, effective_start_date date, effective_end_date date, is_current boolean"
    )
    return found.select(*[F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PATIENT.history_schema])


PATIENTS = [
    ("same", "a", "X", -9, None),
    ("new", "a", "X", 1, 3), ("new", "b", "Y", 3, None),
    ("moved", "a", "X", -9, 0), ("moved", "b", "Y", 0, 2), ("moved", "c", "Z", 2, 2), ("moved", "d", None, 2, None),
    ("back", "a", "X", -9, 4), ("back", "b", "Y", 4, 5), ("back", "a", "X", 5, None),
    ("blank", "a", None, -9, 4), ("blank", "b", "", 4, None),
    ("gone", "a", "X", -9, 4),
    ("gone before", "a", "X", -9, 0),
]
CHANGES = [
    ("Patient", "blank", "changed", [], "a", "b"),
    ("Patient", "gone", "removed", None, "a", None),
    ("Patient", "moved", "changed", ["patient_city"], "b", "d"),
    ("Patient", "new", "added", None, None, "b"),
]


def test_one_row_per_key_that_differs(spark):
    found = changes_since(versions(spark, PATIENTS), PATIENT, str(DAY))
    assert sorted(map(tuple, found.collect())) == CHANGES


def test_condition_pairs_against_chance(spark):
    rows = [("p", "A", None), ("p", "B", "confirmed"), ("p", "B", "confirmed"), ("q", "A", None), ("q", "B", None), ("r", "b", None), ("r", "A", "Refuted"), ("s", "B", None), (None, "A", None), ("t", None, None)]
    rows += [("u", "b", None), ("u", "B", None), ("u", "A", None)]
    table = spark.createDataFrame(rows, "patient_id string, condition_code string, condition_verification_status string")
    assert sorted(map(tuple, condition_pairs(table).collect())) == [
        ("A", "B", 3, 4, 3, 3 * 5 / 12),
        ("A", "b", 3, 2, 1, 5 / 6),
        ("B", "b", 4, 2, 1, 5 / 8),
    ]
