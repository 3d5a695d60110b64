"""A slow, obviously-correct re-implementation in plain Python of flattening,
winner selection, hashing and the run-by-run type-2 replay, used to check
the Spark operators on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pyarrow.parquet as pq

from clinlake.specs import ResourceSpec

OPEN_END = dt.date(9999, 12, 31)


def java_double(x: float) -> str:
    """Text of a double as the JVM's JSON writer renders it."""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    if x != x or x in (float("inf"), float("-inf")):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(x)]
    sign = "-" if x < 0 else ""
    t = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp10 = len(t.digits) - 1 + t.exponent
    if 1e-3 <= abs(x) < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{exp10}"


def render(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def get_path(obj, path):
    for step in path:
        if isinstance(step, int):
            if not isinstance(obj, list) or not obj:
                return None
            obj = obj[0]
        else:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(step)
        if obj is None:
            return None
    return obj


def flatten_rows(bronze_rows, spec: ResourceSpec):
    out = []
    for b in bronze_rows:
        try:
            doc = json.loads(b["resource_json"]) if b["resource_json"] is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            continue
        row = {}
        for name, path in spec.fields:
            if path == ("$full_name",):
                parts = [
                    render(get_path(doc, ("name", 0, "given", 0))),
                    render(get_path(doc, ("name", 0, "family"))),
                ]
                row[name] = " ".join(p for p in parts if p is not None).strip(" ")
            else:
                row[name] = render(get_path(doc, path))
            if name in spec.normalised and row[name] is not None:
                row[name] = row[name].strip(" ").lower()
        if row[spec.key] is None:
            continue
        row["resource_last_updated"] = render(get_path(doc, ("meta", "lastUpdated")))
        for c in ("extraction_timestamp", "api_url_or_params", "source_page", "ingestion_date"):
            row[c] = b[c]
        if spec.is_fact:
            ref = row["patient_reference"]
            row["patient_id"] = ref[8:] if ref is not None and ref.startswith("Patient/") else ref
        out.append(row)
    return out


def _desc_key(v):
    return (v is not None, v if v is not None else "")


def winner_key(row, spec: ResourceSpec):
    tail = list(spec.payload_columns) + ["api_url_or_params", "ingestion_date"]
    if spec.is_fact:
        tail.append("patient_id")
    cols = ["extraction_timestamp", "resource_last_updated", "source_page"] + tail
    return tuple(_desc_key(row[c]) for c in cols)


def row_hash(row, spec: ResourceSpec) -> str:
    text = "||".join(row[c] if row[c] is not None else "" for c in spec.tracked)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def replay(flat, spec: ResourceSpec):
    """Apply one silver run per distinct extraction, oldest first."""
    runs = sorted({r["extraction_timestamp"] for r in flat})
    versions = []
    current = {}
    best = {}
    by_run = {}
    for r in flat:
        by_run.setdefault(r["extraction_timestamp"], []).append(r)
    for run in runs:
        for r in by_run[run]:
            k = r[spec.key]
            if k not in best or winner_key(r, spec) > winner_key(best[k], spec):
                best[k] = r
        run_date = run.date()
        for k, r in best.items():
            h = row_hash(r, spec)
            cur = current.get(k)
            if cur is not None and cur["record_hash"] == h:
                continue
            if cur is not None:
                cur.update(effective_end_date=run_date, is_current=False, updated_timestamp=run)
            v = {c: r[c] for c in spec.flat_columns}
            v.update(
                record_hash=h,
                effective_start_date=run_date,
                effective_end_date=OPEN_END,
                is_current=True,
                created_timestamp=run,
                updated_timestamp=run,
            )
            versions.append(v)
            current[k] = v
    return versions


def read_bronze(folder: str, table: str):
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    for r in rows:
        ts = r["extraction_timestamp"]
        if ts is not None and ts.tzinfo is not None:
            r["extraction_timestamp"] = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows
