"""Repair conversations whose turns are missing, repeated, empty or misattributed.

A repaired conversation has an optional system turn, then user and assistant
turns in alternation, and ends with the assistant. Each row is kept (K), given
the role that is due (R) or deleted (D), and empty turns are inserted (I). The
cheapest edits are chosen, and of equally cheap ones those whose initials, the
audit, come first in ASCII order.

Four states tell where a conversation stands: at its start, after the system, a
user or an assistant turn. The search halves a conversation: the costs of
reaching each state in the middle from the front meet those of going on from
there to the end. The best crossing splits the work in two, so that no more than
a few costs are held besides the audit. All audits that reach the middle have as
many letters other than I and end in one. So none begins another, and their own
order decides between crossings of equal cost.

Rows are sorted across all tasks, so a long conversation lies in several. These
pieces are joined like halves: by the costs between states that each reports.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.text import SPACES, durable

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after keeping a row, by the initial of its role and the state before it.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: State after a turn with the role that is due, by the state before it.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert at the end, by the state there.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: Conversations that a task hands on at a time.
BATCH = 200
FAULTS = ("blank", "duplicate", "truncated")

State, Costs = int, dict[int, tuple[int, int]]
PIECE = (
    "conv_id long, segment int, low long, high long, turns long, blank long, duplicate long, truncated long, "
    "illegal long, first_role string, last_role string, cost long, audit string, repaired string"
)
RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@cache
def row_edits(kind: str) -> dict[State, dict[State, tuple[int, str]]]:
    """Cheapest edits of one row, with inserts before it, from each state to each other one.

    ``kind`` is the initial of the row's role (x for other roles), in upper case
    if its text is cut off, or - if the row must go.
    """
    found: dict = {state: {} for state in DUE}
    for start, ends in found.items():
        state = start
        for inserts in range(3):
            extra = TRUNCATED * kind.isupper()
            ways = [(DELETE, "D", state)]
            if kind != "-":
                ways.append((REROLE + extra, "R", DUE[state]))
                ways += [(extra, "K", after) for before, after in KEPT.get(kind.lower(), {}).items() if before == state]
            for cost, edit, end in ways:
                way = (cost + inserts * INSERT, "I" * inserts + edit)
                ends[end] = min(ends.get(end, way), way)
            state = DUE[state]
    return found


def costs_from(kinds: str, start: State) -> Costs:
    """Least cost of reaching each state behind the rows, and the place of its least audit among those of all states."""
    reached = {start: (0, 0)}
    for kind in kinds:
        found: dict = {}
        for state, (cost, place) in reached.items():
            for end, (more, edits) in row_edits(kind)[state].items():
                way = (cost + more, place, edits)
                found[end] = min(found.get(end, way), way)
        order = sorted(found, key=lambda end: found[end][1:])
        reached = {end: (found[end][0], place) for place, end in enumerate(order)}
    return reached


def costs_to(kinds: str, end: State) -> dict[State, float]:
    """Least cost of getting from each state before the rows to one behind them."""
    ahead = {state: 0 if state == end else float("inf") for state in DUE}
    for kind in reversed(kinds):
        ahead = {state: min(more + ahead[after] for after, (more, _) in ends.items()) for state, ends in row_edits(kind).items()}
    return ahead


def least_audit(kinds: str, start: State, end: State) -> str:
    """Audit of the cheapest edits of the rows between two states."""
    return _short_audit(kinds, start, end) if len(kinds) <= 32 else _halved(kinds, start, end)


def _halved(kinds: str, start: State, end: State) -> str:
    if len(kinds) < 2:
        return row_edits(kinds)[start][end][1] if kinds else ""
    half = len(kinds) // 2
    front, back = costs_from(kinds[:half], start), costs_to(kinds[half:], end)
    crossing = min(front, key=lambda state: (front[state][0] + back[state], front[state][1]))
    return least_audit(kinds[:half], start, crossing) + least_audit(kinds[half:], crossing, end)


# Short runs of rows recur in most conversations.
_short_audit = lru_cache(1 << 16)(_halved)


def best_end(reached: Costs) -> State:
    return min(reached, key=lambda state: (reached[state][0] + INSERT * len(ENDINGS[state]), reached[state][1]))


def repaired_lines(audit: str, rows: list[tuple[str, str]], state: State) -> Iterator[str]:
    """``role:text`` of every turn that the edits leave, beginning in a state."""
    left = iter(rows)
    for edit in audit:
        if edit == "I":
            state = DUE[state]
            yield f"{ROLES[state]}:"
            continue
        role, text = next(left)
        if edit != "D":
            state = DUE[state] if edit == "R" else KEPT[role[0]][state]
            yield f"{ROLES[state] if edit == 'R' else role}:{text}"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
    """Consecutive rows of each conversation in a task."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["conv_id"] != rows[0]["conv_id"]:
                yield rows[0]["conv_id"], rows
                rows = []
            rows.append(row)
    if rows:
        yield rows[0]["conv_id"], rows


def _border_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs between all states of a task's first and last conversation, which other tasks may share."""
    found, last = [], None
    for conv_id, rows in _conversations(batches):
        last = (rows[0]["segment"], conv_id, "".join(r["kind"] for r in rows))
        found = found or [last]
    if last and last is not found[0]:
        found.append(last)
    for segment, conv_id, kinds in found:
        ways = [(start, end, *way) for start in DUE for end, way in costs_from(kinds, start).items()]
        columns = [pa.array(c, pa.int64()) for c in zip(*[(segment, conv_id, *way) for way in ways], strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["segment", "conv_id", "start", "end", "cost", "place"])


def _crossings(borders: list) -> dict[tuple[int, int | None], tuple[State, State, bool]]:
    """States between which each piece of a conversation leads, and whether it is the last one."""
    pieces: dict = {}
    for row in borders:
        pieces.setdefault(row.conv_id, {}).setdefault(row.segment, {}).setdefault(row.start, {})[row.end] = (row.cost, row.place)
    found = {}
    for conv_id, of in pieces.items():
        ahead = [{state: INSERT * len(ENDINGS[state]) for state in DUE}]
        for segment in sorted(of, reverse=True):
            ahead.append({start: min(cost + ahead[-1][end] for end, (cost, _) in ends.items()) for start, ends in of[segment].items()})
        state = START
        for segment, after in zip(sorted(of), ahead[-2::-1], strict=True):
            ends = of[segment][state]
            end = min(ends, key=lambda s: (ends[s][0] + after[s], ends[s][1]))
            found[segment, conv_id] = (state, end, segment == max(of))
            state = end
    return found


def _repaired_piece(rows: list[dict], start: State, end: State | None, last: bool) -> dict:
    """Figures and repaired turns of one conversation's rows in a task; without ``end``, the best one is taken."""
    kinds = "".join(r["kind"] for r in rows)
    reached = costs_from(kinds, start)
    end = best_end(reached) if end is None else end
    inserts = ENDINGS[end] if last else ""
    audit = least_audit(kinds, start, end) + inserts
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    roles = [r["role"][:1] for r in rows]
    return {
        "conv_id": rows[0]["conv_id"],
        "segment": rows[0]["segment"],
        "low": min(numbers, default=None),
        "high": max(numbers, default=None),
        "turns": len(set(numbers)),
        **{name: sum(r["fault"] == name for r in rows) for name in FAULTS},
        "illegal": sum(map(_illegal, roles, roles[1:])),
        "first_role": roles[0],
        "last_role": roles[-1],
        "cost": reached[end][0] + INSERT * len(inserts),
        "audit": audit,
        "repaired": "\n".join(repaired_lines(audit, [(r["role"], r["text"]) for r in rows], start)),
    }


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _batches(rows: Iterator[dict], schema: str) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(", "))])
    while some := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_pylist(some, schema=fields)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its pieces in order; texts pass through the digest one piece at a time."""
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    return _batches((_sum_of_pieces(of) for _, of in groupby(pieces, lambda piece: piece["conv_id"])), RESULT)


def _sum_of_pieces(pieces: Iterator[dict]) -> dict:
    total = next(pieces)
    audits, digest, written = [total["audit"]], hashlib.sha256(total["repaired"].encode()), bool(total["repaired"])
    for piece in pieces:
        for name in (*FAULTS, "turns", "illegal", "cost"):
            total[name] += piece[name]
        total["illegal"] += _illegal(total["last_role"], piece["first_role"])
        total["last_role"] = piece["last_role"]
        if piece["turns"]:
            total["turns"] -= total["high"] == piece["low"]
            total["low"] = piece["low"] if total["low"] is None else total["low"]
            total["high"] = piece["high"]
        audits.append(piece["audit"])
        if piece["repaired"]:
            digest.update(f"{chr(10) if written else ''}{piece['repaired']}".encode())
            written = True
    gaps = total["high"] - total["low"] + 1 - total["turns"] if total["turns"] else 0
    return {c: total[c] for c in ("conv_id", *FAULTS, "illegal", "cost")} | {"gaps": gaps, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Rows are taken by turn, those without one first; rows of equal turn by role
    and text. A null role or text counts as one space. The first fault of a row
    counts: blank text, duplicate (role and text seen earlier), or truncated (its
    last character that isn't white space ends no sentence). Blank and duplicate
    rows are deleted.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles don't follow each other), cost, audit and
    repaired_sha256, a digest of the repaired turns as ``role:text`` lines. With
    ``conversations``, every conv_id in it gets a row, also without turns.
    """
    role, text = [F.coalesce(c, F.lit(" ")) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(ending == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate").when(~ending.isin(*".!?"), "truncated")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin(*KEPT), initial).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    judged = rows.withColumn("fault", fault).withColumn("kind", kind)
    ordered = durable(judged.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    # The rows are stored, so a task finds the same ones whenever it runs.
    ordered = ordered.withColumn("segment", F.spark_partition_id())
    borders = ordered.select("conv_id", "kind", "segment").mapInArrow(_border_costs, "segment long, conv_id long, start long, end long, cost long, place long")
    crossings = _crossings(borders.collect())  # two conversations of each task at most

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_repaired_piece(rows, *crossings.get((rows[0]["segment"], key), (START, None, True))) for key, rows in _conversations(batches)), PIECE)

    pieces = ordered.mapInArrow(repair, PIECE).repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    found = pieces.mapInArrow(_joined, RESULT)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").alias("id")).distinct().join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
