import hashlib
import random
import re
from itertools import product

import pytest

from clinlake.llm import turn_repair
from clinlake.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, kind string, fault int"


def plain_repair(rows):
    """Every combination of edits of a few rows, in plain Python."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    added = [list(x) for n in range(3) for x in product(["user:", "assistant:"], repeat=n)]
    edits = []
    for (_, role, text), fault in zip(rows, faults):
        ways = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            ways += [(more, "K", [f"{role}:{text}"]), *[(2 + more, "R", [f"{r}:{text}"]) for r in ("user", "assistant")]]
        edits += [[(2 * len(a), "I" * len(a), a) for a in added], ways]
    edits.append([(2 * len(a), "I" * len(a), a) for a in added])
    found = []
    for way in product(*edits):
        lines = [line for _, _, some in way for line in some]
        if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
            found.append((sum(w[0] for w in way), "".join(w[1] for w in way), "\n".join(lines)))
    cost, audit, text = min(found)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    roles = [r[0] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def made_up(seed, most):
    """Made-up chat turns, many of them damaged."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why", "And so on", " \n", "", "Well?\n", None]
    return [(draw.choice([None, *range(6)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), draw.choice(texts)) for _ in range(draw.randint(1, most))]


def test_repairs_equal_every_combination_of_edits(spark):
    conversations = {k: made_up(k, 3) for k in range(60)}
    rows = [(k, *row, "x", 1) for k, of in conversations.items() for row in of]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {k: plain_repair(of) for k, of in conversations.items()}


def test_a_long_conversation_in_many_tasks_is_repaired_as_one(spark):
    draw = random.Random(3)
    rows = [(7, t // 2, draw.choice(["user", "assistant", "system"]), f"{draw.randrange(300)}{draw.choice(['', '.'])}", "x", 1) for t in range(900)]
    rows += [(k, 0, "user", "Hello.", "x", 1) for k in (6, 8)]
    table = spark.createDataFrame(rows, SCHEMA)
    results = []
    for size in ("1k", "100m"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        results.append(sorted(map(tuple, repair_conversations(table).collect())))
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
    assert results[0] == results[1]
    audit = results[0][1][7]
    assert len(audit.replace("I", "")) == 900


@pytest.mark.parametrize("seed", range(20))
def test_halving_finds_the_least_of_the_cheapest_audits(seed):
    draw = random.Random(seed)
    kinds = "".join(draw.choices("suaxSUAX-", k=70))
    best = {turn_repair.START: (0, "")}
    for kind in kinds:  # the whole audits are kept here
        ways = [(c + more, audit + edits, end) for s, (c, audit) in best.items() for end, (more, edits) in turn_repair.row_edits(kind)[s].items()]
        best = {end: min((c, audit) for c, audit, e in ways if e == end) for end in {w[2] for w in ways}}
    for end, (cost, audit) in best.items():
        assert turn_repair.costs_from(kinds, turn_repair.START)[end][0] == cost
        assert turn_repair.least_audit(kinds, turn_repair.START, end) == audit


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty).isEmpty()
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    digest = hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, repair_conversations(empty, ids).collect())) == [(k, 0, 0, 0, 0, 0, 0, "", digest) for k in (1, 2)]
