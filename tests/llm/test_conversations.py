"""Conversation repair against a search over all edits. All turns are made up for the test."""

import hashlib
import random
from functools import lru_cache

from regspark.llm.conversations import conversation_audit, repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, extra string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def expected(rows):
    """Summary of one conversation, by trying every edit at every turn."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    faults, seen = [], set()
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserted):
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        after = NEXT[last]

        def add(cost, edit, move, turn):
            rest = best(*move)
            if rest:
                ways.append((cost + rest[0], edit + rest[1], turn + rest[2]))

        spoken = "user" if after == "u" else "assistant"
        if inserted < 3:
            add(5, "I", (i, after, inserted + 1), (f"{spoken}:",))
        if i < len(rows):
            _, _, role, text = rows[i]
            add(2, "D", (i + 1, last, 0), ())
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] else 0
                if role[:1] == after or role[:1] == "s" and last == "":
                    add(extra, "K", (i + 1, role[:1], 0), (f"{role}:{text}",))
                add(extra + 1, "R", (i + 1, after, 0), (f"{spoken}:{text}",))
        return min(ways, default=None)

    cost, audit, turns = best(0, "", 0)
    numbers = {t for known, t, _, _ in rows if known}
    initials = [r[:1] for _, _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(turns).encode()).hexdigest())


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(4)
    talks = {}
    for conv in range(150):
        talks[conv] = [(draw.choice((None, *range(12))), draw.choice(("system", "user", "user", "assistant", "assistant", None, "tool", "")),
                        draw.choice(("Yes.", "No!", "Why?", "and then", "", " \n", None, "Well. ", "é.", str(draw.random()) + ".")))
                       for _ in range(draw.randrange(0, 11))]
    talks[200] = [(n, ("user", "assistant")[n % 2], f"turn {n}.") for n in range(70)]
    rows = [(conv, *turn, "clash") for conv, turns in talks.items() for turn in turns]
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversation_audit(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()}
    assert got == {conv: expected(tuple(turns)) for conv, turns in talks.items()}


def test_edits_give_the_repaired_turns(spark):
    turns = [(1, 0, "user", "Hi."), (1, 1, "user", "Are you there?"), (1, 2, "assistant", "I am.")]
    edits = repair_conversations(spark.createDataFrame([(*t, None) for t in turns], SCHEMA))
    assert [(r["edit"], r["role"], r["text"]) for r in edits.collect()] == [
        ("D", None, None), ("K", "user", "Are you there?"), ("K", "assistant", "I am.")]
    assert summarize_repairs(edits).first()["cost"] == 2


def test_no_turns_at_all(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_audit(nothing, nothing.select("conv_id")).count() == 0
    ids = spark.createDataFrame([(None,), (3,)], "conv_id long")
    assert {(r["conv_id"], r["cost"], r["audit"]) for r in conversation_audit(nothing, ids).collect()} == {
        (None, 0, ""), (3, 0, "")}
