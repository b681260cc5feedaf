"""Repair of conversations that a faulty export has damaged.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Blank turns and repetitions have to go; other turns may be kept,
given another role or deleted, and turns without text may be inserted. Of all ways to
a sound conversation the cheapest is taken, and of equally cheap ones that whose edits,
written as initials, come first in ASCII order.

The least cost of the rest of a conversation depends on what the turns before it end
with, so it is a vector with one cost for each of four states. Less its smallest value,
only a few such vectors exist. The tables hold, for each of them and each block of
``BLOCK`` turns, the vector before the block, so a conversation is worked off from its
end by one lookup for each block. The edits are then traced from the start: a block's
inner vectors are made again from the one behind it, and with them each choice is
known to stay on a cheapest way, which settles ties exactly.

Rows are sorted, not collected: a task keeps one byte for each turn of a conversation
and one reference for each edit while its texts stream by.

Turns are taken by number, those without a number first and equal ones by role and
text. Null roles and texts count as a space. A role counts by its first letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
SPACES = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# A turn's symbol: its role's place here, doubled, and one more if it breaks off; or that it has to go.
ROLES, MUST_GO = "sua", 8
SYMBOLS = MUST_GO + 1
# What the turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}


def _next_spoken(state: int) -> int:
    """The state after the one turn of a user or assistant that may follow."""
    return ASSISTANT if state == USER else USER


class BlockTables:
    """Transitions between the cost vectors of the rest of a conversation, for turns and for blocks of them."""

    def __init__(self):
        # At the end, missing turns are inserted.
        self.vectors = [(0, 2 * INSERT, INSERT, 0)]
        number, steps = {self.vectors[0]: 0}, []
        for vector in self.vectors:  # grows while it is read
            for symbol in range(SYMBOLS):
                before, choice = self._step(vector, symbol)
                least = min(before)
                before = tuple(c - least for c in before)
                if before not in number:
                    number[before] = len(self.vectors)
                    self.vectors.append(before)
                steps.append((number[before], least, choice))
        shape = (len(self.vectors), SYMBOLS)
        self.before = np.array([s[0] for s in steps]).reshape(shape)
        self.choice = [[steps[v * SYMBOLS + s][2] for s in range(SYMBOLS)] for v in range(shape[0])]
        block = np.arange(SYMBOLS ** BLOCK)
        after = np.repeat(np.arange(shape[0])[:, None], len(block), axis=1)
        for n in range(BLOCK):  # the last turn of a block is its lowest digit
            after = self.before[after, block // SYMBOLS ** n % SYMBOLS]
        self.before_block = after.tolist()
        self.before = self.before.tolist()

    @staticmethod
    def _step(after: tuple, symbol: int) -> tuple[list, list]:
        """Costs before a turn, by state, and the edits at it with the state that they lead to."""
        own = [[("D", DELETE + after[state], state)] for state in range(4)]
        if symbol != MUST_GO:
            role, extra = (ROLES + " ")[symbol // 2], TRUNCATED * (symbol % 2)
            for state in range(4):
                if (role, state) in _KEPT:
                    to = _KEPT[role, state]
                    own[state].append(("K", extra + after[to], to))
                own[state].append(("R", extra + REROLE + after[_next_spoken(state)], _next_spoken(state)))
        costs = [min(c for _, c, _ in ways) for ways in own]
        for _ in range(2):  # at most a user and an assistant turn are inserted in one place
            costs = [min(c, INSERT + costs[_next_spoken(state)]) for state, c in enumerate(costs)]
        choices = []
        for state in range(4):
            edits = ""
            while True:
                ways = [*own[state], ("I", INSERT + costs[_next_spoken(state)], _next_spoken(state))]
                edit, _, state = min(way for way in ways if way[1] == costs[state])
                edits += edit
                if edit != "I":
                    break
            choices.append((edits, state))
        return costs, choices

    def edits(self, symbols: bytes) -> list[str]:
        """The edits at each turn, insertions before it included, and those behind the last turn."""
        head = len(symbols) % BLOCK
        digits = np.frombuffer(symbols, np.uint8)[head:].reshape(-1, BLOCK).astype(np.int64)
        blocks = (digits @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, behind = 0, [0]
        for block in reversed(blocks):
            vector = self.before_block[vector][block]
            behind.append(vector)
        found, state = [], START
        for begin in [0] * (head > 0) + list(range(head, len(symbols), BLOCK)):
            part = symbols[begin:head] if begin < head else symbols[begin:begin + BLOCK]
            vector = behind[-1] if begin < head else behind[-2]
            if begin >= head:
                behind.pop()
            inner = [vector]
            for symbol in reversed(part[1:]):
                inner.append(self.before[inner[-1]][symbol])
            for symbol, after in zip(part, reversed(inner)):
                edit, state = self.choice[after][symbol][state]
                found.append(edit)
        return [*found, "I" * {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]]


@lru_cache(maxsize=1)
def _tables() -> BlockTables:
    """One set of tables for all tasks of a Python worker."""
    return BlockTables()


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in one partition for each conversation, with ``place`` and ``fault``.

    The fault is the first that holds: ``blank``, ``duplicate`` (role and text came
    before in the conversation) or ``truncated`` (no full stop, exclamation or question mark ends it).
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0])) > 1
    return (turns.repartition("conv_id")
            .withColumn("fault", F.when(last == "", "blank").when(again, "duplicate")
                        .when(~last.isin(".", "!", "?"), "truncated"))
            .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))))


EDITS = "conv_id long, turn long, said_role string, fault string, edit string, cost long, role string, text string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit that makes the conversations of ``turns`` sound, in order within each partition.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted), ``role``
    and ``text`` are those of the repaired turn, null if deleted. An inserted turn has no
    ``said_role`` and no number. The rows other than D are the repaired conversation.
    """
    initial = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    role_place = F.when((initial == 0) | (F.col("role") == ""), len(ROLES)).otherwise(initial - 1)
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .otherwise(2 * role_place + F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int")))
    # Each turn comes twice: all symbols of a conversation first, then its texts.
    no_text = F.lit(None).cast("string")
    twice = F.inline(F.array(
        F.struct(symbol.cast("int").alias("symbol"), F.lit(None).cast("long").alias("turn"), no_text.alias("role"),
                 no_text.alias("text"), no_text.alias("fault")),
        F.struct(F.lit(-1).alias("symbol"), F.col("turn"), F.col("role"), F.col("text"), F.col("fault"))))
    rows = (marked_turns(turns).select("conv_id", "place", twice)
            .sortWithinPartitions("conv_id", F.col("symbol") < 0, "place")
            .select("conv_id", "symbol", "turn", "role", "fault", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables()
        current, symbols, edits, state, out = (), bytearray(), None, START, []

        def spoken() -> str:
            return "user" if state == USER else "assistant"

        for batch in batches:
            for conv_id, symbol, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id,) != current:
                    current, symbols, edits, state = (conv_id,), bytearray(), None, START
                if symbol >= 0:
                    symbols.append(symbol)
                    continue
                if edits is None:
                    edits = tables.edits(bytes(symbols))
                    edits.reverse()
                extra = TRUNCATED if fault == "truncated" else 0
                for edit in edits.pop():
                    if edit == "D":
                        out.append((conv_id, turn, role, fault, "D", DELETE, None, None))
                        continue
                    if edit == "K":
                        state = _KEPT[role[0], state]
                        out.append((conv_id, turn, role, fault, "K", extra, role, text))
                        continue
                    state = _next_spoken(state)
                    out.append((conv_id, turn, role, fault, "R", REROLE + extra, spoken(), text) if edit == "R" else
                               (conv_id, None, None, None, "I", INSERT, spoken(), ""))
                if len(edits) == 1:
                    for _ in edits.pop():
                        state = _next_spoken(state)
                        out.append((conv_id, None, None, None, "I", INSERT, spoken(), ""))
            yield _record_batch(out, _EDIT_SCHEMA)
            out = []

    return rows.mapInArrow(run, EDITS)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


_EDIT_SCHEMA = _schema(EDITS)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation, from the rows of :func:`repair_conversations` as they come.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may
    not follow each other; both are about the conversation before its repair, as are the
    counts of faults. ``audit`` holds the edits' initials and ``repaired_sha256`` is the
    hash of the repaired turns as lines ``role:text``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            turns, first, last, illegal, total, audit, before = 0, None, None, 0, 0, [], None
            digest, line_end = hashlib.sha256(), b""
            for _, turn, said, fault, edit, cost, role, text in own:
                audit.append(edit)
                total += cost
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                if edit != "I":
                    illegal += before is not None and before + said[:1] not in ("su", "ua", "au")
                    before = said[:1]
                if edit != "D":
                    digest.update(line_end + f"{role}:{text}".encode())
                    line_end = b"\n"
            gaps = last - first + 1 - turns if turns else 0
            out.append((conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()))
            if len(out) == 10_000:
                yield _record_batch(out, _SUMMARY_SCHEMA)
                out = []
        yield _record_batch(out, _SUMMARY_SCHEMA)

    return edits.mapInArrow(run, SUMMARY)


_SUMMARY_SCHEMA = _schema(SUMMARY)


def conversation_audit(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of each conversation's repair, also for those of ``conversations`` without a turn."""
    summary = summarize_repairs(repair_conversations(turns))
    silent = {name: F.lit("") if name == "audit" else F.lit(hashlib.sha256(b"").hexdigest())
              if name == "repaired_sha256" else F.lit(0).cast("long") for name in _SUMMARY_SCHEMA.names[1:]}
    every = conversations.select(F.col("conv_id").cast("long").alias("every_id")).distinct()
    return (every.join(summary, F.col("every_id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("every_id").alias("conv_id"),
                    *[F.coalesce(name, value).alias(name) for name, value in silent.items()]))
