"""Repair of chat conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or has an optional system turn and then pairs of
a user's and an assistant's turn.  Turns may be kept (K), given the other role (R)
or deleted (D), and empty turns inserted (I).  The cheapest edits are found by
depth-first branch and bound.  The edits of equal cost that come first in ASCII
order win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT = 2, 3, 2
# Faults of a turn: a turn with either of the first two has to go.
BLANK, DUPLICATE, TRUNCATED = "b", "d", "t"

# Where a conversation can stand: before its first turn, after its system turn, or at someone's turn.
START, OPENED, USERS_TURN, ASSISTANTS_TURN = range(4)


def _moves(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """``(edit, turns used up, next state, cost)`` in ASCII order; no role stands for the end."""
    due = USERS_TURN if state == ASSISTANTS_TURN else ASSISTANTS_TURN
    if role:
        yield "D", 1, state, DELETE
    yield "I", 0, due, INSERT
    if role and fault not in (BLANK, DUPLICATE):
        extra = fault == TRUNCATED
        if role == "s" and state == START:
            yield "K", 1, OPENED, extra
        elif role == ("a" if state == ASSISTANTS_TURN else "u"):
            yield "K", 1, due, extra
        yield "R", 1, due, RELABEL + extra


def _bounds(roles: list[str], faults: list[str]) -> list[tuple[int, int, int]]:
    """What the turns from each on cost at least: at the start, at the user's and at the assistant's turn.

    The bound would let a conversation end anywhere, so it is short by a few edits at most.
    """
    start = user = assistant = 0
    bounds = [(0, 0, 0)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        if fault in (BLANK, DUPLICATE):
            start, user, assistant = start + DELETE, user + DELETE, assistant + DELETE
        else:
            extra = fault == TRUNCATED
            asked = extra + assistant + (0 if role == "u" else RELABEL)
            answered = extra + user + (0 if role == "a" else RELABEL)
            start = min(start + DELETE, asked, extra + user if role == "s" else asked)
            user, assistant = min(user + DELETE, asked), min(assistant + DELETE, answered)
        start, user, assistant = min(start, assistant + INSERT), min(user, assistant + INSERT), min(assistant, user + INSERT)
        bounds.append((start, user, assistant))
    return bounds[::-1]


def cheapest_edits(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """``(cost, edits)`` that make a conversation sound, from its turns' role initials and faults."""
    end = len(roles)
    roles, faults = [*roles, ""], [*faults, ""]
    bounds = _bounds(roles[:end], faults[:end])

    def bound(at: int, state: int) -> int:
        return bounds[at][(0, 1, 1, 2)[state]]

    # A first solution: always the move that looks cheapest.
    at, state, cost, edits = 0, START, 0, []
    while at < end or state in (OPENED, ASSISTANTS_TURN):
        edit, used, state, price = min(
            _moves(roles[at], faults[at], state), key=lambda move: move[3] + bound(at + move[1], move[2])
        )
        at, cost = at + used, cost + price
        edits.append(edit)
    best, limit = (cost, "".join(edits)), cost

    # Paths are tried in ASCII order, so one that comes to a place later must be cheaper there.
    reached: dict[tuple[int, int], int] = {}
    stack, path = [(0, START, 0, 0, "")], []
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bound(at, state) > limit or reached.get((at, state), cost + 1) <= cost:
            continue
        reached[at, state] = cost
        del path[depth:]
        path.append(edit)
        if at == end and state in (START, USERS_TURN):
            best, limit = (cost, "".join(path)), cost - 1
            continue
        stack += [
            (at + used, next_state, cost + price, depth + 1, edit)
            for edit, used, next_state, price in reversed(list(_moves(roles[at], faults[at], state)))
        ]
    return best


@dataclass
class Report:
    """What was wrong with a conversation, and the edits that mend it."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def _diagnose(turns: Iterator[tuple]) -> Report:
    roles, faults, numbers, seen = [], [], set(), set()
    for _, _, turn, role, _, a, b, blank, truncated in turns:
        numbers.add(turn)
        faults.append(BLANK if blank else DUPLICATE if (a, b) in seen else TRUNCATED if truncated else "")
        seen.add((a, b))
        roles.append(role[:1] or " ")
    numbers.discard(None)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
    return Report(gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(roles, faults))


def _mend(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, int | None, str, str]]:
    """``(edit, turn, role, text)`` of the repaired conversation."""
    due = "user"
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(turns)[2:5]
        if edit == "D":
            continue
        if edit != "K":
            role = due
        due = "assistant" if role.startswith("u") else "user"
        yield edit, turn, role, text


def _repair(turns: DataFrame, write: Callable[[object, Report, Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``write`` makes of each conversation.

    Every turn reaches its task twice.  First come short marks of all turns of a
    conversation, which decide the edits, and then the texts, which stream through.
    So a task never holds a conversation's texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        names, out = [column.split()[0] for column in schema.split(", ")], []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*out), kinds)], names)

        kinds = [{"bigint": pa.int64(), "string": pa.string()}[column.split()[1]] for column in schema.split(", ")]
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            marks, texts = iter(()), iter(())
            for step, part in groupby(conversation, itemgetter(1)):
                if step == 1:
                    marks = _diagnose(part)
                elif step == 2:
                    texts = part
                    break
            report = marks if isinstance(marks, Report) else _diagnose(marks)
            for row in write(conv_id, report, _mend(report.audit, texts)):
                out.append(row)
                if len(out) == 2000:
                    yield batch()
                    out.clear()
        if out:
            yield batch()

    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    bare = F.rtrim(text, F.lit(WHITE_SPACE))
    named = F.col("role").isNull() & F.col("text").isNull()
    steps = F.explode(F.when(named, F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2))))
    marked = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), steps.alias("step"), F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    return (
        marked.withColumn("text", F.when(F.col("step") == 2, F.col("text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "step", F.col("turn").asc_nulls_first(), "role", "a", "b")
        .mapInArrow(run, schema)
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, edit, turn, role, text)``: the turns of every repaired conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken in
    order of ``turn``, nulls first; among equal ones, repeated rows stay together.
    A null role or text counts as empty.  A row with neither only names its
    conversation.  Turns without a conversation id form one conversation.
    """

    def write(conv_id: int | None, report: Report, mended: Iterator[tuple]) -> Iterator[tuple]:
        for position, turn in enumerate(mended):
            yield conv_id, position, *turn

    return _repair(turns, write, "conv_id bigint, position bigint, edit string, turn bigint, role string, text string")


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and the result's checksum.

    Takes the same turns as :func:`repair_conversations`.  ``gaps`` counts missing
    turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their
    first fault, ``illegal`` neighbours whose roles do not follow each other.
    ``repaired_sha256`` is taken over the repaired turns as lines ``role:text``.
    """

    def write(conv_id: int | None, report: Report, mended: Iterator[tuple]) -> Iterator[tuple]:
        digest, separator = hashlib.sha256(), ""
        for _, _, role, text in mended:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        yield conv_id, *vars(report).values(), digest.hexdigest()

    return _repair(
        turns, write,
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string",
    )
