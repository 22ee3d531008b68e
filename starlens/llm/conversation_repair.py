"""Repairs the order of roles in conversations with the fewest, cheapest edits.

A training conversation is an optional system turn followed by user and
assistant turns in pairs.  Turns are kept, given the role that fits, or deleted,
and missing ones are inserted without text; blank turns and repeats of an
earlier turn always go.  The cheapest sequence of edits is found by depth-first
branch and bound.  Suffix bounds hold the least cost of the remaining turns from
each role, wherever the conversation then ends; as any end can be completed with
two more turns, they are never far off, and the search stays linear in the
number of turns.

Spark sorts each conversation so that it passes by twice, first to find the
edits and then to write out its texts.  A task holds a few bytes for each turn
of the conversation at hand, but never its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.measures import strip_space

RELABEL, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role state after keeping a turn with this initial, where that is allowed, and after filling in the role that fits.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
FILLED = (USER, USER, ASSISTANT, USER)
#: Completing a conversation from any state costs at most two insertions.
SLACK = 2 * INSERT
NEVER = 1 << 60


class Turn(NamedTuple):
    """What matters about a turn: its role's initial, whether it must go, and whether its text is cut off."""

    initial: str
    goes: bool
    unfinished: bool


def _options(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn, in descending order of the edit's letter."""
    if not turn.goes:
        yield "R", RELABEL + turn.unfinished * UNFINISHED, FILLED[state]
        if (turn.initial, state) in KEPT:
            yield "K", turn.unfinished * UNFINISHED, KEPT[turn.initial, state]
    yield "D", DELETE, state


def suffix_bounds(turns: list[Turn]) -> array:
    """The least cost of the turns from ``i`` on, entered in state ``s``, at ``4 * i + s``."""
    bounds = array("q", bytes(32 * (len(turns) + 1)))
    for i in range(len(turns) - 1, -1, -1):
        direct = [min(cost + bounds[4 * i + 4 + after] for _, cost, after in _options(turns[i], s)) for s in range(4)]
        for s in range(4):
            one = FILLED[s]
            bounds[4 * i + s] = min(direct[s], INSERT + direct[one], 2 * INSERT + direct[FILLED[one]])
    return bounds


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and initials (Keep, Relabel, Delete, Insert) of the cheapest repair; of equally cheap ones, the first in ASCII order."""
    bounds = suffix_bounds(turns)
    best, edits = bounds[START] + SLACK + 1, None
    # Dominance table: the least cost at which each state before each turn was reached.  Prefixes come in ASCII
    # order, so one that is reached again at the same cost is later in that order and can be dropped too.
    reached = array("q", [NEVER]) * len(bounds)
    stack = [(0, START, 0, None)]
    while stack:
        i, state, cost, trail = stack.pop()
        node = 4 * i + state
        if cost + bounds[node] >= best or cost >= reached[node]:
            continue
        reached[node] = cost
        if i == len(turns):
            if state in (START, ASSISTANT):
                best, edits = cost, trail
            else:
                stack.append((i, FILLED[state], cost + INSERT, ("I", trail)))
            continue
        for edit, price, after in _options(turns[i], state):
            if edit == "D":
                stack.append((i, FILLED[state], cost + INSERT, ("I", trail)))
            stack.append((i + 1, after, cost + price, (edit, trail)))
    letters = []
    while edits:
        letter, edits = edits
        letters.append(letter)
    return best, "".join(reversed(letters))


class Repair:
    """One conversation on its way through a task."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[Turn] = []
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = self.cost = self.at = 0
        self.first = self.last = None
        self.edits, self.role = "", ""

    def look(self, number: int | None, initial: str, blank: bool, unfinished: bool, mark: bytes) -> None:
        """Take in a turn, in order; ``mark`` tells whether role and text are those of an earlier one."""
        if self.turns and self.turns[-1].initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        repeated = not blank and mark in self.seen
        self.seen.add(mark)
        self.blank += blank
        self.duplicate += repeated
        self.truncated += unfinished and not blank and not repeated
        self.turns.append(Turn(initial, blank or repeated, unfinished))
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last = number
            self.numbers += 1

    def solve(self) -> None:
        self.cost, self.edits = cheapest_edits(self.turns)
        self.seen.clear()

    def write(self, role: str | None = None, text: str = "") -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the turns up to and including the next given one; without one, of those inserted at the end."""
        while self.at < len(self.edits):
            edit = self.edits[self.at]
            if edit != "I" and role is None:
                return
            self.at += 1
            if edit != "D":
                fits = "assistant" if self.role[:1] == "u" else "user"
                self.role = role if edit == "K" else fits
                yield edit, self.role, "" if edit == "I" else text
            if edit != "I":
                return

    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.numbers


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Repair, tuple[str, str, str] | None]]:
    """Each repaired turn with its conversation, and the conversation with None at its end."""
    now, solved = None, False
    for batch in batches:
        for conv_id, step, number, role, text, blank, unfinished, mark in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield from ((now, turn) for turn in now.write())
                    yield now, None
                now, solved = Repair(conv_id), False
            if step == 1:
                now.look(number, role[:1], blank, unfinished, mark)
            elif step == 2:
                if not solved:
                    now.solve()
                    solved = True
                yield from ((now, turn) for turn in now.write(role, text))
    if now is not None:
        yield from ((now, turn) for turn in now.write())
        yield now, None


def _in_passes(turns: DataFrame, known: DataFrame | None) -> DataFrame:
    """Rows of each conversation in one task and in order: all turns without their texts, then all with them."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    bare = strip_space("text")
    judged = rows.select(
        "*",
        (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("unfinished"),
        F.unhex(F.md5(F.concat_ws("\0", "role", "text"))).alias("mark"),
        F.left("text", F.lit(50)).alias("head"),
    )
    passes = judged.withColumn("step", F.explode(F.array(F.lit(1), F.lit(2)))).withColumn("text", F.when(F.col("step") == 2, F.col("text")))
    if known is not None:
        passes = passes.unionByName(known.select("conv_id", F.lit(0).alias("step")).distinct(), allowMissingColumns=True)
    ordered = passes.repartition("conv_id").sortWithinPartitions("conv_id", "step", "turn", "role", "head", "mark")
    return ordered.select("conv_id", "step", "turn", "role", "text", "blank", "unfinished", "mark")


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 10_000 or size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: conv_id, place (from 0), edit (K, R or I), role and text.

    ``turns`` has conv_id, turn, role and text.  Turns are taken by ``turn``,
    those without a number first, and by role and text where numbers repeat.  A
    missing role or text counts as one space.  Rows without a ``conv_id`` form
    one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            place = 0
            for repair, turn in _repairs(batches):
                if turn is None:
                    place = 0
                else:
                    yield repair.conv_id, place, *turn
                    place += 1

        yield from _batched(rows(), ["conv_id", "place", "edit", "role", "text"], [pa.int64(), pa.int64(), *[pa.string()] * 3])

    return _in_passes(turns, None).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost and initials of its edits, and a digest of the repaired ``role:text`` lines.

    Faults are missing turn numbers (``gaps``), turns that are blank, repeat an
    earlier one or end without ``.``, ``!`` or ``?`` (each turn counts for the
    first that holds), and neighbouring roles in no legal order (``illegal``).
    ``known`` names conversations (conv_id) to report also if no turn of them
    is left.  Order and missing values are as in :func:`repaired_turns`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            digest, between = hashlib.sha256(), ""
            for repair, turn in _repairs(batches):
                if turn is not None:
                    digest.update(f"{between}{turn[1]}:{turn[2]}".encode())
                    between = "\n"
                    continue
                counts = (repair.gaps(), repair.blank, repair.duplicate, repair.truncated, repair.illegal, repair.cost)
                yield repair.conv_id, *counts, repair.edits, digest.hexdigest()
                digest, between = hashlib.sha256(), ""

        yield from _batched(rows(), ["conv_id", *COUNTS, "audit", "repaired_sha256"], [*[pa.int64()] * 7, pa.string(), pa.string()])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return _in_passes(turns, known).mapInArrow(run, f"conv_id long, {counts}, audit string, repaired_sha256 string")
