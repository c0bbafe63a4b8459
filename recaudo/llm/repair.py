"""Repair of conversations: the cheapest edits that make the roles take turns.

Every row is kept, given another role or deleted, and empty rows may be inserted, until the first
letters of the roles read ``(s?(ua)+)?``: perhaps a system turn, then user and assistant in turn.
Rows without text and repeated ones must go.

The edits are found by iterative-deepening A*: a depth-first search that tries edits in the order
of their letters, under a bound on the cost that rises until a path is accepted. A table of
failed states keeps what is left to spend where the search failed. So the first path found is the
cheapest and, of equal ones, the first in alphabetical order.

Rows stream through each task in order. Of each row only a letter and a short hash are kept for
the search; texts are never gathered, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 1, 2, 5, 5
#: The role that each state expects next besides a system turn: 0 at the start, 1 after a system
#: turn, 2 after a user, 3 after an assistant. A conversation may end in 0 or 3.
EXPECTED, ENDS = "uuau", (0, 3)
AFTER = {"s": 1, "u": 2, "a": 3}
ROLES = {"u": "user", "a": "assistant"}
#: Rows of a conversation that are searched at once.
STRETCH = 64
BLANK = " \t\n\x0b\x0c\r"
FOUND = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string, repaired_sha256 string")


def least_cost(rows: str) -> list[int]:
    """For each place of ``rows``, what the edits from there on cost at least.

    Each faulty row costs a deletion. Two sound neighbours, faulty rows between them aside, that
    may not follow each other cost one edit more; pairs that share a row count once.
    """
    least, apart = [0] * (len(rows) + 1), [0] * (len(rows) + 2)
    following, place = "", len(rows)
    for k in range(len(rows) - 1, -1, -1):
        least[k], apart[k] = least[k + 1], apart[k + 1]
        if rows[k] in "-SUAX":
            least[k] += DELETE
        else:
            if following and rows[k] + following not in ("su", "ua", "au"):
                apart[k] = max(apart[k], 1 + apart[place + 1])
            following, place = rows[k], k
    return [a + b for a, b in zip(least, apart)]


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str, start: int, goal: int | None) -> tuple[int, str]:
    """(cost, edits) that lead through ``rows`` from the state ``start`` to ``goal``.

    A row is the first letter of its role, ``x`` for any other role, in upper case if its text is
    truncated, or ``-`` if it must go. With no ``goal`` the conversation ends here, and rows may
    be inserted behind the last one.
    """
    least, failed = least_cost(rows), {}
    bound = least[0]
    while True:
        # Each entry of the path: place, state, what is left to spend, and the edits still to try.
        path, edits = [(0, start, bound, iter("DIKR"))], []
        while path:
            at, state, left, todo = path[-1]
            if at == len(rows) and (state == goal if goal is not None else state in ENDS):
                return bound - left, "".join(edits)
            edit = next(todo, None)
            if edit is None:
                failed[at, state] = max(left, failed.get((at, state), -1))
                path.pop()
                if edits:
                    edits.pop()
                continue
            if edit == "I":
                if at == len(rows) and goal is not None:
                    continue
                step = at, AFTER[EXPECTED[state]], left - INSERT
            elif at == len(rows):
                continue
            elif edit == "D":
                step = at + 1, state, left - DELETE
            else:
                row = rows[at]
                role = row.lower() if edit == "K" else EXPECTED[state]
                if row == "-" or role != EXPECTED[state] and (role != "s" or state):
                    continue
                cost = (KEEP if edit == "K" else REROLE) + (LEFT_TRUNCATED if row.isupper() else 0)
                step = at + 1, AFTER[role], left - cost
            if step[2] >= least[step[0]] and step[2] > failed.get(step[:2], -1):
                path.append((*step, iter("DIKR")))
                edits.append(edit)
        bound += 1


def repair_edits(rows: str) -> tuple[int, str]:
    """(cost, edits) of a whole conversation.

    Long ones are searched in stretches, between each two states in which a stretch can begin and
    end. ``order`` ranks the edits so far of each state, so that whole paths are compared by the
    last stretch alone.
    """
    cuts = range(0, len(rows), STRETCH)
    reached, steps = {0: (0, 0)}, []
    for cut in cuts[:-1]:
        found = {}
        for goal in range(4):
            ways = []
            for state, (cost, order) in reached.items():
                part = rows[cut:cut + STRETCH]
                # Nothing leads back to the start, and only a system turn leads to state 1.
                if goal < 2 and state != goal and (goal == 0 or state or "s" not in part.lower()):
                    continue
                more, edits = cheapest_edits(part, state, goal)
                ways.append((cost + more, order, edits, state))
            if ways:
                found[goal] = min(ways)
        ranked = sorted(found, key=lambda goal: found[goal][1:3])
        reached = {goal: (found[goal][0], ranked.index(goal)) for goal in found}
        steps.append(found)
    last = rows[cuts[-1]:] if cuts else ""
    cost, _, edits, state = min((cost + more, order, edits, state) for state, (cost, order) in reached.items()
                                for more, edits in [cheapest_edits(last, state, None)])
    parts = [edits]
    for found in reversed(steps):
        _, _, edits, state = found[state]
        parts.append(edits)
    return cost, "".join(reversed(parts))


class Faults:
    """What is wrong with the rows of one conversation, which come in order."""

    def __init__(self) -> None:
        self.rows, self.seen = [], set()
        self.gaps, self.last_turn = 0, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.last_role = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        letter = role[:1] if role[:1] in AFTER else "x"
        known = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        words = text.rstrip(BLANK)
        fault = "blank" if not words else "duplicate" if known in self.seen else "truncated" if words[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role[:1]
        self.seen.add(known)
        if self.last_turn is not None and turn > self.last_turn:
            self.gaps += turn - self.last_turn - 1
        self.last_turn = turn
        self.rows.append(letter.upper() if fault == "truncated" else "-" if fault else letter)

    def found(self) -> tuple:
        return self.gaps, *self.counts.values(), *repair_edits("".join(self.rows))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


NAMES = [c.split()[0] for c in FOUND.split(", ")]
TYPES = [pa.string() if c.endswith("string") else pa.int64() for c in FOUND.split(", ")]


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is wrong with each conversation, and its edits; nothing is hashed yet."""
    def run() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            faults = Faults()
            for _, row, turn, role, text, *_ in rows:
                if row:
                    faults.add(turn, role, text)
            yield conv_id, *faults.found(), None

    return _batches(run(), NAMES, TYPES)


def repaired_lines(edits: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) rows of a conversation after ``edits``."""
    state = 0
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit in "IR":
            role = ROLES[EXPECTED[state]]
        if edit != "D":
            state = AFTER[role[0]]
            yield role, text


def _hash_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The results of ``_find_edits``, which stand before the rows of each conversation, with the hash."""
    def run() -> Iterator[tuple]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[0]):
            found = tuple(next(rows)[5].values())
            digest, between = hashlib.sha256(), ""
            for role, text in repaired_lines(found[7], ((row[3], row[4]) for row in rows)):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield *found[:8], digest.hexdigest()

    return _batches(run(), NAMES, TYPES)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its repair.

    ``gaps`` counts the turn numbers missing between the first and the last. The first fault of a
    row counts: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no ``.``,
    ``!`` or ``?`` at the end). ``illegal`` counts neighbours whose roles may not follow each
    other. ``audit`` has the letter of each edit (Keep, Rerole, Delete, Insert), ``cost`` is what they
    cost, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    Rows are taken by turn, those without one first, then by role and text. A missing role or text counts as one space,
    and rows without a ``conv_id`` are a conversation of their own. With ``ids``, a table with a
    column ``conv_id``, its conversations are reported too if they have no rows left. Other columns
    are ignored.
    """
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), F.lit(1).alias("row"), turns["turn"].cast("long").alias("turn"),
                        *[F.coalesce(turns[c], F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "row", "turn", "role", "text"]
    every = rows
    if ids is not None:
        every = rows.unionByName(ids.select(ids["conv_id"].cast("long").alias("conv_id")).distinct().withColumn("row", F.lit(0)), allowMissingColumns=True)
    found = every.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_find_edits, FOUND)
    heads = found.select("conv_id", F.lit(0).alias("row"), F.struct(*NAMES).alias("found"))
    both = rows.unionByName(heads, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_hash_repaired, FOUND)
