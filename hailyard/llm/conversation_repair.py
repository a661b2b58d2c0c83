"""Repair the turn structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant in
turn, ending with the assistant. Turns are kept, given another role, deleted or added.
Spark sorts each conversation's turns and marks repeats; one pass then keeps, for each
place in the pattern, the cheapest edits so far. These audits share their beginnings as
linked nodes. What all of them share is written off as the pass goes on, so the length of
a conversation doesn't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# Places in the pattern: nothing yet, after the system turn, after a user's and after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# From each place, the role initials that may follow and where they lead.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}

_PRIME, _BASE = (1 << 61) - 1, 1_000_003
# Nodes after which the part that all audits share is written off.
MAX_NODES = 20_000


class Audits:
    """Edit strings as nodes that link to what came before, so that they share their beginnings.

    Each node has a rolling hash of its string and links to its ancestors 1, 2, 4, ...
    steps back, by which two strings are compared without reading them.
    """

    def __init__(self, modulus: int = _PRIME):
        self.modulus = modulus
        self.written = bytearray()
        self._clear()

    def _clear(self) -> None:
        self.letters, self.depths, self.hashes, self.ancestors = [""], [0], [0], [()]

    def add(self, parent: int, letter: str) -> int:
        """The node of the parent's string with one more letter."""
        links = [parent] if self.depths[parent] or parent == 0 else []
        while len(self.ancestors[links[-1]]) >= len(links):
            links.append(self.ancestors[links[-1]][len(links) - 1])
        self.letters.append(letter)
        self.depths.append(self.depths[parent] + 1)
        self.hashes.append((self.hashes[parent] * _BASE + ord(letter)) % self.modulus)
        self.ancestors.append(tuple(links))
        return len(self.letters) - 1

    def _back_to(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            steps = self.depths[node] - depth
            node = self.ancestors[node][steps.bit_length() - 1]
        return node

    def _same(self, x: int, y: int) -> bool:
        """Whether two strings with equal hashes are equal; reads them back to the node that they share."""
        while x != y:
            if self.letters[x] != self.letters[y]:
                return False
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        return True

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))

    def is_less(self, x: int, y: int) -> bool:
        """Whether x's string comes before y's, by the first letter after their longest common prefix."""
        depth = min(self.depths[x], self.depths[y])
        a, b = self._back_to(x, depth), self._back_to(y, depth)
        if self.hashes[a] == self.hashes[b]:
            if self._same(a, b):
                return self.depths[x] < self.depths[y]
            return self.text(x) < self.text(y)
        for k in reversed(range(len(self.ancestors[a]))):
            if k < len(self.ancestors[a]) and self.hashes[self.ancestors[a][k]] != self.hashes[self.ancestors[b][k]]:
                a, b = self.ancestors[a][k], self.ancestors[b][k]
        if not self._same(self.ancestors[a][0], self.ancestors[b][0]):
            return self.text(x) < self.text(y)
        return self.letters[a] < self.letters[b]

    def write_off(self, live: list[int]) -> list[int]:
        """Write down what all live strings share and keep only the rest; returns the new nodes."""
        shared, *others = live
        for node in others:
            depth = min(self.depths[shared], self.depths[node])
            shared, node = self._back_to(shared, depth), self._back_to(node, depth)
            while shared != node:
                shared, node = self.ancestors[shared][0], self.ancestors[node][0]
        self.written += self.text(shared).encode()
        rests = [self.text(node)[self.depths[shared] :] for node in live]
        self._clear()
        nodes = []
        for rest in rests:
            node = 0
            for letter in rest:
                node = self.add(node, letter)
            nodes.append(node)
        return nodes


@dataclass
class Repair:
    """The state of one conversation while its turns pass by in order."""

    turns: list = field(default_factory=lambda: [None, None, 0])  # the smallest, the largest and how many
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    before: str | None = None

    def __post_init__(self):
        self.audits = Audits()
        self.best = self._with_inserts({START: (0, 0, hashlib.sha256(), True)})

    def _offer(self, places: dict, place: int, cost: int, state: tuple, letter: str, line: tuple[str, str] | None) -> None:
        """Let an edit of `state` lead to `place` if it is cheaper than what is there, or as cheap and comes first."""
        old = places.get(place)
        if old and old[0] < cost:
            return
        node = self.audits.add(state[1], letter)
        if old and old[0] == cost and not self.audits.is_less(node, old[1]):
            return
        digest, empty = state[2], state[3]
        if line:
            digest = digest.copy()
            digest.update(f"{'' if empty else chr(10)}{line[0]}:{line[1]}".encode())
        places[place] = (cost, node, digest, empty and not line)

    def _with_inserts(self, places: dict) -> dict:
        for _ in range(2):  # a user's turn and an assistant's at most; more never pays
            for place in [*places]:
                for initial, after in NEXT[place].items():
                    if initial in ROLES:
                        state = places[place]
                        self._offer(places, after, state[0] + INSERT_COST, state, INSERT, (ROLES[initial], ""))
        return places

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        initial, ending = role[:1], text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not ending else "duplicate" if repeated else "truncated" if ending not in SENTENCE_ENDS else None
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.before = initial

        places: dict = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for place, state in self.best.items():
            self._offer(places, place, state[0] + DELETE_COST, state, DELETE, None)
            if fault in ("blank", "duplicate"):
                continue
            for follows, after in NEXT[place].items():
                if follows == initial:
                    self._offer(places, after, state[0] + extra, state, KEEP, (role, text))
                elif follows in ROLES:
                    self._offer(places, after, state[0] + extra + REROLE_COST, state, REROLE, (ROLES[follows], text))
        places = self._with_inserts(places)
        # What can follow these two can also follow an assistant's turn, at the cost of one deletion at most.
        bounds = {START: places[ASSISTANT][0] + DELETE_COST, SYSTEM: places[ASSISTANT][0]}
        self.best = {place: state for place, state in places.items() if state[0] <= bounds.get(place, state[0])}
        if len(self.audits.letters) > MAX_NODES:
            nodes = self.audits.write_off([state[1] for state in self.best.values()])
            self.best = {place: (s[0], node, *s[2:]) for (place, s), node in zip(self.best.items(), nodes, strict=True)}

    def result(self) -> dict:
        ends = [self.best[place] for place in (START, ASSISTANT) if place in self.best]
        best = ends[0]
        if len(ends) > 1 and (ends[1][0] < best[0] or ends[1][0] == best[0] and self.audits.is_less(ends[1][1], best[1])):
            best = ends[1]
        low, high, distinct = self.turns
        return {
            "gaps": 0 if low is None else high - low + 1 - distinct,
            **self.faults,
            "cost": best[0],
            "audit": self.audits.written.decode() + self.audits.text(best[1]),
            "repaired_sha256": best[2].hexdigest(),
        }


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from turns that come sorted."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current, repair, done = None, None, []

    def rows() -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array([row[n] for row in done], kind) for n, kind in zip(names, kinds, strict=True)], names)

    for batch in batches:
        for conversation, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is None or conversation != current:
                if repair:
                    done.append({"conv_id": current, **repair.result()})
                current, repair = conversation, Repair()
            repair.add(turn, role, text, repeated)
        yield rows()
        done = []
    if repair:
        done.append({"conv_id": current, **repair.result()})
    yield rows()


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, each conversation in one partition and in order, and whether
    a turn's role and text came before. Turns with the same number are ordered by role and text."""
    blank = [F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *blank).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Judge each conversation of turns (conv_id, turn, role, text) and find its cheapest repair.

    Returns for each conv_id: gaps (numbers missing between its first and last turn), how
    many turns are blank, repeat an earlier role and text (duplicate) or stop without a
    full stop, question or exclamation mark (truncated), illegal (neighbours whose roles
    can't follow each other), cost, audit and repaired_sha256.

    The audit has a letter for each edit in order: K keeps a turn, R (cost 2) makes it the
    user's or the assistant's, D (cost 3) deletes it, I (cost 2) adds an empty one. Blank
    and repeated turns must go; a truncated one that stays costs 1. Of equally cheap audits
    the first in ASCII order is taken. The hash is that of the repaired turns as
    `role:text`, one to a line. Roles count by their first letter.

    A null role or text is one space, so such a turn is blank or gets a new role. Turns
    without a number come first. Turns without a conv_id form one conversation. Other
    columns are ignored.
    """
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _in_order(turns).mapInArrow(_repairs, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations as `repairs` (conv_id, audit) leaves them: conv_id, place (from 1), edit, role, text."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    rows = _in_order(turns).select("conv_id", F.row_number().over(by_turn).alias("row"), "role", "text")
    letters = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    order = Window.partitionBy("conv_id").orderBy("step")
    letters = letters.withColumn("row", F.when(F.col("edit") != INSERT, F.sum(F.when(F.col("edit") != INSERT, 1).otherwise(0)).over(order)))
    edits = letters.where(F.col("edit") != DELETE).withColumn("place", F.row_number().over(order))
    joined = edits.alias("e").join(rows.alias("r"), F.col("e.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("e.row") == F.col("r.row")), "left")
    with_system = F.max((F.col("place") == 1) & (F.col("edit") == KEEP) & F.col("role").startswith("s")).over(Window.partitionBy("e.conv_id"))
    is_user = (F.col("place") - F.when(with_system, 1).otherwise(0)) % 2 == 1
    role = F.when(F.col("edit") == KEEP, F.col("role")).when(is_user, ROLES["u"]).otherwise(ROLES["a"])
    return joined.select("e.conv_id", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
