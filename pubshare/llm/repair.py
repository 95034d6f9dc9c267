"""Repair of the turn structure of conversations at the least cost.

A sound conversation may open with a system turn; after it user and assistant
take turns, the assistant last.  Blank and repeated turns must be deleted; other
turns may be kept, given the role of user or assistant, or deleted, and empty turns
may be inserted.  Of equally cheap repairs, the one whose edits' initials (Delete,
Insert, Keep, Rerole) come first in ASCII order is taken.

The cheapest edits come from a Viterbi search over the states of a conversation.
The ways to reach each state are leaves of a tree of back-pointers that counts
references; as soon as all survivors descend from one node, the edits up to it
are final and leave memory.  Survivors keep their order as texts, so two tied ones
are compared over all that is still open, without reading it again.

Turns are dealt out by range, so that one conversation may fill many partitions.
Where it goes on in the next partition, its turns carry the edits for each state
in which it may have entered and left the part; the parts' costs, one row each,
then settle which of them hold.

Defined cases: turns without a number come first; turns of one number are ordered
by role and text; equal rows follow each other; a NULL text is blank; a NULL or
unknown role can't be kept; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import product

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pubshare.sources.tables import written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: States of a conversation: nothing yet, after the system turn, the user's turn, the assistant's.
EMPTY, OPENED, ASKED, ANSWERED = STATES = range(4)
#: State after a turn of each role, where that role may speak.
NEXT = {(EMPTY, "s"): OPENED, (EMPTY, "u"): ASKED, (OPENED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
#: From any state, the turns that lead on from another can be made good for so much.
SLACK = 7
#: Characters that don't count as text.
WHITE = " \t\n\v\f\r"
TURN = ["conv_id", "turn", "role", "text"]
AUDIT_COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
#: Rows of a partition are numbered within so many bits.
PLACE_BITS = 40
#: Characters of text that leave a task in one batch.
BATCH_CHARS = 4_000_000
#: A turn with its edits; or, with ``ways``, the cost of each way through a part left open.
EDITED = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("copies", pa.int64()),
    ("fault", pa.string()), ("place", pa.int64()), ("part", pa.int64()), ("edits", pa.list_(pa.string())),
    ("ways", pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32())])))])


def initials(edits: str) -> str:
    """``edits`` without the roles that they give."""
    return edits.translate({ord(role): None for role in ROLES})


def with_inserts(state: int) -> Iterator[tuple[int, int, str]]:
    """States reachable by at most two inserted turns: ``state, cost, edits``."""
    for roles in ("", "u", "a", "ua", "au"):
        at = state
        for role in roles:
            at = NEXT.get((at, role))
        if at is not None:
            yield at, INSERT * len(roles), "".join("I" + role for role in roles)


def moves_of(role: str, fault: str) -> dict[int, list[tuple[int, int, str, str]]]:
    """From each state, what may become of a turn: ``state, cost, initials, edits``."""
    moves = {}
    for state in STATES:
        best = {}
        for at, cost, edits in with_inserts(state):
            ways = [(at, cost + DELETE, edits + "D")]
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED if fault == "truncated" else 0
                ways += [(NEXT[at, new], cost + more + (KEEP if new == role else REROLE), edits + ("K" if new == role else "R" + new))
                         for new in ROLES if (at, new) in NEXT and (new == role or new != "s")]
            for to, total, said in ways:
                best[to] = min(best.get(to, (total, initials(said), said)), (total, initials(said), said))
        moves[state] = [(to, *way) for to, way in best.items()]
    return moves


MOVES = {(role, fault): moves_of(role, fault)
         for role, fault in product([*ROLES, ""], ["", "truncated", "duplicate", "blank"])}
#: The cheapest end of a conversation in each state.
ENDINGS = {state: min((cost, edits) for at, cost, edits in with_inserts(state) if at in (EMPTY, ANSWERED)) for state in STATES}


class Step:
    """A node of the back-pointer tree; ``refs`` counts its children and whether it is a survivor."""

    __slots__ = ("before", "edits", "refs")

    def __init__(self, before: Step | None, edits: object) -> None:
        self.before, self.edits, self.refs = before, edits, 1


class Survivors:
    """The cheapest way to each state from one entry state."""

    def __init__(self, entry: int) -> None:
        self.root = Step(None, None)
        #: State: cost, order among the survivors, last step.
        self.ways = {entry: (0, 0, self.root)}

    def advance(self, moves: dict[int, list[tuple]]) -> list:
        """Take one more turn; return the edits that are final now, oldest first."""
        best: dict[int, tuple] = {}
        for state, (cost, order, step) in self.ways.items():
            for to, more, key, edits in moves[state]:
                way = (cost + more, order, key, step, edits)
                if to not in best or way[:3] < best[to][:3]:
                    best[to] = way
        least = min(way[0] for way in best.values())
        kept = sorted((order, key, to, cost, step, edits)
                      for to, (cost, order, key, step, edits) in best.items() if cost <= least + SLACK)
        gone = [step for _, _, step in self.ways.values()]
        self.ways = {}
        for rank, (_, _, to, cost, step, edits) in enumerate(kept):
            step.refs += 1
            self.ways[to] = (cost, rank, Step(step, edits))
        for step in gone:
            while step is not None:
                step.refs -= 1
                if step.refs:
                    break
                step = step.before
        return self.final()

    def final(self) -> list:
        if self.root.refs > 1:
            return []
        found = []
        for step in self.open_steps(next(iter(self.ways))):
            if self.root.refs > 1:
                break
            found.append(step.edits)
            self.root, step.before = step, None
        return found

    def open_steps(self, state: int) -> list[Step]:
        """The steps to ``state`` that aren't final yet."""
        steps, step = [], self.ways[state][2]
        while step is not self.root:
            steps.append(step)
            step = step.before
        return steps[::-1]

    def end(self) -> int:
        """The state in which the conversation ends most cheaply."""
        return min(self.ways, key=lambda state: (self.ways[state][0] + ENDINGS[state][0], self.ways[state][1]))


def turn_faults(turns: DataFrame) -> DataFrame:
    """Each different row of ``turns`` (``conv_id, turn, role, text``) once, with its
    ``copies`` and first ``fault`` (``blank``, ``duplicate``, ``truncated`` or empty)."""
    each = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = each.withColumn("said", F.sha2(F.to_json(F.struct("role", "text")), 256))
    # Only what is said at several turns of a conversation is joined back.
    first = said.groupBy(F.col("conv_id").alias("c"), F.col("said").alias("s")).agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    seen = said.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")), "left")
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    return seen.select(*TURN, "copies", fault.alias("fault"))


class Part:
    """The turns of one conversation in one partition, searched from each state in
    which it may have been entered."""

    def __init__(self, number: int, entries: Iterable[int]) -> None:
        self.number, self.searches = number, {entry: Survivors(entry) for entry in entries}
        self.waiting: deque[tuple] = deque()
        self.edits: dict[int, deque[str]] = {entry: deque() for entry in self.searches}

    def add(self, row: tuple) -> Iterator[tuple]:
        """Take a turn; give those whose edits no longer depend on later ones."""
        self.waiting.append(row)
        role, fault = row[2], row[5]
        moves = MOVES[role[:1] if role and role[0] in ROLES else "", fault]
        for entry, search in self.searches.items():
            self.edits[entry].extend(search.advance(moves))
        while self.waiting and all(self.edits.values()):
            yield self.edited(self.waiting.popleft(), [e.popleft() for e in self.edits.values()], True)

    def edited(self, row: tuple, edits: list[str | None], final: bool = False, closing: str = "") -> tuple:
        """A row with its edits for each way through the part; copies after the first are deleted."""
        edits = [e for e in edits for _ in STATES] if final else edits
        if len(known := {e for e in edits if e is not None}) == 1:
            edits = list(known)
        return *row, self.number, [None if e is None else e + "D" * (row[4] - 1) + closing for e in edits], None

    def open_edits(self, entry: int, state: int) -> list[str]:
        return [*self.edits[entry], *(step.edits for step in self.searches[entry].open_steps(state))]

    def close(self) -> Iterator[tuple]:
        """The rest of a conversation that began and ends in this partition."""
        end = self.searches[EMPTY].end()
        rest = self.open_edits(EMPTY, end)
        for i, (row, edits) in enumerate(zip(self.waiting, rest, strict=True), 1):
            yield self.edited(row, [edits], closing=ENDINGS[end][1] if i == len(rest) else "")

    def leave_open(self, conv_id: int | None, last: int) -> Iterator[tuple]:
        """The rest of a part that may go on, and a row with the cost of each way through it."""
        every = [self.open_edits(entry, state) if state in search.ways else None
                 for entry, search in self.searches.items() for state in STATES]
        for i, row in enumerate(self.waiting):
            yield self.edited(row, [None if e is None else e[i] for e in every])
        ways = [{"entry": entry, "exit": state, "cost": cost, "rank": rank}
                for entry, search in self.searches.items() for state, (cost, rank, _) in search.ways.items()]
        yield conv_id, None, None, None, None, None, last, self.number, None, ways


def search_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of all turns of a sorted partition.

    The first and the last conversation may go on next door and stay open.
    """
    base = TaskContext.get().partitionId() << PLACE_BITS
    place, part, now, done, size = base, None, None, [], 0

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), EDITED, strict=True)], schema=EDITED)

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in [*TURN, "copies", "fault"]), strict=True):
            if part is None:
                part = Part(place, STATES)
            elif row[0] != now:
                done += part.leave_open(now, place - 1) if part.number == base else part.close()
                part = Part(place, [EMPTY])
            now = row[0]
            done += part.add((*row, place))
            place, size = place + 1, size + len(row[3] or "") + 100
            if size > BATCH_CHARS and done:
                yield batch_of(done)
                done, size = [], 0
    if part is not None:
        yield batch_of([*done, *part.leave_open(now, place - 1)])


def settle_parts(parts: pd.DataFrame) -> pd.DataFrame:
    """The cheapest way through the open parts of one conversation, at most one part a partition."""
    search, chosen = Survivors(EMPTY), []
    parts = parts.sort_values("part")
    for number, last, ways in zip(parts["part"], parts["place"], parts["ways"], strict=True):
        moves: dict[int, list[tuple]] = {state: [] for state in STATES}
        for way in ways:
            pick = way["entry"] * len(STATES) + way["exit"]
            moves[way["entry"]].append((way["exit"], way["cost"], way["rank"], (number, last, pick)))
        chosen += search.advance(moves)
    end = search.end()
    chosen += [step.edits for step in search.open_steps(end)]
    settled = pd.DataFrame(chosen, columns=["part", "last", "pick"])
    settled["closing"] = [""] * (len(chosen) - 1) + [ENDINGS[end][1]]
    return settled


def turn_edits(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, copies, fault, place, edits``: what becomes of each turn.

    ``turns`` has ``conv_id, turn, role, text``; equal rows are given once, with
    their number.  ``place`` orders the turns of a conversation.  ``edits`` is
    a text of ``K`` (keep), ``D`` (delete), ``R`` (give a role) and ``I`` (insert an
    empty turn), the last two followed by the role's initial.
    """
    ordered = turn_faults(turns.select(*TURN)).repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32))) \
        .sortWithinPartitions(*TURN)
    searched = written(ordered.mapInArrow(search_parts, from_arrow_schema(EDITED)))
    settled = searched.where("ways IS NOT NULL").groupBy("conv_id").applyInPandas(
        settle_parts, "part long, last long, pick int, closing string")
    # At most two open parts a partition, so this side stays small.
    rows = searched.where("ways IS NULL").join(F.broadcast(settled), "part", "left")
    edits = F.when(F.size("edits") == 1, F.col("edits")[0]).otherwise(F.col("edits")[F.col("pick")])
    closing = F.when(F.col("place") == F.col("last"), F.col("closing")).otherwise("")
    return rows.select(*TURN, "copies", "fault", "place", F.concat(edits, closing).alias("edits"))


def repaired_turns(edited: DataFrame) -> DataFrame:
    """``conv_id, place, step, role, text``: the turns of the repaired conversations,
    in order of ``place`` and ``step``, from the result of :func:`turn_edits`."""
    each = edited.select("conv_id", "place", "role", "text", F.posexplode(
        F.regexp_extract_all("edits", F.lit("[IR][ua]|K"), F.lit(0))).alias("step", "edit"))
    given = F.when(F.col("edit").endswith("u"), ROLES["u"]).when(F.col("edit").endswith("a"), ROLES["a"])
    return each.select("conv_id", "place", "step", F.coalesce(given, "role").alias("role"),
                       F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"))


class Audit:
    """Figures of one conversation, gathered turn by turn."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.before = None
        self.edits: list[str] = []
        self.digest, self.gap = hashlib.sha256(), ""

    def add(self, turn: int | None, role: str | None, text: str | None, copies: int, fault: str, edits: str) -> None:
        self.blank += copies if fault == "blank" else 0
        self.duplicate += 0 if fault == "blank" else copies - (fault != "duplicate")
        self.truncated += fault == "truncated"
        if turn is not None and turn != self.last:
            self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn
        initial = (role or "")[:1]
        self.illegal += copies - 1 + (self.before is not None and self.before + initial not in ("su", "ua", "au"))
        self.before = initial
        self.cost += DELETE * edits.count("D") + REROLE * edits.count("R") + INSERT * edits.count("I")
        self.cost += TRUNCATED * (fault == "truncated" and ("K" in edits or "R" in edits))
        self.edits.append(initials(edits))
        for edit in re.findall("[IR][ua]|K", edits):
            said = f"{ROLES.get(edit[-1], role)}:{'' if edit[0] == 'I' else text}"
            self.digest.update((self.gap + said).encode())
            self.gap = "\n"

    def row(self, conv_id: int | None) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost,
                "".join(self.edits), self.digest.hexdigest())


def audit_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, now, done = None, None, []
    for batch in batches:
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in [*TURN, "copies", "fault", "edits"]), strict=True):
            if audit is None or conv_id != now:
                done += [audit.row(now)] if audit else []
                audit, now = Audit(), conv_id
            audit.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=AUDIT_COLUMNS)
            done = []
    if audit:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in audit.row(now)], names=AUDIT_COLUMNS)


def conversation_audits(edited: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits' cost and initials, and a
    digest of the repaired conversation, from the result of :func:`turn_edits`.

    A digest must read a conversation from its first turn to its last, so here one
    task streams through each conversation, holding no more than its edits.
    """
    schema = "conv_id long, " + ", ".join(f"{c} long" for c in AUDIT_COLUMNS[1:-2]) + ", audit string, repaired_sha256 string"
    return edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(audit_sorted, schema)
