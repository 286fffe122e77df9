"""Repair of conversation structure by lightest derivation.

A sound conversation is empty, or an optional system turn and then turns of user and
assistant by turns. Turns may be kept, given another role, deleted or inserted, each at
a cost. What has been repaired so far is an item: how many turns were read, and the role
spoken last. Deductions lead from item to item by one edit. An agenda holds the items
by cost and then by the letters of their edits; both only grow along a deduction, so the
first time an item is popped it has its lightest derivation, and the goal's ends the search.

Conversations stream through the tasks in order. A long one is searched ``STRETCH`` turns
at a time: at most four items lead from one stretch to the next, each with a running
digest of its text, so memory doesn't grow with the turns' text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
ENDINGS = ".!?"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
STRETCH = 500
#: Which role may follow, by initials; nothing has been said at first.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
#: A conversation may end after these.
COMPLETE = ("", "a")

#: Columns of a report.
REPORT = dict.fromkeys(("turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()) | dict.fromkeys(
    ("audit", "repaired_sha256"), pa.string()
)


@dataclass(frozen=True)
class _Turn:
    role: str
    text: str
    must_go: bool
    truncated: bool


@dataclass
class _Item:
    """A repaired beginning: its cost, its edits stretch by stretch, and its text's digest."""

    cost: int = 0
    edits: tuple = ()  #: (edits of earlier stretches, letters of the last)
    digest: object = field(default_factory=hashlib.sha256)


def _spoken(turns: Iterable[tuple[str, str]], letters: str, last: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits leave, after a turn of role ``last``."""
    rest = iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = NAMES[FOLLOWS[last][-1]]
        last = role[0]
        yield role, text


def _search(turns: list[_Turn], items: dict[str, _Item], order: list[str], final: bool) -> tuple[dict[str, _Item], list[str]]:
    """Leads ``items``, given by the role spoken last, over further turns.

    ``order`` has their roles by the letters of their edits so far. With ``final`` only the
    goal's item comes back, otherwise the lightest for each role; with their order.
    """
    agenda = [(item.cost, order.index(role), "", 0, role, role) for role, item in items.items()]
    heapify(agenda)
    done: set[tuple[int, str]] = set()
    reached = []
    while agenda:
        cost, rank, letters, at, last, origin = heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))
        end = at == len(turns)
        if end and (not final or last in COMPLETE):
            reached.append((rank, letters, last, cost, origin))
            if final or len(reached) == len(FOLLOWS):
                break
        follow = FOLLOWS[last][-1]
        if not end:
            turn = turns[at]
            heappush(agenda, (cost + DELETE, rank, letters + "D", at + 1, last, origin))
            if not turn.must_go:
                spent = cost + TRUNCATED * turn.truncated
                if turn.role[:1] and turn.role[0] in FOLLOWS[last]:
                    heappush(agenda, (spent, rank, letters + "K", at + 1, turn.role[0], origin))
                heappush(agenda, (spent + REROLE, rank, letters + "R", at + 1, follow, origin))
        # At the end of a stretch the next one inserts, so that no item's edits begin with all of another's.
        if not end or final:
            heappush(agenda, (cost + INSERT, rank, letters + "I", at, follow, origin))
    found, plain = {}, [(t.role, t.text) for t in turns]
    for _, letters, last, cost, origin in sorted(reached):
        digest, begun = items[origin].digest.copy(), origin != ""
        for role, text in _spoken(plain, letters, origin):
            digest.update(f"{chr(10) * begun}{role}:{text}".encode())
            begun = True
        found[last] = _Item(cost, (items[origin].edits, letters), digest)
    return found, list(found)


class _Conversation:
    """Counts and repairs the turns of one conversation, given in order."""

    def __init__(self):
        self.items, self.order = {"": _Item()}, [""]
        self.held: list[_Turn] = []
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.numbers = 0
        self.first = self.number = self.role = None

    def add(self, number: int | None, role: str, text: str, repeated: bool) -> None:
        said = text.rstrip(WHITE)
        blank, duplicate = not said, bool(said) and repeated
        truncated = bool(said) and not repeated and said[-1] not in ENDINGS
        self.turns += 1
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if number is not None and number != self.number:
            self.first = number if self.first is None else self.first
            self.number = number
            self.numbers += 1
        if len(self.held) == STRETCH:
            self.items, self.order = _search(self.held, self.items, self.order, False)
            self.held = []
        self.held.append(_Turn(role, text, blank or duplicate, truncated))

    def report(self) -> tuple:
        [goal] = _search(self.held, self.items, self.order, True)[0].values()
        edits, letters = goal.edits, []
        while edits:
            edits, last = edits
            letters.append(last)
        gaps = self.number - self.first + 1 - self.numbers if self.numbers else 0
        return (
            self.turns, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
            goal.cost, "".join(reversed(letters)), goal.digest.hexdigest(),
        )


#: What a conversation without turns is reported as.
NOTHING = dict(zip(REPORT, _Conversation().report(), strict=True))


def _prepared(turns: DataFrame) -> DataFrame:
    """The columns that count; a null role or text is one space."""
    spoken = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *spoken)


def _stream(rows: DataFrame, made: dict[str, pa.DataType], handle: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """What ``handle`` makes of each task's rows, one after another: ``conv_id`` and the columns ``made``.

    Conversations are whole in one task, their turns by number (null first), role and text.
    """
    names = {pa.int64(): "long", pa.string(): "string"}
    key = rows.schema["conv_id"].dataType.simpleString()
    columns = ", ".join([f"conv_id {key}", *[f"{n} {names[t]}" for n, t in made.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *made.items()])

        def rows() -> Iterator[tuple]:
            for batch in chain([first], batches):
                yield from zip(*[column.to_pylist() for column in batch.columns])

        held: list[tuple] = []
        size = 0
        for row in handle(rows()):
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, str))
            if len(held) == 5000 or size > 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    order = [F.asc_nulls_first(c) for c in rows.columns if c != "audit"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, columns)


def repair(turns: DataFrame) -> DataFrame:
    """One report for each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, null first, and equal ones by role and text. A turn's first
    fault counts: ``blank``, ``duplicate`` of an earlier role and text, or ``truncated``, not
    ending in a full stop, exclamation or question mark. Blank and duplicate turns are
    always deleted. ``illegal`` counts neighbours whose roles can't follow each other and
    ``gaps`` the numbers missing between the first and last. ``audit`` has the first letter
    of each edit (keep, rerole, delete, insert) of the cheapest repair, of equal ones the
    first in the alphabet. A null role or text is one space; further columns don't count.
    """
    rows = _prepared(turns)
    # Repeats are found among equal turns, so that a long conversation is dealt out here.
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    marked = rows.withColumn("place", place).select("conv_id", "turn", "role", "text", (F.col("place") > 1).alias("repeated"))

    def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, its in groupby(rows, itemgetter(0)):
            conversation = _Conversation()
            for row in its:
                conversation.add(*row[1:])
            yield conv_id, *conversation.report()

    return _stream(marked, REPORT, reports)


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns that the reports' edits leave: ``conv_id``, ``turn`` from 1, ``role`` and ``text``."""
    nothing = F.lit(None).cast("string")
    edits = reports.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("text"), "audit")
    rows = _prepared(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", nothing.alias("audit"))

    def spoken(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, its in groupby(rows, itemgetter(0)):
            letters = next(its)[5]
            for number, (role, text) in enumerate(_spoken(((r[3], r[4]) for r in its), letters, ""), 1):
                yield conv_id, number, role, text

    return _stream(edits.unionByName(rows), {"turn": pa.int64(), "role": pa.string(), "text": pa.string()}, spoken)
