"""Repair of broken conversations with a parser that weighs edits.

A sound conversation may begin with a system turn; then user and assistant alternate,
and the assistant has the last word. A generalised LR parser reads the turns in order.
Wherever the grammar allows several ways on, it follows all of them at once on one
graph-structured stack, and each way may also delete a turn, give it another role or
insert an empty one, at a price. Ways that reach the same stack top are merged into the
cheapest; of equally cheap ones, the one whose edits read first in ASCII order stays.

Edits are written as initials: K keep, R rerole, D delete, I insert. Turns are sorted and
streamed, so a task holds only what the open ways don't yet agree on, whatever the
length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import saved, small

BLANK = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Stack top and next role's initial to the new stack top. P stands for the pairs of user
# and assistant so far: "u a" and "P u a" are both reduced to it as soon as "a" is read.
_SHIFTS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("P", "u"): "u", ("u", "a"): "P"}
_COMPLETE = ("", "P")
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
# From any stack top, two inserts and one deletion reach whatever another one can still
# become, so a way that is dearer than the cheapest by more than this can't win any more.
_HOPELESS = 2 * INSERT + DELETE
_SETTLE_AFTER = 256

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "conv_id long, position long, role string, text string"

Turn = tuple[str, str]


@dataclass(slots=True)
class _Way:
    """One way to read the turns so far: its price, edits since the last settling, and turns kept."""

    cost: int
    edits: str
    last: tuple | None  # (earlier kept turns, role, text)

    def then(self, cost: int, edit: str, turn: Turn | None = None) -> _Way:
        return _Way(self.cost + cost, self.edits + edit, self.last if turn is None else (self.last, *turn, len(self.edits)))


def _merge(stack: dict[str, _Way], top: str | None, way: _Way) -> bool:
    """Keep the better way to a stack top; whether ``way`` is that."""
    held = None if top is None else stack.get(top)
    if top is None or held and (held.cost, held.edits) <= (way.cost, way.edits):
        return False
    stack[top] = way
    return True


def _insert(stack: dict[str, _Way]) -> None:
    """Add what inserted turns lead to."""
    open_tops = list(stack)
    while open_tops:
        top = open_tops.pop()
        for initial, role in _ROLES.items():
            after = _SHIFTS.get((top, initial))
            if _merge(stack, after, stack[top].then(INSERT, "I", (role, ""))):
                open_tops.append(after)


@dataclass
class Repair:
    """Reads the turns of one conversation in order and finds its cheapest repair.

    ``emit`` gets each turn of the repaired conversation, in order, as soon as all open
    ways agree on it.
    """

    emit: Callable[[str, str], None]
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    gaps: int = 0
    cost: int = 0
    _audit: list[str] = field(default_factory=list)
    _stack: dict[str, _Way] = field(default_factory=lambda: {"": _Way(0, "", None)})
    _before: tuple | None = None
    _turn: int | None = None

    def add(self, turn: int | None, role: str | None, text: str | None, repeated: bool) -> None:
        """Read one turn; ``repeated`` tells that an earlier ``turn`` has its role and text."""
        initial = (role or "")[:1]
        if self._before:
            self.illegal += self._before[1] + initial not in _LEGAL
        end = (text or "").rstrip(BLANK)[-1:]
        repeated = repeated or self._before == (turn, initial, role, text)
        self._before = turn, initial, role, text
        if turn is not None and turn != self._turn:
            self.gaps += 0 if self._turn is None else turn - self._turn - 1
            self._turn = turn
        self.blank += not end
        self.duplicate += bool(end and repeated)
        cut = TRUNCATED * bool(end and not repeated and end not in ".!?")
        self.truncated += cut > 0

        _insert(self._stack)
        after: dict[str, _Way] = {}
        for top, way in self._stack.items():
            _merge(after, top, way.then(DELETE, "D"))
            if end and not repeated:
                _merge(after, _SHIFTS.get((top, initial)), way.then(cut, "K", (role, text)))
                for other, name in _ROLES.items():
                    _merge(after, _SHIFTS.get((top, other)), way.then(REROLE + cut, "R", (name, text)))
        least = min(way.cost for way in after.values())
        self._stack = {top: way for top, way in after.items() if way.cost <= least + _HOPELESS}
        if len(next(iter(self._stack.values())).edits) > _SETTLE_AFTER:
            self._settle()

    def _settle(self) -> None:
        """Pass on the edits that all open ways begin with."""
        ways = list(self._stack.values())
        low, high = min(way.edits for way in ways), max(way.edits for way in ways)
        agreed = next((at for at, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        for number, way in enumerate(ways):
            kept, link = [], way.last
            while link:
                kept.append(link[1:])
                link = link[0]
            kept.reverse()
            way.edits, way.last = way.edits[agreed:], None
            for role, text, at in kept:
                if at >= agreed:
                    way.last = (way.last, role, text, at - agreed)
                elif not number:
                    self.emit(role, text)
        self._audit.append(low[:agreed])

    def finish(self) -> str:
        """Close the conversation; its edits."""
        _insert(self._stack)
        top = min((way.cost, way.edits, top) for top, way in self._stack.items() if top in _COMPLETE)[2]
        self._stack = {top: self._stack[top]}
        self.cost = self._stack[top].cost
        self._settle()
        return "".join(self._audit)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns by conversation and in order, marked where an earlier turn has the same role and text.

    The marks come from an aggregate over digests, so no task has to remember a conversation.
    """
    order = F.struct(F.col("turn").isNotNull().alias("given"), F.col("turn").alias("turn"))
    light = turns.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.md5("text").alias("_text"), order.alias("order"))
    first = light.groupBy("_conv", "_role", "_text").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("role").eqNullSafe(F.col("_role")) & (F.md5("text") == F.col("_text"))
    marked = turns.join(small(saved(first, "repeated-turns")), same, "left")
    repeated = F.coalesce(F.col("first") < order, F.lit(False)).alias("repeated")
    return marked.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", repeated
    ).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)`` and its cheapest repair.

    Turns count in the order of ``turn``, nulls first, then by role and text. ``gaps`` is
    how many numbers are missing between the first and last turn. Each turn counts for its
    first fault only: ``blank`` (nothing but white space; null too), ``duplicate`` (role and
    text occurred before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``illegal``
    counts neighbouring turns whose roles can't follow each other. Blank and duplicate turns
    must be deleted, and keeping a truncated one costs as much as an insertion.

    ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``. An
    empty table gives no rows; other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
                digest, started = hashlib.sha256(), []

                def emit(role: str, text: str) -> None:
                    digest.update(("\n" * bool(started) + f"{role}:{text}").encode("utf-8", "replace"))
                    started[:] = [True]

                repair = Repair(emit)
                for _, *turn in group:
                    repair.add(*turn)
                audit = repair.finish()
                yield conv_id, repair.gaps, repair.blank, repair.duplicate, repair.truncated, repair.illegal, repair.cost, audit, digest.hexdigest()

        fields = [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (f.split() for f in REPORT.split(", "))]
        yield from _batches(rows(), pa.schema(fields))

    return _in_order(turns).mapInArrow(report, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their cheapest repair, numbered from 1.

    Takes what ``repair_report`` takes; a conversation of which nothing is left has no rows.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, group in groupby(_rows(batches), key=lambda row: row[0]):
                ready: list[Turn] = []
                repair, position = Repair(lambda role, text: ready.append((role, text))), 0
                for _, *turn in group:
                    repair.add(*turn)
                    if len(ready) > _SETTLE_AFTER:
                        yield from ((conv_id, position + n, *turn) for n, turn in enumerate(ready, 1))
                        position += len(ready)
                        ready.clear()
                repair.finish()
                yield from ((conv_id, position + n, *turn) for n, turn in enumerate(ready, 1))

        yield from _batches(rows(), pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    return _in_order(turns).mapInArrow(repaired, TURNS)
