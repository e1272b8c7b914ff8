"""Repair of chat conversations, so that a system turn may open them and user and assistant turns alternate.

Every turn of a conversation is kept, given another role or deleted, and empty turns may be inserted. The
cheapest edits form a shortest path through a graph of (turn, last role). A path's length is one integer: its
high digits are the cost and its low digits the letters of its edits, first letter first, with zeros behind the last
one. The smaller integer is therefore the cheaper repair and, at equal cost, the one whose letters sort first.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.session import ship_package

#: Edits in the order of their letters; an edit's digit is its place here. Zero pads the end.
EDITS = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
DIGIT_BITS = 3

#: Initials that may follow each last initial ('' before the first turn), and the role that an edit gives there.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
GIVEN_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
ENDS = ("", "a")

#: Width in letters from which the beginning that all open paths share is taken out.
SETTLED_WIDTH = 128
BATCH_ROWS, BATCH_CHARACTERS = 2_000, 4_000_000

REPORT = ("struct<gaps: bigint, blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, "
          "audit: string, sha256: string>")


class Repair:
    """The repair of one conversation, turn by turn, holding only the turns whose edit is still open."""

    def __init__(self) -> None:
        self.paths = {"": (0, 0)}
        self.width, self.limit = 0, SETTLED_WIDTH
        self.pending: deque = deque()
        self.last, self.place = "", 0
        self.letters: list[str] = []
        self.digest = hashlib.sha256()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.previous, self.first_turn, self.last_turn, self.turns = None, None, None, 0
        self._insert()

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next turn; returns the edits that no later turn can change."""
        if fault:
            self.counts[fault] += 1
        if self.previous is not None and self.previous + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.previous = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        self.pending.append((turn, role, text))
        self._step(role[:1], fault)
        return self._settle() if self.width > self.limit else iter(())

    def finish(self) -> Iterator[tuple]:
        """The remaining edits, then the report."""
        value, used = min(self.paths[end] for end in ENDS if end in self.paths)
        yield from self._apply(self._text(value)[:used])
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        yield (None, None, None, None, None,
               {"gaps": gaps, **self.counts, "cost": value >> DIGIT_BITS * self.width,
                "audit": "".join(self.letters), "sha256": self.digest.hexdigest()})

    def _extend(self, paths: dict, origin: tuple[int, int], last: str, edit: int, extra: int = 0) -> None:
        value, used = origin
        value += (COST[edit] + extra << DIGIT_BITS * self.width) + (edit << DIGIT_BITS * (self.width - used - 1))
        paths[last] = min(paths.get(last, (value, used + 1)), (value, used + 1))

    def _insert(self) -> None:
        """Up to two inserted turns; a third would only repeat the first."""
        self._widen()
        for _ in range(2):
            for last, path in list(self.paths.items()):
                self._extend(self.paths, path, GIVEN_ROLE[last][0], INSERT)

    def _step(self, initial: str, fault: str | None) -> None:
        self._widen()
        paths: dict = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for last, path in self.paths.items():
            self._extend(paths, path, last, DELETE)
            if fault in (None, "truncated"):
                if initial and initial in FOLLOWERS[last]:
                    self._extend(paths, path, initial, KEEP, extra)
                self._extend(paths, path, GIVEN_ROLE[last][0], REROLE, extra)
        self.paths = paths
        self._insert()

    def _widen(self) -> None:
        """Make room for three more letters: every path gets the same number of zeros behind it."""
        if max(used for _, used in self.paths.values()) + 3 > self.width:
            self.width += 32
            self.paths = {last: (value << DIGIT_BITS * 32, used) for last, (value, used) in self.paths.items()}

    def _text(self, value: int) -> str:
        low = value & ((1 << DIGIT_BITS * self.width) - 1)
        return f"{low:o}".zfill(self.width)

    def _settle(self) -> Iterator[tuple]:
        """Apply the letters that all open paths share, and take them out of the integers."""
        common = commonprefix([self._text(value)[:used] for value, used in self.paths.values()])
        if common:
            before, self.width = self.width, self.width - len(common)
            mask = (1 << DIGIT_BITS * self.width) - 1
            self.paths = {last: ((value >> DIGIT_BITS * before << DIGIT_BITS * self.width) | value & mask, used - len(common))
                          for last, (value, used) in self.paths.items()}
        self.limit = max(SETTLED_WIDTH, 2 * self.width)
        return self._apply(common)

    def _apply(self, digits: str) -> Iterator[tuple]:
        for edit in map(int, digits):
            turn, role, text = (None, "", "") if edit == INSERT else self.pending.popleft()
            if edit != DELETE:
                role = role if edit == KEEP else GIVEN_ROLE[self.last]
                self.last = role[0]
                self.digest.update(f"{'\n' if self.place else ''}{role}:{text}".encode())
                self.place += 1
            self.letters.append(EDITS[edit])
            yield (None if edit == DELETE else self.place - 1, EDITS[edit], turn, role, text, None)


def repair_conversations(spark: SparkSession, turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation the role initials ``(s?(ua)+)?``.

    One row per edit: ``id``, ``place`` in the repaired conversation (null if deleted), ``edit`` (D, I, K, R),
    ``turn``, ``role`` and ``text`` after the edit. Each conversation ends with a row that has a ``report`` instead:
    missing turn numbers, faulty turns by their first fault (blank, duplicate, truncated), neighbouring roles that
    may not follow each other, the cost, the letters of all edits and the SHA-256 of the repaired turns.
    ``repaired_turns`` and ``repair_reports`` pick either kind.

    Turns are taken by number, those without one first; turns that share a number by role, then text. Null roles
    and texts read as empty, rows without an id are left out, other columns are ignored, an empty table gives no rows.
    Repeated rows are duplicates. Turns pass through a task as a stream sorted by Spark, so that a conversation of any
    length needs memory only for its letters and the few turns whose edit is still open. Its turns depend on
    each other in order, so one conversation is the work of one task.
    """
    ship_package(spark)
    id_type = turns.schema[id_column].dataType
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"), text.alias("text")).repartition("id")
    again = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(again, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    ordered = rows.withColumn("fault", fault).sortWithinPartitions(
        "id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault").asc_nulls_first())
    schema = f"id {id_type.simpleString()}, place bigint, edit string, turn bigint, role string, text string, report {REPORT}"
    return ordered.mapInArrow(_repair_batches, schema)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("id", "place", "edit", "turn", "role", "text", "report")
    types: list | None = None
    made: list[tuple] = []
    characters, current, repair = 0, None, None

    def batch() -> pa.RecordBatch:
        columns = zip(*made)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    for rows in batches:
        types = types or [rows.schema.field("id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(),
                          pa.struct([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                                    + [("audit", pa.string()), ("sha256", pa.string())])]
        for at, turn, role, text, fault in zip(*(column.to_pylist() for column in rows.columns)):
            if repair is None or at != current:
                if repair is not None:
                    made += [(current, *edit) for edit in repair.finish()]
                current, repair = at, Repair()
            made += [(at, *edit) for edit in repair.add(turn, role, text, fault)]
            characters += len(text)
            if len(made) >= BATCH_ROWS or characters >= BATCH_CHARACTERS and made:
                yield batch()
                made, characters = [], 0
    if repair is not None:
        made += [(current, *edit) for edit in repair.finish()]
        yield batch()


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``id``, ``place``, ``role``, ``text`` and the ``edit`` made."""
    return repairs.where("place IS NOT NULL").select("id", "place", "role", "text", "edit")


def repair_reports(repairs: DataFrame) -> DataFrame:
    """One row per conversation with the fields of its report."""
    return repairs.where("report IS NOT NULL").select("id", "report.*")
