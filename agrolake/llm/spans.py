"""Column expressions that find and replace spans of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Set around each match to split a text into matches and the rest; texts that hold it get a neighbour instead.
_EDGE, _OTHER = "\x01", "\x02"


def matches(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column]) -> Column:
    """The matches of a pattern that ``keep`` accepts, as an array of ``kind``, ``start``, ``end`` in characters."""
    parts = F.split(F.regexp_replace(F.translate(text, _EDGE, _OTHER), pattern, f"{_EDGE}$0{_EDGE}"), _EDGE)
    none = F.expr("cast(array() AS array<struct<kind: string, start: bigint, end: bigint>>)")

    def step(done: Column, part: Column) -> Column:
        end = done["at"] + F.length(part)
        one = F.struct(F.lit(kind).alias("kind"), done["at"].alias("start"), end.alias("end"))
        found = F.when(done["inside"] & keep(part), F.concat(done["found"], F.array(one))).otherwise(done["found"])
        return F.struct(end.alias("at"), (~done["inside"]).alias("inside"), found.alias("found"))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit(False).alias("inside"), none.alias("found"))
    return F.aggregate(parts, begin, step, lambda done: done["found"])


def replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """A text with spans, sorted by ``start``, replaced by their marks. One mark stands for spans that overlap."""
    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.when(span["start"] < done["at"], done["text"])
                        .otherwise(F.concat(done["text"], before, mark(span))).alias("text"),
                        F.greatest(span["end"], done["at"]).alias("at"))
    return F.aggregate(spans, F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")), step,
                       lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
