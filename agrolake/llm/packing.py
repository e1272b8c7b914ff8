"""Pack tokenized documents into as few training sequences as possible.

Which lengths share a sequence depends only on how often each length occurs. So the packing is
solved on the histogram of lengths, which has at most as many entries as a sequence has tokens:
a linear program over configurations (multisets of lengths that fit), solved by multiplicative
weights. Each step prices the lengths, finds the most valuable configuration by a knapsack
dynamic program and lowers the prices of what it holds. Whole multiples of the configurations
are taken; what the rounding leaves is packed best-fit, longest first.

Spark then deals the pieces of each length to the places that the plan has for that length. Each
piece is numbered within its length by counts per input part, so no length, however common,
passes through one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables, documents_of
from agrolake.llm.tokens import encoder, read_ranks, token_ids

#: Steps of the linear program, and the share of a length that one step covers at most.
STEPS = 500
STRIDE = 0.5
SMALL_ROWS = 500_000

Plan = list[tuple[dict[int, int], int]]


def best_fit(histogram: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over counts: sequences filled alike are handled as one."""
    room: dict[int, list[tuple[dict[int, int], int]]] = {capacity: []}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            fits = [r for r, same in room.items() if r >= length and same]
            if fits:
                space = min(fits)
                held, count = room[space].pop()
                each = min(space // length, max(1, left // count)) if space - length >= length else 1
                used = min(count, left // each)
                if used < count:
                    room[space].append((held, count - used))
            else:
                space, held = capacity, {}
                each = min(capacity // length, left)
                used = left // each
            left -= used * each
            room.setdefault(space - each * length, []).append(({**held, length: held.get(length, 0) + each}, used))
    return [item for same in room.values() for item in same]


def _most_valuable(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Counter:
    """The configuration of greatest total price, by dynamic programming over its size."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for size in range(int(lengths[0]), capacity + 1):
        fit = int(np.searchsorted(lengths, size, "right"))
        values = best[size - lengths[:fit]] + prices[:fit]
        choice[size] = top = int(values.argmax())
        best[size] = values[top]
    held, size = Counter(), capacity
    while size >= lengths[0]:
        length = int(lengths[choice[size]])
        held[length] += 1
        size -= length
    return held


def plan_sequences(histogram: dict[int, int], capacity: int, steps: int = STEPS) -> Plan:
    """Configurations (length to count) with the number of sequences that use each."""
    plain = best_fit(histogram, capacity)
    total = sum(length * count for length, count in histogram.items())
    if not histogram or sum(n for _, n in plain) == -(-total // capacity):
        return plain
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[int(length)] for length in lengths], float)
    at = {int(length): i for i, length in enumerate(lengths)}
    prices, covered, used = lengths / capacity, np.zeros(len(lengths)), Counter()
    for _ in range(steps):
        held = _most_valuable(lengths, prices, capacity)
        where = np.array([at[length] for length in held])
        share = np.array(list(held.values())) / counts[where]
        step = STRIDE / share.max()
        used[tuple(sorted(held.items()))] += step
        covered[where] += share * step
        prices[where] *= 1 - share * step
        if covered.min() >= 1:
            break
    left, plan = dict(histogram), []
    for held, times in sorted(used.items(), key=lambda item: -item[1]):
        whole = min(int(times), *(left[length] // count for length, count in held))
        if whole:
            plan.append((dict(held), whole))
            for length, count in held:
                left[length] -= whole * count
    plan += best_fit({length: count for length, count in left.items() if count}, capacity)
    return min(plan, plain, key=lambda p: sum(n for _, n in p))


def places(plan: Plan) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: length, first and last number, sequences, first
    sequence and offset. Piece ``n`` of a row takes sequence ``n mod sequences`` counted from the
    first, and one length further for each full turn."""
    rows, dealt, sequence = [], Counter(), 0
    for held, times in plan:
        offset = 0
        for length in sorted(held, reverse=True):
            amount = held[length] * times
            rows.append((length, dealt[length], dealt[length] + amount, times, sequence, offset))
            dealt[length] += amount
            offset += held[length] * length
        sequence += times
    return rows


def tokenized_pieces(docs: DataFrame, ranks: bytes, capacity: int, end: int) -> DataFrame:
    """Token ids of each document with an end token, cut to pieces of at most ``capacity``.

    Of a document that is cut, only the first piece may be short. ``tokens`` holds little-endian unsigned
    32-bit ids; ``part`` and ``nth`` number the pieces of each length within their input part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["id", "piece", "start", "length", "tokens", "part", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen, part = encoder(shared.value), Counter(), TaskContext.get().partitionId()
        rows, size = [], 0
        for batch in batches:
            for one, text in zip(batch.column("id"), batch.column("text")):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(end)).astype("<u4")
                start, stop = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((one.as_py(), piece, start, stop - start, ids[start:stop].tobytes(), part,
                                 seen[stop - start]))
                    seen[stop - start] += 1
                    piece, start, stop = piece + 1, stop, stop + capacity
                size += len(ids)
                if size > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return docs.mapInArrow(cut, "id long, piece long, start long, length long, tokens binary, part long, nth long")


def _small(table: DataFrame) -> DataFrame:
    """Broadcast a stored table of narrow rows if a count shows that it is small."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every piece of every document: ``id``, ``piece``, ``start``, ``length``, ``tokens``,
    ``sequence``, ``offset``.

    ``tokenizer`` is a byte-level BPE ``tokenizer.json`` that the driver can read. A null or empty text is
    its end token alone. Repeated rows are packed as often as they occur. Sequences are numbered from 0
    and filled without gaps. An empty table gives an empty result.
    """
    work = WorkTables(spark, "packing")
    pieces = work.keep(tokenized_pieces(documents_of(docs, id_column, text_column), read_ranks(tokenizer),
                                        capacity, end), "pieces")
    counts = work.keep(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        places(plan_sequences(histogram, capacity)),
        "length long, low long, high long, times long, first long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = work.keep(counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")),
                       "bases")
    ranked = (pieces.join(_small(counts), ["length", "part"])
              .withColumn("number", F.col("base") + F.col("nth")))
    turn = F.col("number") - F.col("low")
    return (ranked.join(F.broadcast(slots), "length").where("number >= low AND number < high")
            .select("id", "piece", "start", "length", "tokens",
                    (F.col("first") + turn % F.col("times")).alias("sequence"),
                    (F.col("offset") + F.floor(turn / F.col("times")) * F.col("length")).alias("offset")))
