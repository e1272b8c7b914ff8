"""Mixing of document sources to target weights that change in the course of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables
from agrolake.operators.keys import assign_dense_keys

WORD = r"[^\x20\x09-\x0D]++"
#: Documents of a source whose words are summed by one window, on average.
SPAN_ROWS = 20_000
_ORDER_BITS = 62


def source_targets(sources: DataFrame, work: WorkTables, share: float, most: float) -> DataFrame:
    """Add to ``source``, ``source_size`` and ``weight`` the words to take of each source.

    The sources share ``share`` times all words by weight. One that would have to be repeated more than ``most``
    times stops there, and the others share the rest by weight, until none is above. Each round brings two sums to
    the driver.
    """
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    most_words = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        above = most_words <= F.col("weight") * F.lit(level)
        row = sources.agg(F.count(F.when(above, 1)), F.sum(F.when(above, most_words).otherwise(0.0)),
                          F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], max(level, (total - row[1]) / row[2])
    return work.keep(sources.withColumn("target", F.least(most_words, F.col("weight") * F.lit(level))), "targets")


def _schedule_time(fraction: Column) -> Column:
    """When a source's demand reaches a fraction of its target: the inverse of the area under its ``schedule``.

    Between two points the weight is linear, so the area is quadratic in time.
    """
    points = F.col("schedule")
    pieces = F.transform(F.sequence(F.lit(1), F.size(points) - 1), lambda i: F.struct(
        F.get(points, i - 1)["time"].alias("start"), (F.get(points, i)["time"] - F.get(points, i - 1)["time"]).alias("span"),
        F.get(points, i - 1)["weight"].alias("first"), F.get(points, i)["weight"].alias("last")))

    def area(piece: Column) -> Column:
        return piece["span"] * (piece["first"] + piece["last"]) / 2
    whole = F.aggregate(pieces, F.lit(0.0), lambda done, piece: done + area(piece))

    def step(state: Column, piece: Column) -> Column:
        rest = F.greatest(state["rest"], F.lit(0.0))
        slope = (piece["last"] - piece["first"]) / piece["span"]
        root = F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * slope * rest, F.lit(0.0)))
        inside = piece["start"] + F.least(F.coalesce(F.try_divide(2 * rest, piece["first"] + root), F.lit(0.0)), piece["span"])
        return F.struct((state["rest"] - area(piece)).alias("rest"),
                        F.when(state["rest"] >= 0, inside).otherwise(state["time"]).alias("time"))
    return F.aggregate(pieces, F.struct((fraction * whole).alias("rest"), F.lit(0.0).alias("time")), step,
                       lambda state: state["time"])


def mix_sources(spark: SparkSession, docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Where in training each document is read, so that every source follows its own schedule.

    ``weights`` has a ``source`` (null for documents without one), its ``weight`` in the whole mix, and a
    ``schedule``: an array of ``time`` (from 0 to 1, ascending) and ``weight`` (not negative, linear in between),
    of which only the shape counts. The mix takes ``share`` times the words of all documents, and no document more than
    ``most`` times.

    A source's documents stand in a fixed random order and are read from the first on, again once all were read, until
    its target is reached; the last one is read in part. The area under the schedule up to a time is the source's
    demand by then, and a document's ``position`` is the time at which the demand reaches it.

    Returns one row per reading: ``id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``position`` and
    ``words`` read, in order of position. Documents that aren't read have one row with 0 words and no position, last. Null
    texts have no words; rows without an id, and sources without a weight, are left out; each repeated row counts;
    an empty table gives no rows; other columns are ignored.
    """
    work = WorkTables(spark, "mixture")
    sizes = work.keep(docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    spans = max(1, sizes.count() // SPAN_ROWS)
    order = F.shiftrightunsigned(F.xxhash64("id"), 64 - _ORDER_BITS)
    placed = sizes.withColumn("order", order).withColumn("span", F.expr(f"`order` div {(1 << _ORDER_BITS) // spans + 1}"))
    sums = work.keep(placed.groupBy("source", "span").agg(F.sum("size").alias("words")), "spans")
    sources = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    known = weights.select(F.col("source").alias("known"), F.col("weight").cast("double").alias("weight"), "schedule")
    targets = source_targets(sources.join(known, F.col("source").eqNullSafe(F.col("known"))).drop("known"), work, share, most)

    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("span").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    spans_of = sums.select(F.col("source").alias("s"), F.col("span").alias("n"), before.alias("before")).join(
        targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t", "weight")
    inner = Window.partitionBy("source", "span").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    lined = placed.withColumn("within", F.sum("size").over(inner) - F.col("size")).join(
        spans_of, F.col("source").eqNullSafe(F.col("s")) & (F.col("span") == F.col("n")))

    taken = F.round("target").cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)),
                         lambda turn: F.col("before") + F.col("within") + turn * F.col("source_size"))
    reads = F.filter(F.transform(starts, lambda start: F.struct(
        _schedule_time(F.coalesce(F.try_divide(start, "target"), F.lit(0.0))).alias("position"),
        F.least(F.col("size"), taken - start).alias("words"))), lambda read: read["words"] > 0)
    rows = lined.select("id", "source", "size", "source_size", "target", F.explode_outer(reads).alias("read")).select(
        "id", "source", "size", "source_size", "target", "read.position", F.coalesce("read.words", F.lit(0)).alias("words"))
    return work.keep(rows.orderBy(F.col("position").asc_nulls_last(), "id"), "mixture")


def training_documents(docs: DataFrame, mixture: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents in the order in which training reads them, each with its ``position`` and the ``words`` to read."""
    reads = mixture.where("words > 0").select(F.col("id").alias(id_column), "position", "words")
    return docs.join(reads, id_column).orderBy("position", id_column)


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...], tilts: tuple[float, ...],
                   source_column: str = "source") -> DataFrame:
    """Weights for ``mix_sources``, dealt to the sources in code-point order, documents without a source last.

    A tilt of 0.5 lets a source start at half its weight and end at one and a half; a negative one reverses this.
    """
    names = docs.select(F.col(source_column).alias("source")).distinct().withColumn("unnamed", F.col("source").isNull())
    at = ((F.col("rank") - 1) % len(cycle)).cast("int")
    weight, tilt = (F.get(F.array(*[F.lit(float(x)) for x in values]), at) for values in (cycle, tilts))
    points = F.array(*[F.struct(F.lit(time).alias("time"), (1 + sign * tilt).alias("weight")) for time, sign in ((0.0, -1), (1.0, 1))])
    return assign_dense_keys(names, ["unnamed", "source"], "rank").select("source", weight.alias("weight"), points.alias("schedule"))
