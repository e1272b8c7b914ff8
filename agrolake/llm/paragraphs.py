"""Find paragraphs that repeat across documents, word for word or nearly so.

Each paragraph gets MinHash values of its 5-word shingles, cut into bands. The bands are short and many, so
paragraphs at the similarity asked for meet in one with a chance above 0.998 and more alike ones almost
surely. Colliding paragraphs are joined and compared by their exact Jaccard similarity. The links make
components, each of which keeps its first paragraph and gives up the others.

Equal paragraphs are one node from the start, and a band's paragraphs are compared to its first one before
those that are still apart are compared to each other. So a passage in very many documents costs no more
than its number of copies.

A passage copied into the middle of other text is no paragraph. So texts are also read in runs of words, of
which those with locally smallest hashes are compared: whoever copies ``PASSAGE_WORDS`` words copies one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.jaccard_join import link_groups, parity_bits, shingle_sets
from agrolake.llm.storage import WorkTables, documents_of, map_batches
from agrolake.llm.words import code_point_starts, mix, shingles_of, text_slices, words_of

WIDTH = 5
SIMILARITY = 75
BANDS, ROWS = 8, 2
#: Words of a paragraph, at least; shorter lines are headings and phrases that repeat by nature.
LEAST_WORDS = 15
#: Copied passages of so many words are always found inside other text, and none shorter than a run of words.
PASSAGE_WORDS, RUN_WORDS = 29, 15

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _paragraphs(batches: Iterator[pa.RecordBatch], width: int, least: int) -> Iterator[pa.RecordBatch]:
    """Place, identity, size and band keys of every paragraph that is long enough."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            cuts = np.unique(np.concatenate((offsets, np.flatnonzero(data == 0x0A) + 1)))
            words = words_of(data, cuts)
            long = np.flatnonzero(np.diff(words.first) >= least)
            if not len(long):
                continue
            shingles, first = shingles_of(words, width)
            low = np.stack([np.minimum.reduceat(mix(shingles * seed), first[:-1][np.diff(first) > 0]) for seed in _SEEDS])
            at = np.cumsum(np.diff(first) > 0) - 1
            keys = low[:, at[long]].reshape(BANDS, ROWS, -1)
            keys = mix(keys[:, 0] * np.uint64(31) + keys[:, 1]) + np.arange(BANDS, dtype=np.uint64)[:, None]
            place = code_point_starts(data)
            text = np.searchsorted(offsets, words.starts[words.first[long]], "right") - 1
            sets = [np.unique(shingles[first[i]:first[i + 1]]) for i in long]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(text + row)),
                pa.array(place[words.starts[words.first[long]]] - place[offsets[text]]),
                pa.array(place[words.ends[words.first[long + 1] - 1]] - place[offsets[text]]),
                pa.array(np.diff(words.first)[long].astype(np.int64)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(list(keys.T.view(np.int64)), pa.list_(pa.int64()))],
                ["doc", "start", "end", "words", "size", "same", "bands"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of words that have the smallest hash of some stretch as long as a passage."""
    stretch = PASSAGE_WORDS - RUN_WORDS
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            words = words_of(data, offsets)
            runs, first = shingles_of(words, RUN_WORDS)
            if len(runs) < stretch:
                continue
            low = np.lib.stride_tricks.sliding_window_view(runs, stretch).argmin(axis=1)
            chosen = np.unique(low + np.arange(len(low)))
            text = np.searchsorted(first, chosen, "right") - 1
            whole = np.diff(words.first)[text] >= RUN_WORDS
            chosen, text = chosen[whole], text[whole]
            word, place = words.first[text] + chosen - first[text], code_point_starts(data)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(text + row)),
                pa.array(place[words.starts[word]] - place[offsets[text]]),
                pa.array(place[words.ends[word + RUN_WORDS - 1]] - place[offsets[text]]),
                pa.array((chosen - first[text]).astype(np.int64)),
                pa.array(runs[chosen].view(np.int64))], ["doc", "start", "end", "word", "same"])


def _copied_passages(docs: DataFrame, paragraphs: DataFrame, work: WorkTables) -> DataFrame:
    """Passages that other documents hold too, but for those inside the given paragraphs.

    Text in a paragraph that is given up doesn't count as a copy. A passage is cut where its first holder changes, so
    whatever one document gives up stands in an earlier one.
    """
    runs = work.keep(docs.mapInArrow(_runs, "doc long, start long, end long, word long, same long"), "runs")
    shared = work.keep(runs.groupBy("same").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                       .where("first < last").select("same"), "copied")
    copied = work.keep(runs.join(shared, "same").distinct(), "copies")
    work.drop(runs, shared)
    known = paragraphs.select(F.col("id").alias("doc"), F.col("start").alias("from"), F.col("end").alias("to"), "keep")

    def outside(some: DataFrame, places: DataFrame) -> DataFrame:
        return some.join(places, (some["doc"] == places["doc"]) & (F.col("start") >= F.col("from")) & (F.col("end") <= F.col("to")),
                         "left_anti")
    copied = work.keep(outside(copied, known.where("NOT keep")), "left")
    holders = copied.groupBy("same").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copied = outside(copied.join(holders.select("same", "first"), "same"), known.where("keep"))
    order = Window.partitionBy("doc", "first").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = copied.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    return (opens.withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "first", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                    (F.max("word") - F.min("word") + RUN_WORDS).alias("words"))
            .select(F.col("doc").alias("id"), "start", "end", F.col("first").alias("component"),
                    (F.col("first") == F.col("doc")).alias("keep"), "words"))


def _with_bitmaps(texts: DataFrame, width: int) -> DataFrame:
    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [parity_bits(s) for s in shingle_sets(batch.column("text"), width)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits, pa.list_(pa.int64()))], ["id", "text", "bits"])
    return map_batches(texts, add, "id long, text string, bits array<long>")


def repeated_paragraphs(spark: SparkSession, docs: DataFrame, width: int = WIDTH, similarity: int = SIMILARITY,
                        least_words: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every paragraph that has a near copy, and copied passages: ``id``, ``start``, ``end`` (characters), ``component``, ``keep``, ``words``.

    Paragraphs are lines of at least ``least_words`` words; ``words`` lets callers leave out more of the short ones. ``component`` is the smallest id of a document with one of
    the near copies. Its first paragraph there has ``keep`` set; the others can be removed. Paragraphs that repeat
    within a document count too. Passages copied into other text follow as rows of their own and may overlap
    paragraphs; ``component`` is the smallest id of a document that holds the same passage, which keeps it. Removing all that is
    not kept leaves each passage in some document. Null and empty texts have none, rows without an id are left out, and a
    repeated row repeats its paragraphs.
    """
    work = WorkTables(spark, "paragraphs")
    docs = documents_of(docs, id_column, text_column)
    units = docs.mapInArrow(lambda batches: _paragraphs(batches, width, least_words),
                            "doc long, start long, end long, words long, size long, same binary, bands array<long>")
    units = work.keep(units.withColumn("id", F.monotonically_increasing_id()), "units")
    nodes = work.keep(units.groupBy("same").agg(F.min("id").alias("id"), F.first("size").alias("size"),
                                                F.first("bands").alias("bands")), "nodes")
    posts = nodes.select("id", F.explode("bands").alias("list"))
    shared = work.keep(posts.groupBy("list").agg(F.count("*").alias("n")).where("n > 1").select("list"), "shared")
    posts = work.keep(posts.join(shared, "list"), "colliding")
    places = units.join(posts.select("id").distinct(), "id", "left_semi").select(F.col("id").alias("unit"), "doc", "start", "end")
    texts = work.keep(_with_bitmaps(docs.join(places, F.col("id") == F.col("doc")).select(
        F.col("unit").alias("id"), F.expr("substring(text, int(start) + 1, int(end - start))").alias("text")), width), "texts")
    posts = posts.join(nodes.select("id", "size"), "id").join(texts.select("id", "bits").dropDuplicates(["id"]), "id")
    groups = link_groups(posts.select("id", "size", "bits", F.lit(1).alias("needed"), "list", F.col("size").alias("rest")),
                         texts.select("id", "text"), work, width, similarity)
    named = work.keep(nodes.select("same", "id").join(groups, F.col("id") == F.col("node"), "left")
                      .select("same", F.coalesce("component", "id").alias("node")), "named")
    members = work.keep(units.select("doc", "start", "end", "words", "same").join(named, "same"), "members")
    firsts = work.keep(members.groupBy("node").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first")).where("n > 1"), "firsts")
    found = work.keep(members.join(firsts, "node").select(
        F.col("doc").alias("id"), "start", "end", F.col("first.doc").alias("component"),
        (F.struct("doc", "start") == F.col("first")).alias("keep"), "words"), "found")
    work.drop(units, nodes, shared, texts, members)
    return found.union(_copied_passages(docs, found, work))
