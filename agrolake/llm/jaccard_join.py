"""Join documents whose sets of word n-grams overlap: T-occurrence search with skipped lists.

Two documents link when their sets of 5-word shingles reach a Jaccard similarity of 0.75. Each
document is looked up in the inverted lists of its ``LISTS`` smallest shingle hashes, which is a
fair draw from its set. Each of the smallest hashes of the union of two linked sets is shared with a
chance of 0.75, so a linked pair meets in at least T lists. T depends on the size of the set; it
is too high for a pair with a chance below 1e-9, and never for sets of up to 72 shingles.

As in DivideSkip, a document merges only its short lists: it may leave out its T - 1 longest
ones, since a partner found in T lists is still in one of the others. Two sets that first meet late
in their lists can't meet often enough and are no candidates, nor are sets whose bitmaps differ in too many
bits. So a passage that half the corpus shares makes few candidates. These are then probed by binary search
in the whole sorted sets, which decides every link exactly.

Groups of near copies would make candidates of all their pairs. So equal sets are one node,
each node first tries a few hubs of its lists, and only pairs between different components so
far are searched in full. The result has a component for each document, not all pairs.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.components import connected_components
from agrolake.llm.storage import WorkTables, documents_of, map_batches
from agrolake.llm.words import shingles_of, text_slices, words_of

WIDTH = 5
SIMILARITY = 75
LISTS = 96
BITS = 1024

_HUB_KEYS = (0, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85, 0x5851F42D4C957F2D)
_HUB_TRIES = 3
_HUB_TURNS = 2


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    sets = []
    for _, data, offsets in text_slices(column):
        shingles, first = shingles_of(words_of(data, offsets), width)
        sets += [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])]
    return sets


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of a set: each hash flips one bit. Two sets differ in at least as many members as their bitmaps in bits."""
    return np.packbits(np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS).astype(np.uint8) & 1).view(np.int64)


def profile_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Size, identity, smallest hashes and bitmap of each document's shingle set."""
    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), width)
        return pa.RecordBatch.from_arrays([
            batch.column("id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([s[:LISTS].view(np.int64) for s in sets], pa.list_(pa.int64())),
            pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64())),
        ], ["id", "size", "same", "lists", "bits"])
    return map_batches(docs, profile, "id long, size long, same binary, lists array<long>, bits array<long>")


def _enough(shared: Column, one: tuple[Column, Column], other: tuple[Column, Column], similarity: int) -> Column:
    """Whether two sets, each given by its size and T, can be linked if they meet in ``shared`` lists.

    All hashes of small sets have lists, so there the count must reach the similarity itself.
    """
    return (shared >= F.greatest(one[1], other[1])) & (
        (F.greatest(one[0], other[0]) > LISTS) | (shared * (100 + similarity) >= (one[0] + other[0]) * similarity))


def linked_pairs(pairs: DataFrame, docs: DataFrame, work: WorkTables, width: int, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets reach the similarity."""
    pairs = work.keep(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = work.keep(docs.join(wanted, "id", "left_semi"), "texts")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"))

    def probe(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for x, y in zip(shingle_sets(batch.column("left"), width), shingle_sets(batch.column("right"), width)):
            short, long = (x, y) if len(x) <= len(y) else (y, x)
            found = long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short if len(short) else short
            shared = int(np.count_nonzero(found))
            keep.append(shared > 0 and 100 * shared >= similarity * (len(x) + len(y) - shared))
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return work.keep(map_batches(both.select("a", "b", "left", "right"), probe, "a long, b long"), "linked")


def _mixed_lists(posts: DataFrame, groups: DataFrame | None, work: WorkTables) -> DataFrame:
    """Members of the lists that hold several groups, with their group (``part``) and the list's largest (``main``)."""
    if groups is None:
        posts = posts.withColumn("part", F.col("id"))
    else:
        posts = posts.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
            "id", "size", "needed", "list", "rest", "bits", F.coalesce("component", "id").alias("part"))
    posts = work.keep(posts, "parts")
    parts = posts.groupBy("list", "part").agg(F.count("*").alias("n"))
    mixed = work.keep(parts.groupBy("list").agg(F.count("*").alias("parts"), F.max_by("part", "n").alias("main"))
                      .where("parts > 1").select("list", "main"), "mixed")
    return work.keep(posts.join(mixed, "list"), "members")


def _hub_pairs(members: DataFrame, turn: int, work: WorkTables) -> DataFrame:
    """A few partners for each set outside its lists' main groups: those that head most of its lists.

    Exclusive-or with a key, another one each turn, makes any member the smallest of its list.
    """
    keys = [k * (2 * turn + 1) & ((1 << 62) - 1) for k in _HUB_KEYS]
    heads = members.groupBy("list").agg(*[
        F.min(F.when(side, F.col("id").bitwiseXOR(F.lit(k)))).alias(f"{name}{i}")
        for name, side in (("m", F.col("part") == F.col("main")), ("o", F.col("part") != F.col("main"))) for i, k in enumerate(keys)])
    hubs = F.array_compact(F.array_distinct(F.array(*[F.col(f"{name}{i}").bitwiseXOR(F.lit(k))
                                                      for name in "mo" for i, k in enumerate(keys)])))
    heads = work.keep(heads.select("list", hubs.alias("hubs")), "heads")
    tries = (members.where("part != main").select("id", "list").join(heads, "list").select("id", F.explode("hubs").alias("hub"))
             .where("id != hub").groupBy("id", "hub").agg(F.count("*").alias("times")))
    best = Window.partitionBy("id").orderBy(F.desc("times"), F.xxhash64("id", "hub"))
    return (tries.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= _HUB_TRIES)
            .select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct())


def _cross_pairs(members: DataFrame, similarity: int) -> DataFrame:
    """All pairs in a list whose groups differ and whose sizes, further lists and bitmaps allow a link."""
    others = members.where("part != main").select("list", *[F.col(c).alias(f"x_{c}") for c in ("id", "size", "needed", "rest", "bits", "part")])
    differ = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("x_bits")[i])) for i in range(1, BITS // 64)),
                 F.bit_count(F.col("bits")[0].bitwiseXOR(F.col("x_bits")[0])))
    possible = _enough(F.least("rest", "x_rest"), (F.col("size"), F.col("needed")), (F.col("x_size"), F.col("x_needed")), similarity)
    return (members.join(others, "list")
            .where((F.col("part") != F.col("x_part")) & ((F.col("part") == F.col("main")) | (F.col("id") < F.col("x_id")))
                   & (F.col("size") * 100 >= F.col("x_size") * similarity)
                   & (F.col("x_size") * 100 >= F.col("size") * similarity) & possible
                   & (differ * (100 + similarity) <= (F.col("size") + F.col("x_size")) * (100 - similarity)))
            .select(F.greatest("id", "x_id").alias("a"), F.least("id", "x_id").alias("b")).distinct())


def link_groups(posts: DataFrame, texts: DataFrame, work: WorkTables, width: int, similarity: int) -> DataFrame:
    """Components (``node``, ``component``) of all links between texts that share a list.

    ``posts`` has ``id``, ``size``, ``list``, its ``bits``, the lists ``needed`` for a link and those that a
    partner can share from this one on (``rest``). In each turn, sets outside the largest group of a list try a few
    hubs, so large groups of near copies come together with a few comparisons per member. Then all pairs
    that are still in different groups are compared.
    """
    groups = None
    for turn in range(_HUB_TURNS + 1):
        members = _mixed_lists(posts, groups, work)
        pairs = _hub_pairs(members, turn, work) if turn < _HUB_TURNS else _cross_pairs(members, similarity)
        links = linked_pairs(pairs, texts, work, width, similarity)
        if groups is not None:
            links = links.union(groups.select("node", "component"))
        groups = work.keep(connected_components(links, work), "groups")
    return groups


def lists_shared(size: int, similarity: int = SIMILARITY) -> int:
    """T: in how many lists a set of ``size`` meets its linked partners, but for a chance of 1e-9.

    The union has from ``size`` to ``size / similarity`` members, of which the ``LISTS`` smallest hashes are a draw.
    """
    least = size
    for union in {size + (size * 100 // similarity - size) * part // 8 for part in range(9)}:
        shared, drawn = -(-union * similarity // 100), min(LISTS, union)
        total, below = comb(union, drawn), 0
        for count in range(drawn + 1):
            below += comb(shared, count) * comb(union - shared, drawn - count)
            if below * 10 ** 9 > total:
                least = min(least, max(count, 1))
                break
    return least


def _needed(size: Column, similarity: int) -> Column:
    """``lists_shared`` for each size, from 16 to 16 beyond the exact ones; very large sets share one value."""
    exact = LISTS * similarity // 100
    steps = F.array(*[F.lit(min(lists_shared(exact + 16 * step + end, similarity) for end in (1, 16))) for step in range(64)]
                    + [F.lit(lists_shared(20_000, similarity))])
    step = F.least(F.ceil((size - exact) / 16), F.lit(65)).cast("int")
    return F.when(size <= exact, F.ceil(size * similarity / 100).cast("int")).otherwise(F.get(steps, step - 1))


def _short_lists(sets: DataFrame, work: WorkTables) -> DataFrame:
    """The lists that each set must search: all it shares with others, but for its longest ones."""
    posts = sets.select("id", "size", "needed", F.explode("lists").alias("list"))
    lengths = work.keep(posts.groupBy("list").agg(F.count("*").alias("n")).where("n > 1"), "lengths")
    shared = (posts.join(lengths, "list").groupBy("id", "size", "needed")
              .agg(F.sort_array(F.collect_list(F.struct("n", "list"))).alias("shared")).where("size(shared) >= needed"))
    return work.keep(
        shared.select("id", "size", "needed", F.size("shared").alias("all"),
                      F.posexplode(F.slice("shared", F.lit(1), F.size("shared") - F.col("needed") + 1)).alias("at", "p"))
        .select("id", "size", "needed", "p.list", (F.col("all") - F.col("at")).alias("rest"))
        .join(sets.select("id", "bits"), "id"), "short")


def ngram_jaccard_groups(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", width: int = WIDTH, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents by links of at least ``similarity`` percent: ``id``, ``n_shingles``, ``component``.

    Words are split at white space with A-Z read as a-z; a document of fewer than ``width`` words
    is one shingle. ``component`` is the smallest id reachable by links. Null and empty texts have no
    shingles and are groups of their own. A repeated id gives a row for each of its rows. An
    empty table gives an empty result; other columns of ``docs`` are ignored. The chance argument
    above holds for a ``similarity`` of 75 or more.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"the lists are chosen for a similarity of {SIMILARITY} or more")
    work = WorkTables(spark, "jaccard-join")
    docs = documents_of(docs, id_column, text_column)
    profile = work.keep(profile_sets(docs, width), "profile")
    sets = work.keep(profile.where("size > 0").groupBy("same").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("lists").alias("lists"), F.first("bits").alias("bits"))
        .withColumn("needed", _needed(F.col("size"), similarity)), "sets")
    posts = _short_lists(sets, work)
    texts = work.keep(docs.join(posts.select("id").distinct(), "id", "left_semi"), "texts")
    groups = link_groups(posts, texts, work, width, similarity)
    named = work.keep(sets.select("same", "id").join(groups, F.col("id") == F.col("node"), "left")
                      .select("same", F.coalesce("component", "id").alias("component")), "named")
    return profile.select("id", "size", "same").join(named, "same", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
