"""Spelling variants: words of a corpus that differ by one letter, and the common form that each stands for."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables, documents_of, map_batches

LETTERS = r"A-Za-z\x{C0}-\x{FF}"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words are dealt to blocks by their number of letters in each class (code point modulo this).
CLASSES = 5
#: Letters are counted in so many columns (code point modulo this).
COLUMNS = 64
#: Words and characters in a block's part.
PART_WORDS, PART_CHARACTERS = 2048, 1 << 18
#: Comparisons of words in one task, on average.
TASK_PAIRS = 200_000_000


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of Latin letters of every text, A-Z in lower case: ``id``, ``word``."""
    texts = documents_of(docs, id_column, text_column)
    runs = F.split(F.translate("text", _UPPER, _LOWER), f"[^{LETTERS}]+")
    return texts.select("id", F.explode(runs).alias("word")).where("word != ''")


def _letter_counts(codes: np.ndarray, kind: type) -> np.ndarray:
    counts = np.zeros((len(codes), COLUMNS), kind)
    rows = np.arange(len(codes))
    for column in codes.T:
        counts[rows, column % COLUMNS] += 1
    return counts


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of rows differs by exactly one replaced or inserted code point."""
    size = short.shape[1]
    if size == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    front = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= size


def near_words(short: list[str], long: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of near words from two blocks; all words of a block have one length.

    One Gram matrix gives the squared distances between all letter counts. One edit changes at most two counts by
    one, so only pairs at a squared distance of at most two are compared letter by letter. With ``same``, both blocks
    are one and each pair is met once.
    """
    a, b = _codes(short), _codes(long)
    kind = np.float32 if b.shape[1] < 2000 else np.float64
    left, right = _letter_counts(a, kind), _letter_counts(b, kind)
    squares = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1)
    i, j = np.nonzero(squares - 2 * (left @ right.T) <= 2)
    if same:
        i, j = i[i < j], j[i < j]
    near = np.concatenate([_one_edit(a[i[at:at + 100_000]], b[j[at:at + 100_000]])
                           for at in range(0, max(len(i), 1), 100_000)])
    return i[near], j[near]


def _blocks(word: Column) -> Column:
    letters = F.transform(F.split(word, ""), lambda letter: F.ascii(letter) % CLASSES)
    return F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda k: F.size(F.filter(letters, lambda one: one == k)))


def _neighbours(block: Column) -> Column:
    """The blocks to compare a block with, so that each pair of words one edit apart meets once.

    A replaced letter moves one count from a class to another, an inserted one adds to a class.
    """
    moves = [[0] * CLASSES]
    for k in range(CLASSES):
        moves.append([int(i == k) for i in range(CLASSES)])
        moves += [[int(i == k) - int(i == other) for i in range(CLASSES)] for other in range(k + 1, CLASSES)]
    return F.array(*[F.zip_with(block, F.array(*map(F.lit, move)), lambda x, y: x + y) for move in moves])


def _compare(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    rows: list[list] = [[], [], []]
    for short, long, same in zip(*(column.to_pylist() for column in batch.columns)):
        pairs = near_words([w["word"] for w in short], [w["word"] for w in long], same)
        for i, j in zip(*(index.tolist() for index in pairs)):
            for one, other in ((short[i], long[j]), (long[j], short[i])):
                for column, value in zip(rows, (one["word"], other["word"], other["n"])):
                    column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.string()), pa.array(rows[1], pa.string()),
                                       pa.array(rows[2], pa.int64())], ["word", "other", "n"])


def near_word_pairs(counted: DataFrame, work: WorkTables) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word``, ``other`` and the ``n`` of the other.

    ``counted`` has distinct words and their ``n``. Words are gathered in blocks of one length with equal letter
    counts per class, large blocks in parts, and only blocks that can hold near words are multiplied.
    """
    blocked = work.keep(counted.withColumn("block", _blocks(F.col("word"))), "blocked")
    length = F.aggregate("block", F.lit(0), lambda done, one: done + one)
    parts = F.ceil(F.greatest(F.col("words") / PART_WORDS, F.col("words") * length / PART_CHARACTERS))
    sizes = blocked.groupBy("block").agg(F.count("*").alias("words")).select("block", parts.alias("parts"))
    dealt = blocked.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    blocks = work.keep(dealt.groupBy("block", "part").agg(
        F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words")), "blocks")
    left = blocks.select("part", F.col("words").alias("short"), "block", F.explode(_neighbours(F.col("block"))).alias("met"))
    right = blocks.select(F.col("block").alias("met"), F.col("part").alias("other_part"), F.col("words").alias("long"))
    inside = F.col("block") == F.col("met")
    met = left.join(right, "met").where(~inside | (F.col("part") <= F.col("other_part")))
    # Small blocks, but much work: the number of tasks follows from the comparisons, not from the bytes.
    sizes = blocks.select("block", F.size("words").cast("double").alias("words")).groupBy("block").agg(F.sum("words").alias("words"))
    pairs = sizes.select("words", F.explode(_neighbours(F.col("block"))).alias("met")).join(
        sizes.select(F.col("block").alias("met"), F.col("words").alias("others")), "met").agg(
        F.sum(F.col("words") * F.col("others"))).first()[0] or 0
    tasks = max(int(pairs // TASK_PAIRS), work.spark.sparkContext.defaultParallelism)
    compared = met.select("short", "long", (inside & (F.col("part") == F.col("other_part"))).alias("same")).repartition(tasks)
    return work.keep(map_batches(compared, _compare, "word string, other string, n bigint"), "near")


def spelling_variants(spark: SparkSession, words: DataFrame, word_column: str = "word", least_length: int = 5,
                      least_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Each word's common form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has one row per occurrence. Words of at least ``least_length`` code points and ``least_count`` occurrences
    take part. Two are near if one inserted, deleted or replaced code point tells them apart. A word's ``form``
    is its most frequent near word (ties: the first in code-point order) if that has at least ``ratio`` times its
    occurrences, else null; ``root`` follows the forms to the last one. Null words are left out, an empty table gives no
    rows, other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    work = WorkTables(spark, "spellings")
    counted = work.keep(words.where(F.length(word_column) >= least_length).groupBy(F.col(word_column).alias("word"))
                        .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("n")).alias("rank"), "other"))
    near = near_word_pairs(counted, work).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= ratio * F.col("n")
    formed = work.keep(counted.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), work)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame, work: WorkTables) -> DataFrame:
    """Follow ``word`` to ``root`` to the end. Each round doubles the steps taken; occurrences grow with every step."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = work.keep(steps.join(further, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps
