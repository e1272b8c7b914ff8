"""Find benchmark items inside training documents: BM25 search with block-max WAND.

The benchmark is the index, every passage of every training document is a query. A score is
divided by the item's score against itself, so 1 means that a passage holds all of an item's words.
All items above the threshold are retrieved. Each is then verified in the text around the
passage, where both the question and the answer must overlap in word pairs.

Almost no passage can reach the threshold. Sums of the greatest impacts of its words, over all items
and then over ranges of items, show that for whole slices of text at once. Only the ranges that
are left are searched item by item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables, documents_of
from agrolake.llm.words import ALPHANUMERIC, Words, text_slices, words_of

SCORE = 0.6
OVERLAP = 0.5
ITEMS_AT_ONCE = 1_000

_K1, _B, _BLOCK, _RANGE = 1.2, 0.75, 2, 4


def _word_pairs(words: np.ndarray) -> np.ndarray:
    """A hash at each word: of it and the next one, or of the last word alone."""
    return words * np.uint64(3) + np.append(words[1:], np.uint64(0)) if len(words) else words


@dataclass
class ItemIndex:
    """Inverted lists over a set of items. ``terms`` is sorted; the list of term ``t`` is
    ``items[first[t]:first[t + 1]]`` in rising order, with the ``impacts`` of the same places,
    the greatest impact of each place's block and where that block ends. ``tops`` has the
    greatest impact of each term, ``range_tops`` that within each range of items."""

    ids: list[int]
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    tops: np.ndarray
    block_tops: np.ndarray
    block_ends: np.ndarray
    range_tops: np.ndarray
    stride: int
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def build_index(items: list[tuple[int, str]]) -> ItemIndex | None:
    """Index items by their words. Items without words can't be found and are left out."""
    texts = pa.array([text or "" for _, text in items], pa.large_string())
    words = [w.hashes[a:b] for _, data, offsets in text_slices(texts)
             for w in [words_of(data, offsets, ALPHANUMERIC)] for a, b in zip(w.first[:-1], w.first[1:])]
    kept = [i for i, w in enumerate(words) if len(w)]
    if not kept:
        return None
    words = [words[i] for i in kept]
    sizes = np.array([len(w) for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    terms, at = np.unique(np.concatenate(words), return_inverse=True)
    keys, times = np.unique(at * len(words) + owner, return_counts=True)
    term, item = keys // len(words), keys % len(words)
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    spread = np.diff(first)
    rarity = np.log(1 + (len(words) - spread + 0.5) / (spread + 0.5))
    impacts = rarity[term] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * sizes[item] / sizes.mean()))
    impacts /= np.bincount(item, impacts)[item]
    tops = np.maximum.reduceat(impacts, first[:-1])
    range_tops = np.zeros((len(terms), -(-len(words) // _RANGE)), np.float32)
    np.maximum.at(range_tops, (term, item // _RANGE), impacts)
    answer = np.minimum(np.maximum(sizes // 4, 5), np.maximum(sizes // 2, 1))

    starts = np.concatenate([np.arange(a, b, _BLOCK) for a, b in zip(first[:-1], first[1:])])
    ends = np.append(starts[1:], len(item))
    block = np.repeat(np.arange(len(starts)), ends - starts)
    return ItemIndex([items[i][0] for i in kept], terms, first, item, impacts, tops,
                     np.maximum.reduceat(impacts, starts)[block], ends[block], range_tops, max(32, int(sizes.max())),
                     [np.unique(_word_pairs(w[:len(w) - n])) for w, n in zip(words, answer)],
                     [np.unique(_word_pairs(w[len(w) - n:])) for w, n in zip(words, answer)])


def search(index: ItemIndex, terms: np.ndarray, threshold: float, low: int = 0,
           high: int | None = None) -> list[tuple[int, float]]:
    """The items from ``low`` to ``high`` that score at least ``threshold`` for a set of terms, by block-max WAND."""
    high = len(index.ids) if high is None else high
    lists = []
    for t in terms:
        start, stop = int(index.first[t]), int(index.first[t + 1])
        start, stop = start + np.searchsorted(index.items[start:stop], (low, high))
        if start < stop:
            lists.append([int(index.items[start]), int(start), int(stop), float(index.tops[t])])
    found = []
    while lists:
        lists.sort(key=lambda one: one[0])
        bound, pivot = 0.0, -1
        for k, one in enumerate(lists):
            bound += one[3]
            if bound >= threshold:
                pivot = k
                break
        if pivot < 0:
            break
        item = lists[pivot][0]
        while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
            pivot += 1
        ahead = lists[:pivot + 1]
        block, until = 0.0, high
        for _, at, stop, _ in ahead:
            at += int(np.searchsorted(index.items[at:stop], item))
            if at < stop:
                block += float(index.block_tops[at])
                if (end := int(index.block_ends[at])) < stop:
                    until = min(until, int(index.items[end]))
        if block >= threshold:
            score = 0.0
            for one in ahead:
                at = one[1] + int(np.searchsorted(index.items[one[1]:one[2]], item))
                if at < one[2] and index.items[at] == item:
                    score += float(index.impacts[at])
            if score >= threshold:
                found.append((item, score))
            goal = item + 1
        else:
            following = lists[pivot + 1][0] if pivot + 1 < len(lists) else high
            goal = max(item + 1, min(until, following))
        for one in ahead:
            one[1] += int(np.searchsorted(index.items[one[1]:one[2]], goal))
            one[0] = int(index.items[one[1]]) if one[1] < one[2] else -1
        lists = [one for one in lists if one[1] < one[2]]
    return found


def _promising(index: ItemIndex, term: np.ndarray, known: np.ndarray, start: np.ndarray, stop: np.ndarray,
               threshold: float) -> Iterator[tuple[int, np.ndarray, int]]:
    """Passages and ranges of items whose greatest impacts reach the threshold, with the passage's terms."""
    threshold -= 1e-5
    sizes = stop - start
    passage = np.repeat(np.arange(len(start)), sizes)
    where = np.arange(len(passage)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(start, sizes)
    passage, where = passage[known[where]], where[known[where]]
    enough = np.bincount(passage, index.tops[term[where]], len(start)) >= threshold
    passage, where = passage[enough[passage]], where[enough[passage]]
    keys = np.unique(passage * len(index.terms) + term[where])
    passage, term = keys // len(index.terms), keys % len(index.terms)
    enough = np.bincount(passage, index.tops[term], len(start)) >= threshold
    passage, term = passage[enough[passage]], term[enough[passage]]
    if not len(passage):
        return
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    sums = np.add.reduceat(index.range_tops[term], first, axis=0)
    ends = np.append(first[1:], len(passage))
    for row, part in np.argwhere(sums >= threshold):
        yield int(passage[first[row]]), term[first[row]:ends[row]], int(part)


def _leaks(index: ItemIndex, words: Words, threshold: float, overlap: float) -> Iterator[tuple]:
    """Verified items of a slice: text, item, score, overlaps, first and last word."""
    count = len(words.hashes)
    if not count:
        return
    term = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = index.terms[term] == words.hashes
    sizes = np.diff(words.first)
    steps = np.maximum(-(-sizes // index.stride) - 1, 1) * (sizes > 0)
    text = np.repeat(np.arange(len(sizes)), steps)
    start = words.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)) * index.stride
    stop = np.minimum(start + 2 * index.stride, words.first[text + 1])
    best: dict[tuple[int, int], tuple] = {}
    for at, terms, part in _promising(index, term, known, start, stop, threshold):
        a, b, t = int(start[at]), int(stop[at]), int(text[at])
        for item, score in search(index, terms, threshold, part * _RANGE, (part + 1) * _RANGE):
            if (t, item) in best and best[t, item][0] >= score:
                continue
            low = max(a - index.stride, int(words.first[t]))
            near = words.hashes[low:min(b + index.stride, int(words.first[t + 1]))]
            pairs = _word_pairs(near)
            parts = index.questions[item], index.answers[item]
            shares = [float(np.isin(part, pairs).mean()) if len(part) else 1.0 for part in parts]
            if min(shares) >= overlap:
                where = np.flatnonzero(np.isin(pairs, np.concatenate(parts))) + low - int(words.first[t])
                best[t, item] = (score, *shares, int(where.min()), int(where.max()) + 1)
    for (t, item), found in best.items():
        yield t, index.ids[item], *found


def benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, threshold: float = SCORE,
                    overlap: float = OVERLAP, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every pair of a document and a benchmark item found in it: ``id``, ``item``, ``score``,
    ``question_overlap``, ``answer_overlap``, ``first_word``, ``last_word``.

    An item's last quarter (five words at least) is taken as its answer, the rest as its question. Words are
    runs of letters and digits with A-Z read as a-z, so punctuation and line breaks don't hide a
    leak. Passages are two strides long and start every stride, which is at least the longest item of an
    index, so each occurrence lies whole in a passage. A benchmark of more than ``ITEMS_AT_ONCE``
    items is searched index by index, so memory stays bounded. Null or empty texts, on either side, match
    nothing; rows without an id are left out; repeated items are found each, repeated documents once per row.
    """
    work = WorkTables(spark, "decontamination")
    docs = documents_of(docs, id_column, text_column)
    items = work.keep(benchmark.select(F.col(item_column).cast("long").alias("item"),
                                       F.col(item_text_column).alias("text"))
                      .where("item IS NOT NULL AND text IS NOT NULL"), "items")
    schema = ("id long, item long, score double, question_overlap double, answer_overlap double, "
              "first_word long, last_word long")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        index = spark.sparkContext.broadcast(build_index([tuple(row) for row in rows]))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("id")
                rows = [(ids[row + leak[0]].as_py(), *leak[1:])
                        for row, data, offsets in text_slices(batch.column("text")) if index.value
                        for leak in _leaks(index.value, words_of(data, offsets, ALPHANUMERIC), threshold, overlap)]
                if rows:
                    names = [part.split()[0] for part in schema.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
        found = found.union(docs.mapInArrow(scan, schema))
    return found
