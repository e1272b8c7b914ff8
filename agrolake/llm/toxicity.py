"""Toxic documents and the sentences that make them so: multiple-instance learning.

Labels exist for whole documents only, while one sentence is enough to make a document toxic. So a
sentence has a chance of its own, a logistic function of its words, and a document is toxic
unless none of its sentences is: the noisy-or of their chances. Training fits the document
labels and thereby learns which sentences offend.

A word counts by itself and by its beginnings, so that compounds and inflected forms of a word
share what is learned. Counts over the labelled documents choose the features that tell most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables, documents_of, map_batches
from agrolake.llm.words import ALPHANUMERIC, Words, code_point_starts, text_slices, words_of
from agrolake.session import ship_package

THRESHOLD = 0.3
#: Labelled documents to learn from, at most; the same ones for the same table.
TRAINING_DOCUMENTS = 20_000

_FEATURES = 1 << 20
_CHOSEN = 4_096
_BEGINNINGS = (3, 4, 5, 6, 8, 10)
_ROUNDS = 30
#: Holds the weights of rare features near zero.
PENALTY = 0.3
_LEAST_DOCUMENTS = 4
_ENDS = np.zeros(256, bool)
_ENDS[[0x0A, 0x21, 0x2E, 0x3F]] = True


def _features(words: Words) -> np.ndarray:
    """The features of each word, one row per word."""
    columns = [words.hashes, *[words.beginnings(size) for size in _BEGINNINGS]]
    return np.stack([(column % np.uint64(_FEATURES)).astype(np.int32) for column in columns], axis=1)


def _sentences(words: Words) -> np.ndarray:
    """First word of every sentence of a slice; texts and the marks . ! ? and line ends divide."""
    passed = np.concatenate(([0], np.cumsum(_ENDS[words.data])))[words.starts]
    opens = np.diff(passed, prepend=-1) != 0
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(opens)


def _feature_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """In how many toxic and other documents each feature occurs."""
    counts = np.zeros((2, _FEATURES), np.int64)
    labels = batch.column("label").to_numpy()
    for row, data, offsets in text_slices(batch.column("text")):
        words = words_of(data, offsets, ALPHANUMERIC)
        features = _features(words)
        for text in range(len(offsets) - 1):
            counts[int(labels[row + text] > 0), np.unique(features[words.first[text]:words.first[text + 1]])] += 1
    seen = np.flatnonzero(counts.sum(axis=0))
    return pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])], ["feature", "other", "toxic"])


def _choose(feature: np.ndarray, other: np.ndarray, toxic: np.ndarray, others: int, toxics: int) -> np.ndarray:
    """The features whose share of documents differs most surely between the two labels."""
    often = other + toxic >= _LEAST_DOCUMENTS
    feature, other, toxic = feature[often], other[often], toxic[often]
    a, b = toxic / max(toxics, 1), other / max(others, 1)
    both = (toxic + other) / max(toxics + others, 1)
    sure = np.abs(a - b) / np.sqrt(both * (1 - both) * (1 / max(toxics, 1) + 1 / max(others, 1)) + 1e-12)
    return np.sort(feature[np.lexsort((feature, -sure))[:_CHOSEN]])


def _misfit(batch: pa.RecordBatch, slope: np.ndarray) -> np.ndarray:
    """How badly the noisy-or of the sentences fits the labels of a batch, and the gradient behind it.

    ``size`` counts the sentences of a document; ``words`` (places among the chosen features) and ``sentences`` say which
    feature occurs where.
    """
    labels, sizes = batch.column("label").to_numpy(), batch.column("size").to_numpy()
    words = batch.column("words").flatten().to_numpy()
    lengths = batch.column("words").value_lengths().to_numpy()
    sentences = batch.column("sentences").flatten().to_numpy() + np.repeat(np.cumsum(sizes) - sizes, lengths)
    document = np.repeat(np.arange(len(labels)), sizes)
    sums = slope[-1] + np.bincount(sentences, slope[words], len(document))
    chance = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
    log_clean = np.bincount(document, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(labels))
    clean = np.exp(log_clean)
    toxic = np.maximum(1 - clean, 1e-9)
    loss = np.where(labels > 0, -np.log(toxic), -log_clean).sum()
    blame = np.where(labels > 0, -clean / toxic, 1.0)[document] * chance
    return np.concatenate(([loss], np.bincount(words, blame[sentences], len(slope) - 1), [blame.sum()]))


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray, rounds: int) -> np.ndarray:
    """Limited-memory BFGS: the last few steps tell how the slope changes, so that few rounds are enough."""
    value, slope = loss(point)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        way, parts = slope.copy(), []
        for moved, bent in reversed(steps):
            parts.append(moved @ way / (moved @ bent))
            way -= parts[-1] * bent
        way *= steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]) if steps else 1 / max(np.linalg.norm(slope), 1e-12)
        for (moved, bent), part in zip(steps, reversed(parts)):
            way += (part - bent @ way / (moved @ bent)) * moved
        length = 1.0
        while True:
            there = point - length * way
            value_there, slope_there = loss(there)
            if value_there <= value - 1e-4 * length * (slope @ way):
                break
            length /= 4
            if length < 1e-4:
                return point
        moved, bent = there - point, slope_there - slope
        if moved @ bent > 1e-12:
            steps = [*steps[-7:], (moved, bent)]
        gained = value - value_there
        point, value, slope = there, value_there, slope_there
        if gained < 1e-5 * value:
            break
    return point


def train_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic",
                   most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Learn from up to ``most`` labelled documents, chosen by a hash of their ids.

    Null labels and rows without an id are left out. Without any label, every sentence gets the same small chance.
    """
    work = WorkTables(spark, "toxicity")
    sample = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "label").limit(most))
    rows = work.keep(documents_of(docs, id_column, text_column).join(F.broadcast(sample), "id").select("label", "text"),
                     "labelled")
    sizes = {r.toxic: r["count"] for r in rows.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    counts = (map_batches(rows, _feature_counts, "feature long, other long, toxic long").groupBy("feature")
              .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow())
    chosen = _choose(*[counts[name].to_numpy() for name in ("feature", "other", "toxic")],
                     sizes.get(False, 0), sizes.get(True, 0))
    place = np.full(_FEATURES, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    shared = spark.sparkContext.broadcast(place)

    def occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for _, data, offsets in text_slices(batch.column("text")):
            words = words_of(data, offsets, ALPHANUMERIC)
            places, opens = shared.value[_features(words)], _sentences(words)
            sentence = np.cumsum(np.bincount(opens, minlength=len(places))) - 1
            cuts = np.searchsorted(opens, words.first)
            for text, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                word, column = np.nonzero(places[a:b] >= 0)
                found.append((cuts[text + 1] - cuts[text], places[a:b][word, column],
                              (sentence[a:b][word] - cuts[text]).astype(np.int32)))
        return pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, zip(*found))],
                                          ["label", "size", "words", "sentences"])
    table = work.keep(map_batches(rows, occurrences, "label int, size long, words array<int>, sentences array<int>"),
                      "occurrences")
    count = max(sum(sizes.values()), 1)

    def loss(slope: np.ndarray) -> tuple[float, np.ndarray]:
        """One sum of ``_misfit`` per task reaches the driver; the texts' words stay on the executors."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((_misfit(batch, slope) for batch in batches if batch.num_rows), np.zeros(len(slope) + 1))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])
        total = sum((np.frombuffer(row.total) for row in table.mapInArrow(add, "total binary").collect()), np.zeros(len(slope) + 1))
        held = np.append(slope[:-1], 0.0)
        return (total[0] + PENALTY / 2 * (held @ held)) / count, (total[1:] + PENALTY * held) / count
    slope = np.append(np.zeros(len(chosen)), -5.0)
    if sizes:
        slope = minimise(loss, slope, _ROUNDS)
    weights = np.zeros(_FEATURES, np.float32)
    weights[chosen] = slope[:-1]
    return weights, float(slope[-1])


def score_toxicity(spark: SparkSession, docs: DataFrame, model: tuple[np.ndarray, float],
                   threshold: float = THRESHOLD, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts: ``id``, ``score`` and ``offending``, the sentences (``start``, ``end``,
    ``score``; characters) whose own chance reaches the threshold.

    Null and empty texts have no sentence and score 0; a repeated row is scored each time.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        for batch in batches:
            scores, spans = [], []
            for _, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets, ALPHANUMERIC)
                opens = _sentences(words)
                sums = np.add.reduceat(weights[_features(words)].sum(axis=1, dtype=float), opens) if len(opens) else np.empty(0)
                chance = 1 / (1 + np.exp(-np.clip(offset + sums, -30, 30)))
                cuts = np.searchsorted(opens, words.first)
                clean = np.concatenate(([0.0], np.cumsum(np.log1p(-np.minimum(chance, 1 - 1e-12)))))
                scores += list(np.clip(1 - np.exp(clean[cuts[1:]] - clean[cuts[:-1]]), 0, 1))
                found = [[] for _ in range(len(offsets) - 1)]
                if len(bad := np.flatnonzero(chance >= threshold)):
                    place, stops = code_point_starts(data), np.append(opens[1:], len(words.hashes)) - 1
                    for at in bad:
                        text = int(np.searchsorted(cuts, at, "right")) - 1
                        begin = place[offsets[text]]
                        found[text].append({"start": int(place[words.starts[opens[at]]] - begin),
                                            "end": int(place[words.ends[stops[at]]] - begin),
                                            "score": float(chance[at])})
                spans += found
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64()), pa.array(
                spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))],
                ["id", "score", "offending"])
    return documents_of(docs, id_column, text_column).mapInArrow(
        score, "id long, score double, offending array<struct<start: long, end: long, score: double>>")
