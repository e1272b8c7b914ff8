"""Approximate nearest neighbours by inner product: balanced posting lists of vectors.

Vectors are clustered around centroids that a bounded sample yields; clusters that would get too many are
split. The centroids are small enough for every task, which searches them along a neighbour graph. A
vector near the border of clusters is posted to each of them, and a query reads all lists whose
centroid is at most ``PROBE`` times as far as the nearest one. So an easy query reads few lists. Where the
nearest lists hold too few vectors for an answer, the one that completes it takes the place of the nearest.

One more dimension makes all vectors equally long, which turns the largest inner product into the
smallest distance. Lists are scored in blocks of vectors against blocks of queries, and long
lists have more blocks, so a crowded region is work for many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 20_000
#: Vectors per list, on average before border copies, and per block.
LIST_SIZE, BLOCK = 1_024, 1_024
BORDER, PROBE = 1.05, 1.16
#: Lists that a vector is posted to, at most.
COPIES = 4

_NEIGHBOURS = 16


@dataclass
class Centroids:
    """Cluster centres and their neighbour graph; ``length`` is that of the longest vector."""

    places: np.ndarray
    graph: np.ndarray
    length: float

    def search(self, points: np.ndarray, ratio: float, most: int | None = None, held: np.ndarray | None = None,
               least: int = 0) -> np.ndarray:
        """Which centres are at most ``ratio`` times as far from each point as its nearest one;
        of more than ``most`` such centres, the nearest.

        With ``held``, the vectors per centre, a point whose centres hold fewer than ``least`` takes
        the ratio from the centre that completes them, nearest first, or all centres if none does.

        Points walk the graph together: each opens the neighbours of all centres within the
        ratio of its best so far, until none is left unopened.
        """
        seen = np.zeros((len(points), len(self.places)), bool)
        seen[:, ::max(1, len(self.places) // 8)] = True
        far, opened, fresh = np.full(seen.shape, np.inf), np.zeros_like(seen), seen.copy()
        while fresh.any():
            row, centre = np.nonzero(fresh)
            for at in range(0, len(row), 1 << 16):
                r, c = row[at:at + (1 << 16)], centre[at:at + (1 << 16)]
                far[r, c] = np.sqrt(((points[r] - self.places[c]) ** 2).sum(axis=1))
            near = far <= far.min(axis=1, keepdims=True) * ratio + 1e-12
            if held is not None:
                short = np.flatnonzero(near @ held < least)
                order = np.argsort(far[short], axis=1)
                total = np.cumsum(np.where(np.isfinite(far[short]), held, 0)[np.arange(len(short))[:, None], order], axis=1)
                last = order[np.arange(len(short)), (total >= least).argmax(axis=1)]
                reach = np.where(total[:, -1] >= least, far[short, last], np.inf)
                near[short] = seen[short] & (far[short] <= reach[:, None] * ratio + 1e-12)
            row, centre = np.nonzero(near & ~opened)
            opened[row, centre] = True
            reached = np.zeros_like(seen)
            reached[np.repeat(row, self.graph.shape[1]), self.graph[centre].ravel()] = True
            fresh = reached & ~seen
            seen |= fresh
        if most is not None and most < near.shape[1]:
            near &= far <= np.partition(far, most - 1, axis=1)[:, most - 1:most]
        return near


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack((vectors, rest))


def fit_centroids(sample: np.ndarray, length: float, lists: int) -> Centroids:
    """Cluster a sample into about ``lists`` balanced clusters by k-means and splits."""
    points = _lengthened(sample, length)
    centres = points[:max(1, min(lists, len(points)))].copy()
    for turn in range(10):
        nearest = (2 * points @ centres.T - (centres ** 2).sum(axis=1)).argmax(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        for at in np.flatnonzero(sizes):
            centres[at] = points[nearest == at].mean(axis=0)
        full = np.flatnonzero(sizes > 2 * len(points) / lists) if turn < 8 else []
        for at, free in zip(full, np.flatnonzero(sizes <= len(points) / lists / 4)):
            own = points[nearest == at]
            apart = own[((own - centres[at]) ** 2).sum(axis=1).argmax()]
            centres[free] = (centres[at] + apart) / 2
    apart = ((centres[:, None, :] - centres[None]) ** 2).sum(axis=2) if len(centres) <= 512 else \
        (centres ** 2).sum(axis=1) - 2 * centres @ centres.T
    near = np.argsort(apart, axis=1)[:, :_NEIGHBOURS + 1]
    ring = (np.arange(len(centres)) + 1) % len(centres)
    return Centroids(centres, np.column_stack((near, ring, np.roll(ring, 2))), length)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f4").reshape(-1, size)


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20,
                       id_column: str = "vec_id", vector_column: str = "embedding", probe: float = PROBE) -> DataFrame:
    """The ``k`` found vectors with the largest inner products for each query: ``query_id``, ``rank``
    (from 1), ``id``, ``score``.

    Both tables have an id and an array of floats. A vector is not its own neighbour, equal scores go to
    the smaller id, and scores are computed in double precision on the given vectors. Vectors that
    are null or zero, hold a null or a number that isn't finite, or differ in size from most of the sample, take no
    part. Of many equal vectors only the ``k + 1`` smallest ids can be among the nearest, so only
    these are posted. A repeated row counts once, and an id with several vectors by its best one. With few vectors, all are candidates.
    """
    work = WorkTables(spark, "nearest")

    def usable(table: DataFrame) -> DataFrame:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for one, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
                    if vector.is_valid and not vector.values.null_count:
                        values = vector.values.to_numpy(zero_copy_only=False).astype("<f4")
                        if np.isfinite(values).all() and values.any():
                            rows.append((one, len(values), float((values.astype(float) ** 2).sum() ** 0.5), values.tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "size", "length", "vector"])
        return table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector")
                            ).where("id IS NOT NULL").mapInArrow(pack, "id long, size long, length double, vector binary")

    rows = work.keep(usable(vectors), "vectors")
    result = "query_id long, rank int, id long, score double"
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.max("length").alias("length")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], result)
    width = sizes["size"]
    rows = rows.where(F.col("size") == width)
    first = Window.partitionBy("vector").orderBy("id")
    rows = work.keep(rows.select("id", "vector").withColumn("copy", F.dense_rank().over(first)).where(F.col("copy") <= k + 1)
                     .select("id", "vector").distinct(), "distinct")
    sample = rows.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE).select("vector").toArrow()["vector"]
    centroids = spark.sparkContext.broadcast(fit_centroids(
        _matrix(sample, width).astype(float), sizes["length"], max(1, min(-(-rows.count() // LIST_SIZE), SAMPLE // 8))))

    def post(table: DataFrame, ratio: float, held: np.ndarray | None = None) -> tuple[DataFrame, DataFrame]:
        longest = held is None

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    points = _matrix(part.column("vector"), width).astype(float)
                    points = (_lengthened(points, centroids.value.length) if longest else np.column_stack(
                        (points * (centroids.value.length / np.sqrt((points ** 2).sum(axis=1)))[:, None], np.zeros(len(points)))))
                    row, near = np.nonzero(centroids.value.search(points, ratio, COPIES if longest else None, held, k + 1))
                    yield pa.RecordBatch.from_arrays([pa.array(near), *[c.take(pa.array(row)) for c in part.columns]],
                                                     ["list", "id", "vector"])
        posts = work.keep(table.select("id", "vector").mapInArrow(assign, "list long, id long, vector binary"), "posts")
        blocks = posts.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        return posts, work.keep(posts.join(F.broadcast(blocks), "list").groupBy("list", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
                         .agg(F.collect_list("id").alias("ids"), F.array_join(F.collect_list(F.hex("vector")), "").alias("hex"))
                         .select("list", "ids", F.unhex("hex").alias("vectors")), "blocks")

    posts, lists = post(rows, BORDER)
    held = np.zeros(len(centroids.value.places))
    # Each id counts in one of its lists, so lists read together hold at least the sum of their numbers.
    for row in posts.groupBy("id").agg(F.min_by("list", F.xxhash64("id", "list")).alias("list")).groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    _, asked = post(usable(queries).where(F.col("size") == width).dropDuplicates(["id"]), probe, held)
    pairs = asked.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"}).join(lists, "list")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asks = np.array(row["ids"]), np.array(row["query_ids"])
                points, questions = [np.frombuffer(row[c], "<f4").reshape(-1, width).astype(float)
                                     for c in ("vectors", "query_vectors")]
                products = questions @ points.T
                products[asks[:, None] == ids[None]] = -np.inf
                order = np.argsort(ids, kind="stable")
                firsts = np.unique(ids[order], return_index=True)[1]
                each = products if len(firsts) == len(ids) else np.maximum.reduceat(products[:, order], firsts, axis=1)
                least = np.partition(each, -min(k, len(firsts)), axis=1)[:, -min(k, len(firsts))]
                found = []
                for at, question in enumerate(questions):
                    near = np.flatnonzero((products[at] >= least[at] - 1e-9 * abs(least[at])) & (products[at] > -np.inf))
                    exact = (points[near] * question).sum(axis=1)
                    best = {}
                    for i in np.lexsort((ids[near], -exact)):
                        best.setdefault(int(ids[near[i]]), -float(exact[i]))
                    found.append([{"far": far, "id": one} for one, far in list(best.items())[:k]])
                yield pa.RecordBatch.from_arrays([pa.array(asks), pa.array(found, pa.list_(pa.struct(
                    [("far", pa.float64()), ("id", pa.int64())])))], ["query_id", "found"])
    found = pairs.select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(
        score, "query_id long, found array<struct<far: double, id: long>>")
    best = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found")).select("query_id", F.expr(
        f"""aggregate(found, cast(array() AS array<struct<far: double, id: bigint>>), (best, one) ->
            IF(size(best) >= {k} OR exists(best, b -> b.id = one.id), best, array_append(best, one)))""").alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "one.id", (-F.col("one.far")).alias("score"))
