"""Keyed merges into Parquet tables without a transactional format.

A merged table is partitioned by a hash bucket of its key. A merge reads
only the buckets its changes touch, reduces the union of stored and new
rows to one row per key with an idempotent rule (a maximum), writes the
result to a staging folder and then overwrites just those buckets. If a run
dies while publishing, the next merge first republishes the finished
staging copy, so no row is lost; replaying changes leaves the table as it
was, because the reduction already holds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.sources import tables
from agrolake.sources.versions import VersionedTable

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64


def key_bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def latest_per_key(rows: DataFrame, keys: list[str], order: list[Column],
                   extra_aggs: list[Column] = ()) -> DataFrame:
    """One whole row per key: the greatest by ``order`` (NULL lowest).

    The remaining columns follow the ordering fields inside the compared
    struct, so rows still tied are settled deterministically.
    """
    rest = [c for c in rows.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in rest]))
    picked = rows.groupBy(*keys).agg(best.alias("__b"), *extra_aggs)
    extra = [c for c in picked.columns if c not in keys and c != "__b"]
    return picked.select(*keys, *[F.col(f"__b.{c}").alias(c) for c in rest if c not in extra],
                         *extra)


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}.staging"


def bucket_column(buckets: int) -> str:
    """The partition column of a table with ``buckets`` buckets; the name carries the count."""
    return f"{BUCKET}_of_{buckets}"


def stored_buckets(spark: SparkSession, path: str) -> int | None:
    """The bucket count an existing merged table was created with.

    A folder without data is what a first merge leaves that stopped early; it counts as new.
    """
    if not tables.path_exists(spark, path):
        return None
    fs, folder = tables._fs(spark, path)
    if not any(one.getPath().getName().startswith(BUCKET) for one in fs.listStatus(folder)):
        return None
    for name in spark.read.parquet(path).columns:
        if name.startswith(f"{BUCKET}_of_"):
            return int(name.rsplit("_", 1)[-1])
    raise ValueError(f"{path} is not a bucketed merge table")


def _publish(spark: SparkSession, path: str) -> None:
    staged = spark.read.parquet(_staging(path))
    column = next(c for c in staged.columns if c.startswith(f"{BUCKET}_of_"))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    fs, marker = tables._fs(spark, f"{_staging(path)}/{tables.SUCCESS_MARKER}")
    fs.delete(marker, False)


def merge_into(spark: SparkSession, path: str, changes: DataFrame, keys: list[str],
               reduce: Callable[[DataFrame, list[str]], DataFrame],
               buckets: int | None = None) -> None:
    """Merge ``changes`` into the bucketed table at ``path`` with ``reduce``.

    ``reduce(rows, group_keys)`` maps stored rows plus changes to one row per
    group key; the group keys are the bucket followed by ``keys``. The
    reduction aggregates partially before its shuffle, so a key repeated in
    a large share of the changes collapses where it is read. The reduced rows
    (one per key, spread evenly by the hash) are then rebalanced by bucket,
    which writes few files per bucket. Only the touched buckets are read and
    rewritten.

    A table keeps the bucket count it was created with (its partition column
    is named after it), so a key always hashes to the same bucket. A new
    table gets ``buckets``, or one bucket per input split of its first
    changes and at least ``DEFAULT_BUCKETS``.
    """
    if tables.is_complete(spark, _staging(path)):
        _publish(spark, path)
    existing = stored_buckets(spark, path)
    if existing is not None:
        buckets = existing
    elif buckets is None:
        buckets = max(DEFAULT_BUCKETS, changes.rdd.getNumPartitions())
    column = bucket_column(buckets)
    changes = changes.withColumn(column, key_bucket(keys, buckets))
    if existing is None:
        # A first write has no stored rows to lose: a retry rebuilds it from
        # the changes alone, so no staging copy is needed.
        if changes.isEmpty():
            return
        merged = reduce(changes, [column, *keys]).hint("rebalance", column)
        merged.write.mode("overwrite").partitionBy(column).parquet(path)
        return
    # Kept for the two passes below (touched buckets, then the merge).
    changes = changes.persist()
    # At most ``buckets`` small values come back to the driver.
    touched = [r[0] for r in changes.select(column).distinct().collect()]
    if not touched:
        changes.unpersist()
        return
    stored = spark.read.parquet(path).where(F.col(column).isin(touched))
    merged = reduce(stored.unionByName(changes), [column, *keys]).hint("rebalance", column)
    merged.write.mode("overwrite").partitionBy(column).parquet(_staging(path))
    changes.unpersist()
    _publish(spark, path)


def merge_parts(table: VersionedTable, changes: DataFrame, keys: list[str],
                reduce: Callable[[DataFrame, list[str]], DataFrame]) -> None:
    """Merge ``changes`` into the parts of a table that they touch; ``keys`` include the part.

    ``reduce`` is the rule of ``merge_into``. The other parts keep their files, each row is written once, and
    replayed changes leave the table as it was. Rows move once, to the task that reduces and writes their part.
    """
    touched = changes.select(table.part).distinct()
    merged = reduce(table.read_parts(touched).unionByName(changes).repartition(table.part), keys)
    table.replace_parts(merged, touched, together=True)


def update_where(df: DataFrame, assignments: dict[str, Column], cond: Column) -> DataFrame:
    """Set columns on the rows matching ``cond``; types and order are kept."""
    types = dict(df.dtypes)
    return df.select(*[
        F.when(cond, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns])
