"""Path-based Parquet tables: append, idempotent batch append, replace.

Plain Parquet has no transactions, so every mutation is written so that a
failure at any point can be retried:

* ``append_run`` partitions rows by the run that wrote them and overwrites
  only that partition, so a retried run replaces its own output.
* ``replace_table`` writes the complete new state to a folder of its own and
  then switches the table to it, so a target is never overwritten while it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "load_run"
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in a folder."""
    fs, hpath = _fs(spark, path)
    return [one.getPath().getName() for one in fs.listStatus(hpath)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder a Spark write finished: it carries the success marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows at ``path``, or an empty frame of ``schema`` before its first write.

    The success marker doesn't decide: a run that stopped just before it has left its rows,
    and the next run must see them.
    """
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def append_run(df: DataFrame, path: str, run_mark: int) -> None:
    """Append one incremental run's rows so that a retry replaces, never doubles.

    The rows go to the partition named by the mark the run started from. A
    retried run (its log row not yet written) starts from the same mark and
    overwrites only that partition; a later run has a later mark and a new
    partition. A backfill is one partition, a daily run one per day; each
    input task writes one file, so file sizes follow the input splits.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(run_mark).cast("bigint"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN)
       .parquet(path))


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows written by ``append_run``, without the partition column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())


def replace_table(spark: SparkSession, df: DataFrame, path: str, change: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``, which may read the table itself; returns it.

    ``VersionedTable`` tells how. A ``change`` with a name is applied once, however often it is retried.
    """
    from agrolake.sources.versions import VersionedTable
    return VersionedTable(spark, path).replace(df, change)
