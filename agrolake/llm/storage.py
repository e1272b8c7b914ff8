"""Intermediate tables of one run, kept in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.session import new_work_dir, ship_package


class WorkTables:
    """Writes intermediate results where every executor can read them.

    A table that was written is read again rather than computed again, and a lost executor
    costs only its running tasks.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_work_dir(spark, job)
        self.count = 0
        self.kept: dict[DataFrame, str] = {}
        ship_package(spark)

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:03d}-{name}"
        table.write.parquet(path)
        stored = self.spark.read.schema(table.schema).parquet(path)
        self.kept[stored] = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this run wrote, once all that is made from them is written too."""
        for path in [self.kept.pop(table) for table in tables]:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)


def map_batches(table: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of a table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (made := work(batch)) is not None and made.num_rows:
                yield made
    return table.mapInArrow(run, schema)


def documents_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and text columns as ``id`` (long) and ``text``; null texts read as empty, rows
    without an id are left out because no result could name them."""
    return docs.select(F.col(id_column).cast("long").alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("id IS NOT NULL")
