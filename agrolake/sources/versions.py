"""Tables that change by one switch.

Plain Parquet has no transactions. Here every change writes its rows once, to folders of their own, and nothing that was
written is touched again. A small log then names the version that each part of the table shows, and appending its one
file is the switch: readers see all of a change or nothing, a run that stopped halfway left only folders that nobody
reads, and a change that the log already names isn't applied again.

A table without parts is replaced as a whole. One with a ``part`` column (such as the pricing day) is replaced part by part,
so a change costs what the parts it touches hold. Its parts are days or whole numbers, and never null. Old versions stay until whoever runs the lakehouse removes them.
A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.sources import tables

VERSION = "table_version"


class VersionedTable:
    """A table at ``path`` with the columns of ``schema``; without a schema, those of its latest version."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None, part: str | None = None):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part
        self.part_type = schema[part].dataType if part else T.StringType()
        self.data, self.log_path = f"{self.path}/data", f"{self.path}/versions"

    def log(self) -> DataFrame:
        """Which change gave which part its versions: ``part``, ``number``, ``version``, ``change``."""
        return tables.read_or_empty(self.spark, self.log_path, T.StructType([
            T.StructField("part", self.part_type), T.StructField("number", T.LongType()),
            T.StructField("version", T.StringType()), T.StructField("change", T.StringType())]))

    def has(self, change: str) -> bool:
        """Whether a change was applied."""
        return not self.log().where(F.col("change") == change).isEmpty()

    def folder(self) -> str | None:
        """The files that a table without parts shows now."""
        latest = self.log().agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
        return f"{self.data}/{VERSION}={latest['version']}" if latest else None

    def read(self) -> DataFrame:
        if self.part:
            return self.read_parts()
        folder = self.folder()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return tables.read_or_empty(self.spark, folder, self.schema) if self.schema else self.spark.read.parquet(folder)

    def read_parts(self, parts: DataFrame | None = None) -> DataFrame:
        """The rows of all parts, or of those named in a one-column table.

        The driver learns one folder per part, so a part should be something like a day, of which there are thousands.
        """
        if not tables.path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], self.schema)
        shown = self.log().groupBy("part").agg(F.max(F.struct("number", "version"))["version"].alias("version"))
        if parts is not None:
            shown = shown.join(parts.toDF("part"), "part", "left_semi")
        folders = [f"{self.data}/{VERSION}={row['version']}/{self.part}={row['part']}"
                   for row in shown.where("version IS NOT NULL").collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.data).parquet(*folders)
                .select(*self.schema.fieldNames()))

    def replace(self, rows: DataFrame, change: str | None = None) -> DataFrame:
        """Show ``rows``, which may be computed from the table itself, unless ``change`` was applied before."""
        if not change or not self.has(change):
            version = self._version()
            rows.write.parquet(f"{self.data}/{VERSION}={version}")
            whole = F.lit(None).cast(self.part_type).alias("part")
            self._switch(self.spark.range(1).select(whole, F.lit(version).alias("version")), change)
        return self.read()

    def replace_parts(self, rows: DataFrame, parts: DataFrame, change: str | None = None,
                      together: bool = False) -> None:
        """Show ``rows`` for the ``parts`` named in a one-column table; one without rows becomes empty.

        Rows are moved to write few files per part, unless those of a part are ``together`` in one task already.
        """
        if change and self.has(change):
            return
        version = self._version()
        folder = f"{self.data}/{VERSION}={version}"
        rows = rows.select(*self.schema.fieldNames())
        (rows if together else rows.hint("rebalance", self.part)).write.partitionBy(self.part).parquet(folder)
        names = [(name.partition("=")[2], version) for name in tables.folder_names(self.spark, folder) if "=" in name]
        filled = self.spark.createDataFrame(names, "part string, version string")
        self._switch(parts.toDF("part").join(filled.withColumn("part", F.col("part").cast(self.part_type)), "part", "left"), change)

    def _version(self) -> str:
        return uuid.uuid4().hex[:12]

    def _switch(self, shown: DataFrame, change: str | None) -> None:
        last = self.log().agg(F.max("number")).first()[0] or 0
        shown.select("part", F.lit(last + 1).cast("long").alias("number"), "version",
                     F.lit(change).cast("string").alias("change")).coalesce(1).write.mode("append").parquet(self.log_path)
