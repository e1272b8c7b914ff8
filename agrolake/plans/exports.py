"""Copies of the bronze price rows in other file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolake.schemas import BRONZE_SCHEMA
from agrolake.session import new_work_dir
from agrolake.sources import files
from agrolake.sources.datasets import price_reports


def export_copies(spark: SparkSession, df: DataFrame, root: str) -> dict[str, str]:
    """Write headed CSV, JSON lines and Parquet copies, each to a new folder; text is compressed."""
    paths = {"csv": f"{root}/csv", "json": f"{root}/json", "parquet": f"{root}/parquet"}
    files.write_csv(df, paths["csv"], compression="gzip")
    files.write_json(df, paths["json"], compression="gzip")
    files.write_parquet(df, paths["parquet"])
    return paths


def read_copy(spark: SparkSession, fmt: str, path: str, schema=BRONZE_SCHEMA) -> DataFrame:
    reader = {"csv": files.read_csv, "json": files.read_json,
              "parquet": files.read_parquet}[fmt]
    return reader(spark, path, schema).select(*schema.fieldNames())


def export_prices_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows written as CSV, JSON and Parquet; returns the CSV copy read back."""
    paths = export_copies(spark, price_reports(spark, data_dir),
                          new_work_dir(spark, "export_prices_formats"))
    return read_copy(spark, "csv", paths["csv"])


EXPORT_PRICES_FORMATS_SQL = "SELECT * FROM price_reports"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headed CSV price files read back with column types inferred from the values.

    Inference reads the files once before the query; ``samplingRatio`` can
    bound that pass on very large folders, at the cost of exactness.
    """
    path = f"{new_work_dir(spark, 'infer_csv_schema')}/csv"
    files.write_csv(price_reports(spark, data_dir), path)
    return files.read_csv(spark, path, infer=True)
