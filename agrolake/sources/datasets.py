"""Readers of the landed datasets in a data folder.

A data folder holds one Parquet dataset per table: ``price_reports`` (bronze
price rows), ``price_events`` (the JSON price feed, typed), ``geo_responses``
and ``weather_responses`` (answers of the place-search and weather services)
and ``run_log`` (progress rows of the loading processes). ``web_answers`` logs
web requests and what came back, for runs that replay them. Reads name the
columns they need so that Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("price_reports", "price_events", "geo_responses", "weather_responses", "run_log",
          "web_answers")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def price_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_reports")


def price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_events")


def geo_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_responses")


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def web_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_answers")
