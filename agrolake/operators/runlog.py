"""Run log: high-water marks, file cursors and the rows that close a run.

The run log is an append-only table of progress rows. A file process logs
the last file day it loaded; a table process logs the greatest load time it
handled. Only rows whose status is exactly ``Completed`` count. A mark is
one value, so it is the only thing brought back to the driver; it then goes
into the next query as a literal, where Parquet can use it to skip files.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.schemas import RUN_LOG_SCHEMA

COMPLETED = "Completed"
EPOCH_START = datetime(1900, 1, 1, tzinfo=timezone.utc)
FIRST_FILE_DAY = date(2023, 1, 1)

# Names of the loading processes in the run log.
INGEST_PROCESS = "daily_pricing_ingest"
SILVER_PROCESS = "daily_pricing_silver"
DIMENSION_PROCESS = "reportingDimensionTablesLoad"
FACT_PROCESS = "reportingFactTableLoad"
SCD1_PROCESS = "reportingDimensionTablesLoadScdType1"
SCD2_PROCESS = "reportingDimensionTablesLoadScdType2"


def _micros(value: datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp()) * 1_000_000 + value.microsecond


EPOCH_MICROS = _micros(EPOCH_START)


def micros_literal(micros: int) -> Column:
    """A timestamp literal from microseconds since the epoch (folded at plan time)."""
    return F.timestamp_micros(F.lit(micros))


def completed(log: DataFrame, process: str) -> DataFrame:
    """Rows of one process whose status is exactly ``Completed``."""
    return log.where((F.col("process_name") == process)
                     & (F.col("process_status") == COMPLETED))


def high_water_mark_micros(log: DataFrame, process: str,
                           default: datetime = EPOCH_START) -> int:
    """Greatest completed ``processed_table_datetime`` of a process, in microseconds."""
    row = completed(log, process).agg(
        F.max(F.unix_micros("processed_table_datetime")).alias("m")).first()
    return row["m"] if row["m"] is not None else _micros(default)


def next_file_date(log: DataFrame, process: str, start: date = FIRST_FILE_DAY) -> DataFrame:
    """One row: the day after the last completed file day, else ``start``."""
    return completed(log, process).agg(
        F.coalesce(F.date_add(F.max("processed_file_table_date"), 1),
                   F.lit(start)).alias("next_file_date"))


def next_file_day_value(log: DataFrame, process: str, start: date = FIRST_FILE_DAY) -> date:
    return next_file_date(log, process, start).first()["next_file_date"]


def incremental_slice(df: DataFrame, mark_micros: int,
                      ts_col: str = "source_file_load_date") -> DataFrame:
    """Rows strictly newer than the mark; a NULL time never passes."""
    return df.where(F.col(ts_col) > micros_literal(mark_micros))


def record_run(slice_df: DataFrame, process: str,
               ts_col: str = "source_file_load_date") -> DataFrame:
    """The log row closing a table run: zero rows for an empty slice."""
    return (slice_df.agg(F.max(ts_col).alias("processed_table_datetime"))
            .where(F.col("processed_table_datetime").isNotNull())
            .select(F.lit(process).alias("process_name"),
                    F.lit(None).cast("date").alias("processed_file_table_date"),
                    F.lit(COMPLETED).alias("process_status"),
                    "processed_table_datetime"))


def file_run_rows(days: DataFrame, process: str, day_col: str = "file_day") -> DataFrame:
    """One ``Completed`` log row per file day loaded."""
    return days.select(F.lit(process).alias("process_name"),
                       F.col(day_col).cast("date").alias("processed_file_table_date"),
                       F.lit(COMPLETED).alias("process_status"),
                       F.lit(None).cast("timestamp").alias("processed_table_datetime"))


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RUN_LOG_SCHEMA)


def append_log(rows: DataFrame, log_path: str) -> None:
    """Append progress rows; called only after the data write succeeded."""
    rows.select(*RUN_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(log_path)
