"""Incremental loads: landing, bronze to silver, dimensions, facts, the daily batch.

Each load reads its process's mark from the run log, takes the rows loaded
strictly after it, writes them so that a retry replaces its own output, and
only then appends a ``Completed`` row carrying the greatest load time it
handled. An empty slice writes and logs nothing, so a rerun is a no-op.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions.parsing import (DEFAULT_NOW, parse_loose_date, timestamp_literal,
                                        type_price_rows, utc_date)
from agrolake.operators import dimensions, facts, quality, runlog
from agrolake.operators.runlog import (DIMENSION_PROCESS, FACT_PROCESS, INGEST_PROCESS,
                                       SILVER_PROCESS)
from agrolake.plans.sql_parts import NOW_SQL, TYPED_PRICES
from agrolake.schemas import (BRONZE_SCHEMA, MEASURES, RUN_LOG_SCHEMA, SILVER_COLUMNS,
                              SILVER_SCHEMA)
from agrolake.session import new_work_dir
from agrolake.sources import files, tables
from agrolake.sources.datasets import price_reports, run_log
from agrolake.sources.versions import VersionedTable

LOAD_TIME = "source_file_load_date"
DATE_START = date(2023, 1, 1)
DATE_END = date(2025, 12, 31)

# Dimensions built from price rows: name -> (natural key columns, key column).
DIMENSIONS = {
    "state": (["state_name"], "state_id"),
    "market": (["market_name"], "market_id"),
    "variety": (["variety"], "variety_id"),
    "product": (["product_name", "productgroup_name"], "product_id"),
}
FACT_COLUMNS = ["date_id", "state_id", "market_id", "product_id", "variety_id", "row_id",
                *MEASURES, "lakehouse_inserted_date", "lakehouse_updated_date"]


class Lakehouse:
    """Folders of one lakehouse: run log, silver, dimensions, fact, reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/run_log"
        self.silver = f"{self.root}/silver/prices"
        self.fact = f"{self.root}/gold/fact_prices"
        self.date_dim = f"{self.root}/gold/dim_date"
        self.reports = f"{self.root}/reports"

    def dim_path(self, name: str) -> str:
        return f"{self.root}/gold/dim_{name}"

    def read_log(self) -> DataFrame:
        return tables.read_or_empty(self.spark, self.log, RUN_LOG_SCHEMA)

    def seed_log(self, rows: DataFrame) -> None:
        """Start the run log from existing progress rows."""
        rows.select(*RUN_LOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(self.log)

    def read_silver(self) -> DataFrame:
        return tables.read_batches(self.spark, self.silver, SILVER_SCHEMA)

    def read_dim(self, name: str) -> DataFrame:
        keys, key_col = DIMENSIONS[name]
        ddl = ", ".join([f"{k} string" for k in keys] + [f"{key_col} bigint",
                        "lakehouse_inserted_date timestamp", "lakehouse_updated_date timestamp"])
        return tables.read_or_empty(self.spark, self.dim_path(name), ddl)

    def read_fact(self) -> DataFrame:
        if not tables.path_exists(self.spark, self.fact):
            return self.spark.createDataFrame([], ", ".join(
                ["date_id int"] + [f"{c} bigint" for c in FACT_COLUMNS[1:6]]
                + ["arrival_in_tonnes decimal(18,2)", "minimum_price decimal(36,2)",
                   "maximum_price decimal(36,2)", "modal_price decimal(36,2)",
                   "lakehouse_inserted_date timestamp", "lakehouse_updated_date timestamp"]))
        return self.spark.read.parquet(self.fact).select(*FACT_COLUMNS)


def silver_rows(bronze: DataFrame, now: datetime) -> DataFrame:
    """Typed price rows with both audit times set to ``now``."""
    ts = timestamp_literal(now)
    return (type_price_rows(bronze)
            .withColumn("lakehouse_inserted_date", ts)
            .withColumn("lakehouse_updated_date", ts)
            .select(*SILVER_COLUMNS))


def load_silver(lake: Lakehouse, bronze: DataFrame, now: datetime = DEFAULT_NOW) -> int:
    """Type bronze rows newer than the silver mark and append them to silver.

    Returns the mark it started from. Rows are written to the partition of
    this run (its starting mark) with dynamic overwrite, so a retry after a
    failure between the data write and the log write rewrites the same
    partition instead of doubling it. Measures that failed typing are
    reported beside silver, under the same run partition.
    """
    mark = runlog.high_water_mark_micros(lake.read_log(), SILVER_PROCESS)
    batch = runlog.incremental_slice(bronze, mark)
    if batch.isEmpty():
        return mark
    tables.append_run(silver_rows(batch, now), lake.silver, mark)
    tables.append_run(quality.cast_error_report(batch), f"{lake.reports}/cast_errors", mark)
    written = runlog.incremental_slice(lake.read_silver(), mark)
    runlog.append_log(runlog.record_run(written, SILVER_PROCESS), lake.log)
    return mark


def load_dimensions(lake: Lakehouse, rows: DataFrame, now: datetime = DEFAULT_NOW,
                    names=tuple(DIMENSIONS)) -> None:
    """Append new members of each dimension from rows newer than the dimension mark.

    The rows are read once: their distinct combinations of names, of which there are few, are written and feed
    every dimension. Each keeps its latest load time, whose maximum closes the run.
    """
    mark = runlog.high_water_mark_micros(lake.read_log(), DIMENSION_PROCESS)
    columns = list(dict.fromkeys(key for name in names for key in DIMENSIONS[name][0]))
    combinations = f"{lake.root}/dimension_names/after={mark}"
    (runlog.incremental_slice(rows, mark).groupBy(*columns).agg(F.max(LOAD_TIME).alias(LOAD_TIME))
     .write.mode("overwrite").parquet(combinations))
    batch = lake.spark.read.parquet(combinations)
    if batch.isEmpty():
        return
    for name in names:
        keys, key_col = DIMENSIONS[name]
        fresh = dimensions.load_dimension(batch, lake.read_dim(name), keys, key_col, now)
        tables.append(fresh, lake.dim_path(name))
    runlog.append_log(runlog.record_run(batch, DIMENSION_PROCESS), lake.log)


def load_date_dimension(lake: Lakehouse, prices: DataFrame, now: datetime = DEFAULT_NOW,
                        start: date = DATE_START, end: date = DATE_END) -> DataFrame:
    """Replace the calendar and report valid pricing days it does not cover."""
    cal = dimensions.date_dimension(lake.spark, start, end, now)
    published = tables.replace_table(lake.spark, cal, lake.date_dim)
    # Distinct texts first, then only those are parsed. Spark would move a filter on the grouping
    # column below the aggregate, so the text is taken from the groups.
    days = (prices.groupBy("date_of_pricing").agg(F.max("date_of_pricing").alias("text"))
            .select(parse_loose_date("text").alias("pricing_day")))
    outside = (days.where((F.col("pricing_day") < F.lit(start))
                          | (F.col("pricing_day") > F.lit(end))).distinct())
    outside.write.mode("overwrite").parquet(f"{lake.reports}/days_outside_calendar")
    return published


def load_facts(lake: Lakehouse, silver: DataFrame, now: datetime = DEFAULT_NOW) -> None:
    """Append silver rows newer than the fact mark with their five dimension keys."""
    mark = runlog.high_water_mark_micros(lake.read_log(), FACT_PROCESS)
    batch = runlog.incremental_slice(silver, mark)
    if batch.isEmpty():
        return
    ts = timestamp_literal(now)
    dims = {name: (lake.read_dim(name), keys, key_col)
            for name, (keys, key_col) in DIMENSIONS.items()}
    calendar = VersionedTable(lake.spark, lake.date_dim).read().select(
        F.col("calendar_date").alias("date_of_pricing"), "date_id")
    dims = {"date": (calendar, ["date_of_pricing"], "date_id"), **dims}
    keyed = facts.fact_rows(batch, dims, MEASURES)
    out = keyed.select(*FACT_COLUMNS[:-2], ts.alias("lakehouse_inserted_date"),
                       ts.alias("lakehouse_updated_date"))
    tables.append_run(out, lake.fact, mark)
    runlog.append_log(runlog.record_run(batch, FACT_PROCESS), lake.log)


def run_daily_batch(lake: Lakehouse, bronze: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Bronze to silver, dimensions, calendar and fact, each logged; returns the fact."""
    load_silver(lake, bronze, now)
    silver = lake.read_silver()
    load_dimensions(lake, silver, now)
    load_date_dimension(lake, bronze, now)
    load_facts(lake, lake.read_silver(), now)
    return lake.read_fact()


# ---------------------------------------------------------------- jobs


def _lake(spark: SparkSession, job: str, data_dir: str | None = None) -> Lakehouse:
    lake = Lakehouse(spark, new_work_dir(spark, job))
    if data_dir is not None:
        lake.seed_log(run_log(spark, data_dir))
    return lake


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type bronze rows loaded after the silver mark and append them to silver."""
    lake = _lake(spark, "bronze_to_silver", data_dir)
    load_silver(lake, price_reports(spark, data_dir))
    return lake.read_silver()


def _mark_sql(process: str, default: str = "TIMESTAMPTZ '1900-01-01 00:00:00+00'") -> str:
    return (f"(SELECT coalesce(max(processed_table_datetime), {default}) FROM run_log "
            f"WHERE process_name = '{process}' AND process_status = 'Completed')")


BRONZE_TO_SILVER_SQL = f"""
SELECT date_of_pricing, row_id, state_name, market_name, productgroup_name, product_name,
       variety, origin, arrival_in_tonnes, minimum_price, maximum_price, modal_price,
       source_file_load_date, {NOW_SQL} AS lakehouse_inserted_date,
       {NOW_SQL} AS lakehouse_updated_date
FROM ({TYPED_PRICES}) WHERE source_file_load_date > {_mark_sql(SILVER_PROCESS)}"""


def next_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next file day of the daily ingest process."""
    return runlog.next_file_date(run_log(spark, data_dir), INGEST_PROCESS)


NEXT_FILE_DATE_SQL = f"""
SELECT coalesce(CAST(max(processed_file_table_date) + INTERVAL 1 DAY AS DATE),
                DATE '2023-01-01') AS next_file_date
FROM run_log WHERE process_name = '{INGEST_PROCESS}' AND process_status = 'Completed'"""


def incremental_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows loaded strictly after the silver process's mark."""
    mark = runlog.high_water_mark_micros(run_log(spark, data_dir), SILVER_PROCESS)
    return runlog.incremental_slice(price_reports(spark, data_dir), mark)


INCREMENTAL_SLICE_SQL = f"""
SELECT * FROM price_reports WHERE source_file_load_date > {_mark_sql(SILVER_PROCESS)}"""


def record_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver load and return the run-log row that closed it."""
    lake = _lake(spark, "record_run", data_dir)
    mark = load_silver(lake, price_reports(spark, data_dir))
    return runlog.incremental_slice(runlog.completed(lake.read_log(), SILVER_PROCESS), mark, "processed_table_datetime")


RECORD_RUN_SQL = f"""
SELECT '{SILVER_PROCESS}' AS process_name, CAST(NULL AS DATE) AS processed_file_table_date,
       'Completed' AS process_status, max(source_file_load_date) AS processed_table_datetime
FROM ({INCREMENTAL_SLICE_SQL}) HAVING count(*) > 0"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load batch in bronze and in silver (rows at or before the silver mark)."""
    bronze = price_reports(spark, data_dir)
    log = runlog.completed(run_log(spark, data_dir), SILVER_PROCESS)
    mark = log.agg(F.max(F.unix_micros("processed_table_datetime")).alias("m")).first()["m"]
    if mark is None:
        silver = bronze.limit(0)
    else:
        silver = bronze.where(F.col("source_file_load_date") <= runlog.micros_literal(mark))
    return quality_reconcile(bronze, silver)


def quality_reconcile(src: DataFrame, dst: DataFrame,
                      batch_col: str = "source_file_load_date") -> DataFrame:
    """Per batch of ``src``: its row count there and in ``dst`` (0 if absent)."""
    left = src.groupBy(batch_col).agg(F.count(F.lit(1)).alias("bronze_rows"))
    right = dst.groupBy(batch_col).agg(F.count(F.lit(1)).alias("silver_rows"))
    return (left.join(right, batch_col, "left")
            .select(batch_col, "bronze_rows",
                    F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows")))


LOAD_RECONCILIATION_SQL = f"""
SELECT source_file_load_date, CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count(*) FILTER (WHERE source_file_load_date <=
            {_mark_sql(SILVER_PROCESS, 'NULL')}) AS BIGINT) AS silver_rows
FROM price_reports GROUP BY source_file_load_date"""


def file_day(load_ts) -> Column:
    """The day a daily file covers: its load day (UTC) minus one."""
    return F.date_sub(utc_date(load_ts), 1)


def ingest_files(lake: Lakehouse, files_df: DataFrame, bronze_path: str,
                 until: date | None = None) -> None:
    """Land the daily files not yet logged, from the cursor to ``until``.

    Files are written as headed CSV text partitioned by file day with dynamic
    overwrite, then one ``Completed`` log row per day; a restart resumes at
    the first day not logged and rewrites it whole.
    """
    cursor = runlog.next_file_day_value(lake.read_log(), INGEST_PROCESS)
    if until is None:
        until = files_df.agg(F.max(file_day("source_file_load_date")).alias("d")).first()["d"]
    if until is None or cursor > until:
        return
    lo = datetime.combine(cursor + timedelta(days=1), datetime.min.time(), timezone.utc)
    hi = datetime.combine(until + timedelta(days=2), datetime.min.time(), timezone.utc)
    due = files_df.where((F.col("source_file_load_date") >= timestamp_literal(lo))
                         & (F.col("source_file_load_date") < timestamp_literal(hi)))
    landed = due.withColumn("file_day", file_day("source_file_load_date"))
    files.write_csv(landed, bronze_path, mode="overwrite", partition_by=["file_day"])
    days = landed.select("file_day").distinct()
    runlog.append_log(runlog.file_run_rows(days, INGEST_PROCESS), lake.log)


def ingest_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the daily price files after the last completed file day, logging each day."""
    lake = _lake(spark, "ingest_daily_prices", data_dir)
    bronze_path = f"{lake.root}/bronze/daily_prices"
    ingest_files(lake, price_reports(spark, data_dir), bronze_path)
    if not tables.path_exists(spark, bronze_path):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return files.read_csv(spark, bronze_path, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())


INGEST_DAILY_PRICES_SQL = f"""
WITH days AS (SELECT *, CAST(timezone('UTC', source_file_load_date) AS DATE) - 1 AS fday
              FROM price_reports),
cursor AS (SELECT coalesce(CAST(max(processed_file_table_date) + INTERVAL 1 DAY AS DATE),
                           DATE '2023-01-01') AS c
           FROM run_log WHERE process_name = '{INGEST_PROCESS}'
             AND process_status = 'Completed')
SELECT date_of_pricing, row_id, state_name, market_name, productgroup_name, product_name,
       variety, origin, arrival_in_tonnes, minimum_price, maximum_price, modal_price,
       source_file_load_date
FROM days WHERE fday >= (SELECT c FROM cursor) AND fday <= (SELECT max(fday) FROM days)"""


def _dimension_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = _lake(spark, f"dim_{name}")
    load_dimensions(lake, price_reports(spark, data_dir), names=(name,))
    return lake.read_dim(name)


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State dimension from empty: one key per distinct state name."""
    return _dimension_job(spark, data_dir, "state")


def dim_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market dimension from empty: one key per distinct market name."""
    return _dimension_job(spark, data_dir, "market")


def dim_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variety dimension from empty: one key per distinct variety."""
    return _dimension_job(spark, data_dir, "variety")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension from empty: one key per product name and group pair."""
    return _dimension_job(spark, data_dir, "product")


def _dimension_sql(keys: list[str], key_col: str) -> str:
    cols = ", ".join(keys)
    order = ", ".join(f'{k} COLLATE "C"' for k in keys)
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
SELECT {cols}, CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key_col},
       {NOW_SQL} AS lakehouse_inserted_date, {NOW_SQL} AS lakehouse_updated_date
FROM (SELECT DISTINCT {cols} FROM price_reports WHERE {cond})"""


DIM_STATE_SQL = _dimension_sql(["state_name"], "state_id")
DIM_MARKET_SQL = _dimension_sql(["market_name"], "market_id")
DIM_VARIETY_SQL = _dimension_sql(["variety"], "variety_id")
DIM_PRODUCT_SQL = _dimension_sql(["product_name", "productgroup_name"], "product_id")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension 2023-01-01..2025-12-31, replaced whole on each run."""
    lake = _lake(spark, "dim_date")
    return load_date_dimension(lake, price_reports(spark, data_dir))


DIM_DATE_SQL = f"""
SELECT CAST(d AS DATE) AS calendar_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id,
       {NOW_SQL} AS lakehouse_inserted_date, {NOW_SQL} AS lakehouse_updated_date
FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)"""


def dim_market_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """New markets after the dimension mark, keyed after the existing members."""
    lake = _lake(spark, "dim_market_incremental", data_dir)
    prices = price_reports(spark, data_dir)
    mark = runlog.high_water_mark_micros(lake.read_log(), DIMENSION_PROCESS)
    earlier = prices.where(F.col("source_file_load_date") <= runlog.micros_literal(mark))
    keys, key_col = DIMENSIONS["market"]
    existing = dimensions.load_dimension(earlier, lake.read_dim("market"), keys, key_col,
                                         DEFAULT_NOW)
    tables.append(existing, lake.dim_path("market"))
    before = lake.read_dim("market").count()
    load_dimensions(lake, prices, names=("market",))
    added = lake.read_dim("market")
    return added.where(F.col(key_col) > before)


DIM_MARKET_INCREMENTAL_SQL = f"""
WITH m AS (SELECT {_mark_sql(DIMENSION_PROCESS)} AS mark),
old AS (SELECT DISTINCT market_name FROM price_reports
        WHERE market_name IS NOT NULL AND source_file_load_date <= (SELECT mark FROM m)),
new AS (SELECT DISTINCT market_name FROM price_reports
        WHERE market_name IS NOT NULL AND source_file_load_date > (SELECT mark FROM m)
          AND market_name NOT IN (SELECT market_name FROM old))
SELECT market_name, CAST((SELECT count(*) FROM old)
         + row_number() OVER (ORDER BY market_name COLLATE "C") AS BIGINT) AS market_id,
       {NOW_SQL} AS lakehouse_inserted_date, {NOW_SQL} AS lakehouse_updated_date
FROM new"""


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after the fact mark, typed, with the five dimension keys."""
    lake = _lake(spark, "fact_load", data_dir)
    bronze = price_reports(spark, data_dir)
    # Dimensions over all rows, whatever the dimension process logged before.
    members = Lakehouse(spark, lake.root)
    members.log = f"{lake.root}/dimension_log"
    load_dimensions(members, bronze)
    load_date_dimension(lake, bronze)
    load_facts(lake, silver_rows(bronze, DEFAULT_NOW))
    return lake.read_fact()


def _fact_sql(source: str) -> str:
    def dim(keys, key_col):
        return f"({_dimension_sql(keys, key_col)})"
    return f"""
SELECT CAST(strftime(p.date_of_pricing, '%Y%m%d') AS INTEGER) *
         CASE WHEN p.date_of_pricing BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
              THEN 1 END AS date_id,
       s.state_id, m.market_id, pr.product_id, v.variety_id, p.row_id,
       p.arrival_in_tonnes, p.minimum_price, p.maximum_price, p.modal_price,
       {NOW_SQL} AS lakehouse_inserted_date, {NOW_SQL} AS lakehouse_updated_date
FROM ({source}) p
LEFT JOIN {dim(['state_name'], 'state_id')} s ON p.state_name = s.state_name
LEFT JOIN {dim(['market_name'], 'market_id')} m ON p.market_name = m.market_name
LEFT JOIN {dim(['product_name', 'productgroup_name'], 'product_id')} pr
  ON p.product_name = pr.product_name AND p.productgroup_name = pr.productgroup_name
LEFT JOIN {dim(['variety'], 'variety_id')} v ON p.variety = v.variety"""


FACT_LOAD_SQL = _fact_sql(
    f"SELECT * FROM ({TYPED_PRICES}) WHERE source_file_load_date > {_mark_sql(FACT_PROCESS)}")


def daily_batch_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole daily batch from empty targets: silver, dimensions, calendar, fact."""
    lake = _lake(spark, "daily_batch")
    return run_daily_batch(lake, price_reports(spark, data_dir))


DAILY_BATCH_STAR_SCHEMA_SQL = _fact_sql(TYPED_PRICES)
