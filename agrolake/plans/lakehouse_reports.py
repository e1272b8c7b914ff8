"""Reports over the lakehouse's own tables: the star schema, and bronze and silver through the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators import reports, runlog
from agrolake.operators.runlog import SILVER_PROCESS
from agrolake.plans.loads import Lakehouse, run_daily_batch
from agrolake.plans.sql_parts import TYPED_PRICES
from agrolake.session import new_work_dir
from agrolake.sources.catalog import external_table
from agrolake.sources.datasets import price_reports, run_log, table_path
from agrolake.sources.versions import VersionedTable


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and report each product's monthly price against the year before."""
    lake = Lakehouse(spark, new_work_dir(spark, "monthly_price_index"))
    fact = run_daily_batch(lake, price_reports(spark, data_dir))
    return reports.monthly_price_index(fact, lake.read_dim("product"), VersionedTable(spark, lake.date_dim).read())


MONTHLY_PRICE_INDEX_SQL = f"""
WITH m AS (SELECT productgroup_name, product_name, CAST(year(date_of_pricing) AS INTEGER) AS year,
                  CAST(month(date_of_pricing) AS INTEGER) AS month,
                  CAST(sum(arrival_in_tonnes) AS DECIMAL(28,2)) AS total_arrival_in_tonnes,
                  sum(CAST(modal_price AS DOUBLE) * arrival_in_tonnes) / sum(CAST(arrival_in_tonnes AS DOUBLE)) AS average_price
           FROM ({TYPED_PRICES})
           WHERE date_of_pricing BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' AND product_name IS NOT NULL
             AND productgroup_name IS NOT NULL AND modal_price IS NOT NULL AND arrival_in_tonnes > 0
           GROUP BY ALL)
SELECT m.*, CASE WHEN b.average_price <> 0 THEN 100 * m.average_price / b.average_price END AS price_index
FROM m LEFT JOIN m b ON b.productgroup_name = m.productgroup_name AND b.product_name = m.product_name
  AND b.year = m.year - 1 AND b.month = m.month"""


# {bronze} and {silver} are the names that a run gives to the table and the view.
FRESHNESS_REPORT = """
WITH landed AS (
  SELECT state_name, market_name, count(*) AS bronze_rows, max(source_file_load_date) AS last_bronze_load
  FROM {bronze} GROUP BY state_name, market_name),
loaded AS (
  SELECT state_name, market_name, count(*) AS silver_rows, max(source_file_load_date) AS last_silver_load
  FROM {silver} GROUP BY state_name, market_name),
waiting AS (
  SELECT state_name, market_name, min(source_file_load_date) AS waiting_since
  FROM {bronze} WHERE :mark IS NULL OR source_file_load_date > :mark GROUP BY state_name, market_name)
SELECT b.state_name, b.market_name, bronze_rows, coalesce(silver_rows, 0) AS silver_rows, last_bronze_load,
       last_silver_load, waiting_since
FROM landed b
LEFT JOIN loaded s ON b.state_name <=> s.state_name AND b.market_name <=> s.market_name
LEFT JOIN waiting w ON b.state_name <=> w.state_name AND b.market_name <=> w.market_name"""


def market_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, how far silver lags behind the landed bronze files.

    The report declares the files as an external table and silver as a view, and drops both when it is written. Files that a
    table doesn't own stay where they are.
    """
    root = new_work_dir(spark, "market_freshness")
    suffix = root.rsplit("-", 1)[-1]
    bronze, silver = f"landed_prices_{suffix}", f"silver_prices_{suffix}"
    mark = (runlog.completed(run_log(spark, data_dir), SILVER_PROCESS).agg(F.max("processed_table_datetime")).first()[0])
    external_table(spark, bronze, table_path(data_dir, "price_reports"))
    try:
        spark.sql(f"SELECT * FROM {bronze} WHERE source_file_load_date <= :mark", args={"mark": mark}).createTempView(silver)
        spark.sql(FRESHNESS_REPORT.format(bronze=bronze, silver=silver), args={"mark": mark}).write.parquet(f"{root}/report")
    finally:
        spark.catalog.dropTempView(silver)
        spark.sql(f"DROP TABLE {bronze}")
    return spark.read.parquet(f"{root}/report")


MARKET_FRESHNESS_REPORT_SQL = f"""
WITH m AS (SELECT max(processed_table_datetime) AS mark FROM run_log
           WHERE process_name = '{SILVER_PROCESS}' AND process_status = 'Completed'),
p AS (SELECT *, coalesce(source_file_load_date <= mark, false) AS loaded, source_file_load_date AS t FROM price_reports, m)
SELECT state_name, market_name, count(*) AS bronze_rows, count(*) FILTER (WHERE loaded) AS silver_rows,
       max(t) AS last_bronze_load, max(t) FILTER (WHERE loaded) AS last_silver_load,
       min(t) FILTER (WHERE NOT loaded) AS waiting_since
FROM p GROUP BY state_name, market_name"""
