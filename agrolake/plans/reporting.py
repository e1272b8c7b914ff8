"""Read-only reports over the bronze price rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolake.operators import quality, reports
from agrolake.plans.sql_parts import (SQL_DATE, SQL_MAX, SQL_MIN, SQL_MODAL, SQL_TONNES,
                                      TYPED_PRICES)
from agrolake.functions.parsing import PLAIN_DECIMAL
from agrolake.session import new_work_dir
from agrolake.sources import catalog
from agrolake.sources.datasets import price_reports, table_path

BRONZE_COLS = ("date_of_pricing, row_id, state_name, market_name, productgroup_name, "
               "product_name, variety, origin, arrival_in_tonnes, minimum_price, "
               "maximum_price, modal_price, source_file_load_date")


def arrivals_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total arrivals in kilograms per state and product, largest first."""
    return reports.arrivals_ranking(price_reports(spark, data_dir), in_kilograms=True)


ARRIVALS_RANKING_SQL = f"""
SELECT state_name, product_name,
       CAST(sum(({SQL_TONNES}) * 1000) AS DECIMAL(38,2)) AS total_arrivals_in_kilograms
FROM price_reports GROUP BY state_name, product_name
ORDER BY total_arrivals_in_kilograms DESC NULLS LAST, state_name NULLS FIRST,
         product_name NULLS FIRST"""


# The SQL form of the ranking; the price rows are bound as a table argument.
ARRIVALS_TONNES_QUERY = """
SELECT state_name, product_name,
       CAST(sum(CASE WHEN trim(arrival_in_tonnes) RLIKE :plain_decimal
                     THEN try_cast(trim(arrival_in_tonnes) AS DECIMAL(18,2)) END)
            AS DECIMAL(28,2)) AS total_arrival_in_tonnes
FROM IDENTIFIER(:prices)
GROUP BY state_name, product_name"""


def arrivals_ranking_tonnes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total arrivals in tonnes per state and product, in SQL, stored as a table.

    The landed price rows are declared as an external table and the ranking is
    materialized with CREATE TABLE AS SELECT. Both names are dropped again; the
    stored files are returned largest first.
    """
    work = new_work_dir(spark, "arrivals_ranking_tonnes")
    suffix = work.rsplit("-", 1)[-1]
    prices = f"price_reports_{suffix}"
    catalog.external_table(spark, prices, table_path(data_dir, "price_reports"))
    ranking = f"arrivals_tonnes_{suffix}"
    catalog.table_as_select(spark, ranking, f"{work}/ranking", ARRIVALS_TONNES_QUERY,
                            args={"prices": prices, "plain_decimal": PLAIN_DECIMAL})
    for name in (prices, ranking):
        spark.sql(f"DROP TABLE {name}")
    stored = spark.read.parquet(f"{work}/ranking")
    return stored.orderBy(stored["total_arrival_in_tonnes"].desc_nulls_last(),
                          stored["state_name"].asc_nulls_first(),
                          stored["product_name"].asc_nulls_first())


ARRIVALS_RANKING_TONNES_SQL = f"""
SELECT state_name, product_name,
       CAST(sum({SQL_TONNES}) AS DECIMAL(28,2)) AS total_arrival_in_tonnes
FROM price_reports GROUP BY state_name, product_name"""


def cast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose measures fail decimal typing, naming the failures."""
    return quality.cast_error_report(price_reports(spark, data_dir))


CAST_ERROR_REPORT_SQL = f"""
SELECT row_id, date_of_pricing,
       CASE WHEN ({SQL_TONNES}) IS NULL THEN 'ARRIVAL_IN_TONNES' END AS arrival_in_tonnes_error,
       CASE WHEN ({SQL_MIN}) IS NULL THEN 'MINIMUM_PRICE' END AS minimum_price_error,
       CASE WHEN ({SQL_MAX}) IS NULL THEN 'MAXIMUM_PRICE' END AS maximum_price_error,
       CASE WHEN ({SQL_MODAL}) IS NULL THEN 'MODAL_PRICE' END AS modal_price_error
FROM price_reports
WHERE ({SQL_TONNES}) IS NULL OR ({SQL_MIN}) IS NULL OR ({SQL_MAX}) IS NULL
   OR ({SQL_MODAL}) IS NULL"""


def count_non_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and non-NULL values for each bronze price column."""
    return quality.count_non_null(price_reports(spark, data_dir))


COUNT_NON_NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count({c}) AS BIGINT) AS non_null_rows FROM price_reports"
    for c in BRONZE_COLS.split(", "))


def distinct_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze price rows with exact repeats removed."""
    return quality.distinct_rows(price_reports(spark, data_dir))


DISTINCT_PRICE_ROWS_SQL = f"SELECT DISTINCT {BRONZE_COLS} FROM price_reports"


def duplicate_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze price rows occurring more than once, with their copies."""
    return quality.duplicate_rows(price_reports(spark, data_dir))


DUPLICATE_PRICE_ROWS_SQL = f"""
SELECT {BRONZE_COLS}, CAST(count(*) AS BIGINT) AS copies FROM price_reports
GROUP BY ALL HAVING count(*) >= 2"""


def null_name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows missing a state, market or product name."""
    return quality.rows_with_null(price_reports(spark, data_dir),
                                  ["state_name", "market_name", "product_name"])


NULL_NAME_ROWS_SQL = f"""
SELECT {BRONZE_COLS} FROM price_reports
WHERE state_name IS NULL OR market_name IS NULL OR product_name IS NULL"""


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-loaded bronze row for each pricing day and record number."""
    tie = ["modal_price", "minimum_price", "maximum_price", "arrival_in_tonnes",
           "state_name", "market_name", "productgroup_name", "product_name", "variety",
           "origin"]
    return quality.first_loaded_per_key(price_reports(spark, data_dir),
                                        ["date_of_pricing", "row_id"], tie_columns=tie)


DEDUP_BY_KEY_SQL = f"""
SELECT {BRONZE_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY date_of_pricing, row_id
    ORDER BY source_file_load_date, modal_price COLLATE "C" NULLS FIRST,
             minimum_price COLLATE "C" NULLS FIRST, maximum_price COLLATE "C" NULLS FIRST,
             arrival_in_tonnes COLLATE "C" NULLS FIRST, state_name COLLATE "C" NULLS FIRST,
             market_name COLLATE "C" NULLS FIRST, productgroup_name COLLATE "C" NULLS FIRST,
             product_name COLLATE "C" NULLS FIRST, variety COLLATE "C" NULLS FIRST,
             origin COLLATE "C" NULLS FIRST) AS rn
  FROM price_reports) WHERE rn = 1"""


def price_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows breaking a consistency rule, one row per broken rule."""
    return quality.price_rule_violations(price_reports(spark, data_dir))


PRICE_RULE_VIOLATIONS_SQL = f"""
WITH t AS (SELECT row_id, date_of_pricing, market_name, product_name,
                  {SQL_MIN} AS minimum_price, {SQL_MAX} AS maximum_price,
                  {SQL_MODAL} AS modal_price FROM price_reports)
SELECT *, 'min_above_max' AS rule FROM t WHERE minimum_price > maximum_price
UNION ALL
SELECT *, 'modal_outside_range' FROM t
WHERE coalesce(modal_price < minimum_price, false) OR coalesce(modal_price > maximum_price, false)
UNION ALL
SELECT *, 'non_positive_price' FROM t
WHERE coalesce(minimum_price <= 0, false) OR coalesce(maximum_price <= 0, false)
   OR coalesce(modal_price <= 0, false)"""


def market_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and row counts per market and pricing day."""
    return reports.market_daily_arrivals(price_reports(spark, data_dir))


MARKET_DAILY_ARRIVALS_SQL = f"""
SELECT state_name, market_name, date_of_pricing, CAST(count(*) AS BIGINT) AS price_rows,
       CAST(sum(arrival_in_tonnes) AS DECIMAL(28,2)) AS total_arrival_in_tonnes
FROM ({TYPED_PRICES}) WHERE date_of_pricing IS NOT NULL
GROUP BY state_name, market_name, date_of_pricing"""


def state_monthly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals and row counts per state and product group."""
    return reports.state_monthly_arrivals(price_reports(spark, data_dir))


STATE_MONTHLY_ARRIVALS_SQL = f"""
SELECT state_name, productgroup_name, CAST(year(date_of_pricing) AS INTEGER) AS year,
       CAST(month(date_of_pricing) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS price_rows,
       CAST(sum(arrival_in_tonnes) AS DECIMAL(28,2)) AS total_arrival_in_tonnes
FROM ({TYPED_PRICES}) WHERE date_of_pricing IS NOT NULL
GROUP BY ALL"""


def product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum, highest maximum and modal price per product."""
    return reports.product_price_range(price_reports(spark, data_dir))


PRODUCT_PRICE_RANGE_SQL = f"""
SELECT product_name, min(minimum_price) AS lowest_minimum_price,
       max(maximum_price) AS highest_maximum_price, max(modal_price) AS highest_modal_price,
       CAST(count(*) AS BIGINT) AS price_rows
FROM ({TYPED_PRICES}) GROUP BY product_name"""


def market_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market names found under more than one state."""
    return reports.market_namesakes(price_reports(spark, data_dir))


MARKET_NAMESAKES_SQL = """
SELECT market_name, CAST(count(DISTINCT state_name) AS BIGINT) AS state_count,
       list_sort(list(DISTINCT state_name COLLATE "C")) AS states
FROM price_reports WHERE market_name IS NOT NULL AND state_name IS NOT NULL
GROUP BY market_name HAVING count(DISTINCT state_name) >= 2"""


def product_group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches in which one product arrives under several groups."""
    return reports.product_group_conflicts(price_reports(spark, data_dir))


PRODUCT_GROUP_CONFLICTS_SQL = """
SELECT source_file_load_date, product_name,
       CAST(count(DISTINCT productgroup_name) AS BIGINT) AS group_count,
       list_sort(list(DISTINCT productgroup_name COLLATE "C")) AS product_groups
FROM price_reports WHERE product_name IS NOT NULL AND productgroup_name IS NOT NULL
GROUP BY source_file_load_date, product_name HAVING count(DISTINCT productgroup_name) >= 2"""


def late_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows loaded more than one day after their pricing day."""
    return reports.late_price_rows(price_reports(spark, data_dir))


LATE_PRICE_ROWS_SQL = f"""
SELECT row_id, date_of_pricing, market_name, product_name, source_file_load_date,
       CAST(CAST(timezone('UTC', source_file_load_date) AS DATE) - date_of_pricing AS INTEGER)
         AS lag_days
FROM ({TYPED_PRICES})
WHERE date_of_pricing IS NOT NULL
  AND CAST(timezone('UTC', source_file_load_date) AS DATE) - date_of_pricing > 1"""


def pricing_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every distinct valid pricing day."""
    return reports.pricing_calendar_parts(price_reports(spark, data_dir))


PRICING_CALENDAR_PARTS_SQL = f"""
SELECT d AS pricing_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS weekday_name,
       CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
FROM (SELECT DISTINCT {SQL_DATE} AS d FROM price_reports) WHERE d IS NOT NULL"""


def filter_high_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and tonnage of every row with more than 100 tonnes arrived."""
    return reports.high_arrivals(price_reports(spark, data_dir), 100)


FILTER_HIGH_ARRIVALS_SQL = f"""
SELECT product_name, arrival_in_tonnes FROM (
  SELECT product_name, {SQL_TONNES} AS arrival_in_tonnes FROM price_reports)
WHERE arrival_in_tonnes > 100"""

BUSIEST_STATE_SQL = """
(SELECT state_name FROM price_reports WHERE state_name IS NOT NULL
 GROUP BY state_name ORDER BY count(*) DESC, state_name COLLATE "C" LIMIT 1)"""


def filter_boolean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above 100 tonnes in the busiest state, by tonnage descending."""
    return reports.high_arrivals_in_busiest_state(price_reports(spark, data_dir), 100)


FILTER_BOOLEAN_PRICES_SQL = f"""
SELECT product_name, state_name, arrival_in_tonnes FROM (
  SELECT product_name, state_name, {SQL_TONNES} AS arrival_in_tonnes FROM price_reports)
WHERE arrival_in_tonnes > 100 AND state_name = {BUSIEST_STATE_SQL}
ORDER BY arrival_in_tonnes DESC"""


def top_k_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest arrivals above 100 tonnes in the busiest state."""
    return reports.top_k_arrivals(price_reports(spark, data_dir), 20, 100)


TOP_K_ARRIVALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY arrival_in_tonnes DESC, product_name NULLS FIRST)
            AS INTEGER) AS arrival_rank, product_name, arrival_in_tonnes
FROM (SELECT product_name, state_name, {SQL_TONNES} AS arrival_in_tonnes FROM price_reports)
WHERE arrival_in_tonnes > 100 AND state_name = {BUSIEST_STATE_SQL}
ORDER BY arrival_in_tonnes DESC, product_name NULLS FIRST LIMIT 20"""


def market_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of modal prices per market, product and month."""
    return reports.market_price_volatility(price_reports(spark, data_dir))


MARKET_PRICE_VOLATILITY_SQL = f"""
SELECT market_name, product_name, CAST(year(date_of_pricing) AS INTEGER) AS year,
       CAST(month(date_of_pricing) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS price_rows,
       CAST(count(modal_price) AS BIGINT) AS priced_rows,
       min(modal_price) AS lowest_modal_price, max(modal_price) AS highest_modal_price,
       round(stddev_samp(CAST(modal_price AS DOUBLE)), 4) AS modal_price_stddev
FROM ({TYPED_PRICES}) WHERE date_of_pricing IS NOT NULL
GROUP BY ALL"""


def modal_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean modal price per market and product, with its 7-day trailing mean."""
    return reports.modal_price_trend(price_reports(spark, data_dir), 7)


MODAL_PRICE_TREND_SQL = f"""
WITH d AS (SELECT market_name, product_name, date_of_pricing,
                  sum(CAST(modal_price AS DOUBLE)) AS s, count(*) AS n
           FROM ({TYPED_PRICES})
           WHERE date_of_pricing IS NOT NULL AND modal_price IS NOT NULL
           GROUP BY ALL)
SELECT market_name, product_name, date_of_pricing, CAST(n AS BIGINT) AS daily_rows,
       round(s / n, 4) AS daily_mean_modal_price,
       round(sum(s) OVER w / sum(n) OVER w, 4) AS trailing_mean_modal_price
FROM d WINDOW w AS (PARTITION BY market_name, product_name ORDER BY date_of_pricing
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
