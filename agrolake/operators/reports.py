"""Reporting aggregates over price rows.

All of them are ``groupBy`` aggregates that Spark computes partially on each
partition before the shuffle, so a market holding a large share of the rows
never lands whole in one task. Sorted outputs are ordered on a total key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrolake.functions.calendar import calendar_parts
from agrolake.functions.parsing import parse_decimal, parse_pricing_date, utc_date
from agrolake.schemas import TONNES_TYPE


def typed_tonnes():
    return parse_decimal("arrival_in_tonnes", TONNES_TYPE)


def arrivals_ranking(prices: DataFrame, in_kilograms: bool = True) -> DataFrame:
    """Total arrivals per state and product, largest first.

    Kilograms are tonnes times 1000; NULL tonnage is ignored and a group
    without any tonnage totals NULL (sorted last).
    """
    tonnes = typed_tonnes()
    if in_kilograms:
        measure = (tonnes * F.lit(1000)).cast("decimal(38,2)")
        name, out_type = "total_arrivals_in_kilograms", "decimal(38,2)"
    else:
        measure = tonnes
        name, out_type = "total_arrival_in_tonnes", "decimal(28,2)"
    return (prices.groupBy("state_name", "product_name")
            .agg(F.sum(measure).cast(out_type).alias(name))
            .orderBy(F.col(name).desc_nulls_last(),
                     F.col("state_name").asc_nulls_first(),
                     F.col("product_name").asc_nulls_first()))


def market_daily_arrivals(prices: DataFrame) -> DataFrame:
    """Rows and tonnage per state, market and valid pricing day."""
    return (prices.select("state_name", "market_name",
                          parse_pricing_date("date_of_pricing").alias("date_of_pricing"),
                          typed_tonnes().alias("t"))
            .where(F.col("date_of_pricing").isNotNull())
            .groupBy("state_name", "market_name", "date_of_pricing")
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.sum("t").cast("decimal(28,2)").alias("total_arrival_in_tonnes")))


def state_monthly_arrivals(prices: DataFrame) -> DataFrame:
    """Rows and tonnage per state, product group and month of the pricing day."""
    d = parse_pricing_date("date_of_pricing")
    return (prices.select("state_name", "productgroup_name", d.alias("d"),
                          typed_tonnes().alias("t"))
            .where(F.col("d").isNotNull())
            .groupBy("state_name", "productgroup_name",
                     F.year("d").alias("year"), F.month("d").alias("month"))
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.sum("t").cast("decimal(28,2)").alias("total_arrival_in_tonnes")))


def product_price_range(prices: DataFrame) -> DataFrame:
    """Lowest minimum, highest maximum and modal price and row count per product."""
    t = "decimal(36,2)"
    return (prices.groupBy("product_name")
            .agg(F.min(parse_decimal("minimum_price", t)).alias("lowest_minimum_price"),
                 F.max(parse_decimal("maximum_price", t)).alias("highest_maximum_price"),
                 F.max(parse_decimal("modal_price", t)).alias("highest_modal_price"),
                 F.count(F.lit(1)).alias("price_rows")))


def values_under_several(df: DataFrame, key_cols: list[str], value_col: str,
                         count_name: str, list_name: str) -> DataFrame:
    """Keys (non-NULL) seen with two or more distinct non-NULL values, listed sorted.

    Distinct pairs first: the per-key sets are then bounded by the number
    of distinct values, not by the key's row count.
    """
    pairs = (df.select(*key_cols, value_col)
             .where(F.col(value_col).isNotNull()
                    & F.col(key_cols[-1]).isNotNull())
             .distinct())
    return (pairs.groupBy(*key_cols)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.sort_array(F.collect_list(value_col)).alias(list_name))
            .where(F.col(count_name) >= 2))


def market_namesakes(prices: DataFrame) -> DataFrame:
    return values_under_several(prices, ["market_name"], "state_name",
                                "state_count", "states")


def product_group_conflicts(prices: DataFrame) -> DataFrame:
    return values_under_several(prices, ["source_file_load_date", "product_name"],
                                "productgroup_name", "group_count", "product_groups")


def late_price_rows(prices: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Rows loaded more than ``min_lag_days`` after their pricing day (UTC load day)."""
    d = parse_pricing_date("date_of_pricing")
    return (prices.select(
                F.when(F.col("row_id").rlike(r"^[+-]?[0-9]+$"),
                       F.col("row_id").try_cast("bigint")).alias("row_id"),
                d.alias("date_of_pricing"), "market_name", "product_name",
                "source_file_load_date",
                F.datediff(utc_date("source_file_load_date"), d).alias("lag_days"))
            .where(F.col("lag_days") > min_lag_days))


def pricing_calendar_parts(prices: DataFrame) -> DataFrame:
    """Calendar attributes of each distinct valid pricing day."""
    days = (prices.select(parse_pricing_date("date_of_pricing").alias("pricing_date"))
            .where(F.col("pricing_date").isNotNull()).distinct())
    return days.select("pricing_date", *calendar_parts(F.col("pricing_date")))


def busiest_value(df: DataFrame, col: str) -> DataFrame:
    """One row: the non-NULL value carried by most rows, ties to the smallest."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min_by(col, F.struct(-F.col("n"), F.col(col))).alias(col)))


def high_arrivals(prices: DataFrame, threshold: int = 100) -> DataFrame:
    """Product and typed tonnage of rows with tonnage strictly above ``threshold``."""
    return (prices.select("product_name", typed_tonnes().alias("arrival_in_tonnes"))
            .where(F.col("arrival_in_tonnes") > threshold))


def high_arrivals_in_busiest_state(prices: DataFrame, threshold: int = 100) -> DataFrame:
    """Rows above ``threshold`` tonnes in the busiest state, largest first.

    The busiest state is a one-row frame joined by broadcast, so the plan
    stays lazy and no value comes back to the driver.
    """
    state = busiest_value(prices, "state_name")
    rows = (prices.select("product_name", "state_name",
                          typed_tonnes().alias("arrival_in_tonnes"))
            .where(F.col("arrival_in_tonnes") > threshold))
    return (rows.join(F.broadcast(state), "state_name", "left_semi")
            .select("product_name", "state_name", "arrival_in_tonnes")
            .orderBy(F.col("arrival_in_tonnes").desc()))


def top_k_arrivals(prices: DataFrame, k: int = 20, threshold: int = 100) -> DataFrame:
    """The ``k`` largest arrivals above ``threshold`` in the busiest state, ranked."""
    top = (high_arrivals_in_busiest_state(prices, threshold)
           .orderBy(F.col("arrival_in_tonnes").desc(), F.col("product_name").asc_nulls_first())
           .limit(k))
    # The window runs over at most k rows.
    w = Window.orderBy(F.col("arrival_in_tonnes").desc(), F.col("product_name").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("arrival_rank"),
                      "product_name", "arrival_in_tonnes")


def typed_modal_rows(prices: DataFrame) -> DataFrame:
    """Market, product, valid pricing day and typed modal price of each row."""
    return prices.select("market_name", "product_name",
                         parse_pricing_date("date_of_pricing").alias("date_of_pricing"),
                         parse_decimal("modal_price", "decimal(36,2)").alias("modal_price"))


def market_price_volatility(prices: DataFrame) -> DataFrame:
    """Spread of modal prices per market, product and month of the pricing day.

    Rows without a valid day are left out; the spread statistics use the
    rows with a modal price. The standard deviation is the sample one
    (NULL below two prices), rounded to 4 places.
    """
    rows = typed_modal_rows(prices).where(F.col("date_of_pricing").isNotNull())
    return (rows.groupBy("market_name", "product_name",
                         F.year("date_of_pricing").alias("year"),
                         F.month("date_of_pricing").alias("month"))
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.count("modal_price").alias("priced_rows"),
                 F.min("modal_price").alias("lowest_modal_price"),
                 F.max("modal_price").alias("highest_modal_price"),
                 F.round(F.stddev_samp(F.col("modal_price").cast("double")), 4)
                 .alias("modal_price_stddev")))


def modal_price_trend(prices: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean modal price per market and product, with its trailing mean.

    Rows are first reduced to one per market, product and day (sum and
    count), so the window runs over at most one row per calendar day of a
    group, however many price rows a hot market carries. The trailing mean
    weighs every price row of the last ``days`` calendar days equally.
    """
    daily = (typed_modal_rows(prices)
             .where(F.col("date_of_pricing").isNotNull() & F.col("modal_price").isNotNull())
             .groupBy("market_name", "product_name", "date_of_pricing")
             .agg(F.sum(F.col("modal_price").cast("double")).alias("s"),
                  F.count(F.lit(1)).alias("n")))
    day_number = F.unix_date("date_of_pricing")
    w = (Window.partitionBy("market_name", "product_name").orderBy(day_number)
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "market_name", "product_name", "date_of_pricing",
        F.col("n").alias("daily_rows"),
        F.round(F.col("s") / F.col("n"), 4).alias("daily_mean_modal_price"),
        F.round(F.sum("s").over(w) / F.sum("n").over(w), 4).alias("trailing_mean_modal_price"))


def monthly_price_index(fact: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Average price per product and month, weighted by arrivals, and its index against the same month a year earlier.

    Facts without a day, product, price or positive arrival are left out. They are summed per product and day before the
    dimensions are joined, so a product sold everywhere reaches the joins as one row a day.
    """
    tonnes = F.col("arrival_in_tonnes")
    daily = (fact.where("date_id IS NOT NULL AND product_id IS NOT NULL AND modal_price IS NOT NULL AND arrival_in_tonnes > 0")
             .groupBy("product_id", "date_id").agg(
                 F.sum(tonnes).cast("decimal(28,2)").alias("tonnes"),
                 F.sum(F.col("modal_price").cast("double") * tonnes.cast("double")).alias("value")))
    names = ["productgroup_name", "product_name"]
    months = (daily.join(calendar.select("date_id", "calendar_date"), "date_id")
              .join(products.select("product_id", *names), "product_id")
              .groupBy(*names, F.year("calendar_date").alias("year"), F.month("calendar_date").alias("month"))
              .agg(F.sum("tonnes").cast("decimal(28,2)").alias("total_arrival_in_tonnes"), F.sum("value").alias("value"))
              .select("*", (F.col("value") / F.col("total_arrival_in_tonnes").cast("double")).alias("average_price")))
    # A year later, this month's average is the one to compare with.
    earlier = months.select(*names, (F.col("year") + 1).alias("year"), "month", F.col("average_price").alias("base"))
    return months.join(earlier, [*names, "year", "month"], "left").select(
        *names, "year", "month", "total_arrival_in_tonnes", "average_price",
        F.try_divide(100 * F.col("average_price"), "base").alias("price_index"))
