"""Reports and models built on the loaded tables: against reference SQL, and on small rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from agrolake.operators import reports
from agrolake.plans import history, lakehouse_reports, streams
from agrolake.schemas import EVENT_SCHEMA
from agrolake.session import new_work_dir
from tests.oracle import assert_same, duck


def test_price_index_matches_reference_sql(spark, odd_dir):
    rounded = [F.round(c, 5).alias(c) for c in ("average_price", "price_index")]
    found = lakehouse_reports.monthly_price_index(spark, odd_dir)
    others = found.columns[:5]
    assert_same(found.select(*others, *rounded), duck(odd_dir), f"SELECT {', '.join(others)}, round(average_price, 5), "
                f"round(price_index, 5) FROM ({lakehouse_reports.MONTHLY_PRICE_INDEX_SQL})")


def test_price_index_compares_with_the_same_month_a_year_earlier(spark):
    """Product 1 has no prices in February 2023, so February 2024 has nothing to compare with."""
    days = {20230105: (2023, 1, 5), 20230120: (2023, 1, 20), 20240110: (2024, 1, 10), 20240210: (2024, 2, 10), 20250215: (2025, 2, 15)}
    calendar = spark.createDataFrame([(i, dt.date(*day)) for i, day in days.items()], "date_id int, calendar_date date")
    products = spark.createDataFrame([(1, "Onion", "Vegetables")], "product_id long, product_name string, productgroup_name string")
    rows = [(20230105, 1, 1, 100), (20230120, 1, 3, 200), (20240110, 1, 2, 350), (20240210, 1, 1, 80), (20250215, 1, 1, 100),
            (None, 1, 1, 9), (20240110, None, 1, 9), (20240110, 1, 0, 9), (20240110, 1, 1, None)]
    fact = spark.createDataFrame(rows, "date_id int, product_id long, arrival_in_tonnes int, modal_price int")
    fact = fact.select("date_id", "product_id", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("arrival_in_tonnes", "modal_price")])
    found = {(r.year, r.month): (float(r.total_arrival_in_tonnes), r.average_price, r.price_index)
             for r in reports.monthly_price_index(fact, products, calendar).collect()}
    assert found == {(2023, 1): (4, 175, None), (2024, 1): (2, 350, 200), (2024, 2): (1, 80, None), (2025, 2): (1, 100, 125)}


def test_groups_of_a_product_are_those_valid_when_it_was_loaded(spark):
    def day(number):
        return dt.datetime(2024, 1, number)
    versions = spark.createDataFrame(
        [("Onion", "Roots", day(1)), ("Onion", None, day(3)), ("Onion", "Vegetables", day(5)), ("Rice", "Cereals", day(1))],
        "product_name string, productgroup_name string, start_date timestamp")
    prices = spark.createDataFrame(
        [("Onion", day(1), 1), ("Onion", day(2), 2), ("Onion", day(3), 4), ("Onion", day(5), 8), ("Rice", day(4), 16), (None, day(4), 99),
         ("Rice", day(2), None)], "product_name string, source_file_load_date timestamp, tonnes int").select(
        "*", F.col("tonnes").cast("decimal(18,2)").alias("arrival_in_tonnes"))
    found = {r.productgroup_name: (r.tonnes_as_was, r.tonnes_as_is) for r in history.arrivals_by_group(prices, versions).collect()}
    assert found == {"Roots": (3, 0), None: (4, 0), "Vegetables": (8, 15), "Cereals": (16, 16)}


def test_the_board_is_the_same_whatever_arrives_when(spark):
    """Events of a made-up market: record 2 is corrected, record 3 has no usable price, record 1 is replayed."""
    def event(row, hour, price, version=1):
        return (1.0, dt.datetime(2024, 1, 1, hour), "M", 1.0, 1.0, price, None, "G", "P", row, "S", None, dt.datetime(2024, 2, version))
    rows = [event(1, 1, 10.0), event(2, 2, 20.0), event(2, 2, 25.0, 2), event(3, 3, float("nan")), event(4, 4, 40.0), event(1, 1, 10.0)]
    boards = []
    for order in ((rows,), (rows[4:], rows[2:4], rows[:3])):
        root = new_work_dir(spark, "board-test")
        board = streams.PriceBoard(spark, root)
        for batch in order:
            spark.createDataFrame(batch, EVENT_SCHEMA).write.mode("append").parquet(f"{root}/feed")
            shown = board.refresh(f"{root}/feed")
        boards.append([tuple(r) for r in shown.collect()])
    assert boards[0] == boards[1] == [("S", "M", "P", None, dt.datetime(2024, 1, 1, 4), 4, 40.0, 25.0)]
