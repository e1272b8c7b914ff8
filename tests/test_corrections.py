"""Outliers, withdrawn loads, merged spellings and nearby markets: against reference SQL, and worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agrolake.operators import nearby
from agrolake.plans import corrections, history, markets
from agrolake.session import new_work_dir
from agrolake.sources.datasets import price_reports
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("job,sql", [
    (corrections.price_outliers, corrections.PRICE_OUTLIERS_SQL),
    (corrections.withdraw_price_loads, corrections.WITHDRAW_PRICE_LOADS_SQL),
    (corrections.merge_name_spellings, corrections.MERGE_NAME_SPELLINGS_SQL),
    (markets.nearby_market_prices, markets.NEARBY_MARKET_PRICES_SQL),
], ids=lambda value: getattr(value, "__name__", "sql"))
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_a_price_at_the_limit_is_no_outlier(spark):
    prices = [("Onion", 1, "0.10"), ("Onion", 2, "0.20"), ("Onion", 3, "0.30"), ("Onion", 4, "0.07"), ("Onion", 5, None), (None, 6, "9"),
              ("Onion", 40, "5.00")]
    rows = spark.createDataFrame([(i, dt.date(2024, 1, 1) + dt.timedelta(i), "s", "m", p, v) for p, i, v in prices],
                                 "row_id long, date_of_pricing date, state_name string, market_name string, product_name string, modal_price string")
    found = corrections.outliers(rows.withColumn("modal_price", F.col("modal_price").cast("decimal(36,2)"))).collect()
    assert [(r.row_id, round(r.usual_price, 9)) for r in found] == [(4, 0.15)]


def test_a_withdrawal_leaves_the_table_of_the_other_loads_and_can_be_repeated(spark, odd_dir):
    root, bronze = new_work_dir(spark, "withdrawal-test"), price_reports(spark, odd_dir)
    days = [r.day for r in bronze.select(F.to_date("source_file_load_date").alias("day")).distinct().orderBy("day").collect()]
    first, last = days[len(days) // 3], days[2 * len(days) // 3]
    history.upsert_prices(spark, f"{root}/all", bronze)
    history.upsert_prices(spark, f"{root}/others", bronze.where(~corrections.loaded_between(first, last)))
    others = spark_rows(history.current_prices(spark, f"{root}/others").read())
    reports = [spark_rows(corrections.withdraw_loads(spark, f"{root}/all", bronze, first, last)) for _ in range(2)]
    assert reports[0] == reports[1] and reports[0]
    assert spark_rows(history.current_prices(spark, f"{root}/all").read()) == others


def test_names_take_their_most_frequent_spelling(spark):
    rows = spark.createDataFrame([("Delhi", "ÉTA"), (" delhi", "éta"), ("Delhi", None), ("New  Delhi", ""), ("new Delhi", " ")], "a string, b string")
    found = {(r.name_column, r.spelling): (r.standard_spelling, r.price_rows) for r in corrections.name_spellings(rows, ["a", "b"]).collect()}
    assert found == {("a", "Delhi"): ("Delhi", 2), ("a", " delhi"): ("Delhi", 1), ("a", "New  Delhi"): ("New  Delhi", 1),
                     ("a", "new Delhi"): ("new Delhi", 1), ("b", "ÉTA"): ("ÉTA", 1), ("b", "éta"): ("ÉTA", 1), ("b", ""): ("", 1), ("b", " "): ("", 1)}


def test_markets_in_reach_also_meet_across_the_date_line(spark):
    places = [("s", "a", 0.0, 179.9), ("s", "b", 0.0, -179.9), ("s", "c", 0.0, 178.5), ("t", "a", 0.0, 179.9), ("s", "pole", 89.9, 0.0), ("s", "far side", 89.9, 180.0)]
    found = nearby.markets_in_reach(spark.createDataFrame(places, "state_name string, market_name string, latitude double, longitude double"), 100).collect()
    assert {(r.state_name + r.market_name, r.other_state + r.other_market, round(r.distance_km, 1)) for r in found} == {
        (a, b, d) for x, y, d in [("sa", "sb", 22.2), ("sa", "ta", 0.0), ("ta", "sb", 22.2), ("spole", "sfar side", 22.2)] for a, b in [(x, y), (y, x)]}
