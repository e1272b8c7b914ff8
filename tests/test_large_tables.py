"""Properties that keep jobs within a task's memory and disk on large tables."""

import glob
import gzip
import math
import random

import pyarrow as pa
import pytest

from agrolake.operators import merge, nearby, quality
from agrolake.plans import corrections, exports
from agrolake.sources import http
from agrolake.sources.versions import VersionedTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _moved_once(df) -> bool:
    """Whether rows only move before anything is reduced."""
    return _plan(df).count("Exchange hashpartitioning") == 1 and "ENSURE_REQUIREMENTS" not in _plan(df)


def test_distinct_rows_meet_before_they_are_compared(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (1, "a ")], "id int, name string")
    found = quality.distinct_rows(rows)
    assert _moved_once(found)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a "), (1, "a"), (None, "a")]


def test_duplicate_rows_meet_before_they_are_counted(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (1, "a ")], "id int, name string")
    found = quality.duplicate_rows(rows)
    assert _moved_once(found)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", 2), (None, "a", 2)]


def test_rows_of_a_key_meet_before_the_first_is_chosen(spark):
    rows = spark.createDataFrame([(1, 5, "late"), (1, 4, "b"), (1, 4, "a"), (None, 1, "x")], "id int, loaded int, name string")
    found = quality.first_loaded_per_key(rows, ["id"], load_col="loaded")
    assert _moved_once(found)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 4, "a"), (None, 1, "x")]


def test_best_offers_in_reach_equal_a_comparison_of_all_pairs():
    chance = random.Random(3)
    places = [("s", f"m{i:04}", chance.uniform(10, 20), chance.uniform(70, 80), chance.randrange(1, 40)) for i in range(700)]
    places += [("s", "far", -60.0, 0.0, 50), ("t", "m0000", *places[0][2:])]
    columns = list(zip(*places))
    offers = pa.table({"state_name": columns[0], "market_name": columns[1], "latitude": columns[2], "longitude": columns[3],
                       "average_price": pa.array(columns[4]).cast(pa.decimal128(36, 2)), "has_neighbours": [True] * len(places),
                       "product_name": ["p"] * len(places), "date_of_pricing": [0] * len(places)})

    def apart(a, b):
        p, q, r, s = map(math.radians, (*a[2:4], *b[2:4]))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    found = {(r["state_name"], r["market_name"]): r for r in nearby.best_in_reach(offers, 100.0).to_pylist()}
    assert len(found) == len(places)
    for one in places:
        reached = [(-b[4], apart(one, b), b[0], b[1]) for b in places if b[:2] != one[:2] and apart(one, b) <= 100]
        row = found[one[:2]]
        if reached:
            price, km, state, market = min(reached)
            assert (row["best_state_name"], row["best_market_name"], row["best_price"]) == (state, market, -price)
            assert row["distance_km"] == pytest.approx(km, abs=1e-6)
        else:
            assert row["best_market_name"] is row["best_price"] is row["distance_km"] is None


def test_prices_of_a_day_stay_in_their_task_to_find_the_best_nearby(spark):
    """Made-up prices: a repeated row, a null name, a market without a place and one alone in its reach."""
    prices = spark.createDataFrame(
        [("s", "a", "Onion", 0, "10"), ("s", "a", "Onion", 0, "10"), ("s", "a", "Onion", 0, "10.02"), ("s", "b", "Onion", 0, "7"), ("s", "far", "Onion", 0, "90"),
         ("s", "b", "Onion", 1, "8"), ("s", "unknown", "Onion", 0, "99"), (None, "a", "Onion", 0, "99")],
        "state_name string, market_name string, product_name string, day int, price string").selectExpr(
        "state_name", "market_name", "product_name", "date_add(date'2024-01-01', day) AS date_of_pricing", "CAST(price AS decimal(36,2)) AS modal_price")
    markets = spark.createDataFrame([("s", "a", 10.0, 70.0), ("s", "b", 10.0, 70.1), ("s", "far", 50.0, 0.0)],
                                    "state_name string, market_name string, latitude double, longitude double")
    found = nearby.best_nearby_prices(prices.repartition("date_of_pricing"), markets)
    assert _moved_once(found)
    assert sorted((r.market_name, r.date_of_pricing.day, str(r.average_price), r.best_market_name, r.best_price and str(r.best_price)) for r in found.collect()) == [
        ("a", 1, "10.01", "b", "7.00"), ("b", 1, "7.00", "a", "10.01"), ("b", 2, "8.00", None, None), ("far", 1, "90.00", None, None)]
    nowhere = nearby.best_nearby_prices(prices, markets.where("false"))
    assert nowhere.count() == 0


def test_prices_stay_where_they_are_to_be_compared_with_the_usual_price(spark):
    """Made-up prices: a repeated outlier, an empty name, and rows without a day, product or price."""
    rows = [(1, "2024-01-01", "Onion", "10"), (2, "2024-01-02", "Onion", "10"), (3, "2024-01-31", "Onion", "11"), (4, "2024-01-31", "Onion", "100"),
            (4, "2024-01-31", "Onion", "100"), (5, "2024-02-01", "Onion", "100"), (6, "2024-01-01", "", "1"), (7, "2024-01-01", "", "9"),
            (8, None, "Onion", "900"), (9, "2024-01-01", None, "900"), (10, "2024-01-01", "Onion", None)]
    typed = spark.createDataFrame(rows, "row_id long, day string, product_name string, price string").selectExpr(
        "row_id", "CAST(day AS date) AS date_of_pricing", "'s' AS state_name", "'m' AS market_name", "product_name", "CAST(price AS decimal(36,2)) AS modal_price")
    found = corrections.outliers(typed)
    assert "Exchange hashpartitioning" not in _plan(found)
    assert sorted((r.row_id, r.usual_price) for r in found.collect()) == [(4, 11.0), (4, 11.0), (6, 5.0)]
    assert corrections.outliers(typed.where("false")).count() == 0


def test_a_merge_moves_rows_once(spark, tmp_path, monkeypatch):
    plans, changes = [], spark.createDataFrame([(1, 1, 5), (1, 1, 7), (2, 1, 3)], "day int, id int, price int")
    table = VersionedTable(spark, f"{tmp_path}/prices", changes.schema, part="day")
    replace = table.replace_parts
    monkeypatch.setattr(table, "replace_parts", lambda rows, *rest, **named: (plans.append(_plan(rows)), replace(rows, *rest, **named)))
    merge.merge_parts(table, changes, ["day", "id"], lambda rows, keys: rows.groupBy(*keys).agg({"price": "max"}).toDF("day", "id", "price"))
    assert plans[0].count("Exchange") == 1
    assert sorted(map(tuple, table.read().collect())) == [(1, 1, 7), (2, 1, 3)]


def test_text_copies_are_compressed(spark, tmp_path):
    rows = spark.createDataFrame([("a", ""), (None, "line\nbreak")], "a string, b string")
    paths = exports.export_copies(spark, rows, str(tmp_path))
    for fmt in ("csv", "json"):
        assert any(gzip.open(f).read() for f in glob.glob(f"{paths[fmt]}/part-*.gz"))
        assert sorted(map(str, exports.read_copy(spark, fmt, paths[fmt], rows.schema).collect())) == sorted(map(str, rows.collect()))


def test_web_files_are_spread_over_tasks(spark, tmp_path):
    for i in range(6):
        (tmp_path / f"{i}.csv").write_text(f'a,b\n{i},""\n')
    urls = spark.createDataFrame([(f"file://{tmp_path}/{i}.csv",) for i in range(6)], "url string")
    found = http.scan_http_csv(urls, "url", ["a", "b"])
    assert found.rdd.getNumPartitions() == 6
    assert sorted((r.a, r.b) for r in found.collect()) == [(str(i), "") for i in range(6)]
