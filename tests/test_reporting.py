import pytest

from agrolake.plans import reporting
from tests.oracle import assert_same, duck

CASES = [
    ("arrivals_ranking", reporting.arrivals_ranking, reporting.ARRIVALS_RANKING_SQL),
    ("arrivals_ranking_tonnes", reporting.arrivals_ranking_tonnes,
     reporting.ARRIVALS_RANKING_TONNES_SQL),
    ("cast_error_report", reporting.cast_error_report, reporting.CAST_ERROR_REPORT_SQL),
    ("count_non_null_report", reporting.count_non_null_report,
     reporting.COUNT_NON_NULL_REPORT_SQL),
    ("distinct_price_rows", reporting.distinct_price_rows, reporting.DISTINCT_PRICE_ROWS_SQL),
    ("duplicate_price_rows", reporting.duplicate_price_rows,
     reporting.DUPLICATE_PRICE_ROWS_SQL),
    ("null_name_rows", reporting.null_name_rows, reporting.NULL_NAME_ROWS_SQL),
    ("dedup_by_key", reporting.dedup_by_key, reporting.DEDUP_BY_KEY_SQL),
    ("price_rule_violations", reporting.price_rule_violations,
     reporting.PRICE_RULE_VIOLATIONS_SQL),
    ("market_daily_arrivals", reporting.market_daily_arrivals,
     reporting.MARKET_DAILY_ARRIVALS_SQL),
    ("state_monthly_arrivals", reporting.state_monthly_arrivals,
     reporting.STATE_MONTHLY_ARRIVALS_SQL),
    ("product_price_range", reporting.product_price_range, reporting.PRODUCT_PRICE_RANGE_SQL),
    ("market_namesakes", reporting.market_namesakes, reporting.MARKET_NAMESAKES_SQL),
    ("product_group_conflicts", reporting.product_group_conflicts,
     reporting.PRODUCT_GROUP_CONFLICTS_SQL),
    ("late_price_rows", reporting.late_price_rows, reporting.LATE_PRICE_ROWS_SQL),
    ("pricing_calendar_parts", reporting.pricing_calendar_parts,
     reporting.PRICING_CALENDAR_PARTS_SQL),
    ("filter_high_arrivals", reporting.filter_high_arrivals,
     reporting.FILTER_HIGH_ARRIVALS_SQL),
    ("filter_boolean_prices", reporting.filter_boolean_prices,
     reporting.FILTER_BOOLEAN_PRICES_SQL),
    ("market_price_volatility", reporting.market_price_volatility,
     reporting.MARKET_PRICE_VOLATILITY_SQL),
    ("modal_price_trend", reporting.modal_price_trend, reporting.MODAL_PRICE_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_top_k_is_twenty_largest(spark, odd_dir):
    got = reporting.top_k_arrivals(spark, odd_dir).collect()
    want = duck(odd_dir).execute(reporting.TOP_K_ARRIVALS_SQL).fetchall()
    assert [r.arrival_rank for r in got] == list(range(1, len(want) + 1))
    assert [r.arrival_in_tonnes for r in got] == [w[2] for w in want]


def test_flagship_order_is_total_then_names(spark, odd_dir):
    rows = reporting.arrivals_ranking(spark, odd_dir).collect()
    totals = [r.total_arrivals_in_kilograms for r in rows]
    non_null = [t for t in totals if t is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert totals[len(non_null):] == [None] * (len(totals) - len(non_null))
