import pytest

from agrolake.plans import loads
from tests.oracle import assert_same, duck

CASES = [
    ("bronze_to_silver", loads.bronze_to_silver, loads.BRONZE_TO_SILVER_SQL),
    ("next_file_date", loads.next_file_date, loads.NEXT_FILE_DATE_SQL),
    ("incremental_slice", loads.incremental_slice, loads.INCREMENTAL_SLICE_SQL),
    ("record_run", loads.record_run, loads.RECORD_RUN_SQL),
    ("load_reconciliation", loads.load_reconciliation, loads.LOAD_RECONCILIATION_SQL),
    ("ingest_daily_prices", loads.ingest_daily_prices, loads.INGEST_DAILY_PRICES_SQL),
    ("dim_state", loads.dim_state, loads.DIM_STATE_SQL),
    ("dim_market", loads.dim_market, loads.DIM_MARKET_SQL),
    ("dim_variety", loads.dim_variety, loads.DIM_VARIETY_SQL),
    ("dim_product", loads.dim_product, loads.DIM_PRODUCT_SQL),
    ("dim_date", loads.dim_date, loads.DIM_DATE_SQL),
    ("dim_market_incremental", loads.dim_market_incremental,
     loads.DIM_MARKET_INCREMENTAL_SQL),
    ("fact_load", loads.fact_load, loads.FACT_LOAD_SQL),
    ("daily_batch_star_schema", loads.daily_batch_star_schema,
     loads.DAILY_BATCH_STAR_SCHEMA_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
