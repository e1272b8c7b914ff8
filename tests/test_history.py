import pytest

from agrolake.plans import history
from tests.oracle import assert_same, duck

CASES = [
    ("scd_type1_product", history.scd_type1_product, history.SCD_TYPE1_PRODUCT_SQL),
    ("scd_type2_product", history.scd_type2_product, history.SCD_TYPE2_PRODUCT_SQL),
    ("merge_upsert_prices", history.merge_upsert_prices, history.MERGE_UPSERT_PRICES_SQL),
    ("update_regroup_product", history.update_regroup_product,
     history.UPDATE_REGROUP_PRODUCT_SQL),
    ("add_column_evolve", history.add_column_evolve, history.ADD_COLUMN_EVOLVE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
