import uuid

from agrolake.plans import loads
from agrolake.session import new_work_dir
from agrolake.sources import catalog
from agrolake.sources.datasets import price_reports


def test_lakehouse_tables_answer_sql_with_bound_values(spark, odd_dir):
    lake = loads.Lakehouse(spark, new_work_dir(spark, "catalog-test"))
    loads.run_daily_batch(lake, price_reports(spark, odd_dir))
    prefix = f"t{uuid.uuid4().hex[:6]}_"
    made = catalog.register_lakehouse(spark, lake, prefix)
    assert f"{prefix}gold.fact_prices" in made and f"{prefix}silver.prices" in made
    counted = spark.sql(
        f"SELECT count(*) FROM {prefix}gold.fact_prices f "
        f"JOIN {prefix}gold.dim_market m ON f.market_id = m.market_id "
        f"WHERE m.market_name = :market",
        args={"market": "Imnagar"}).first()[0]
    direct = (price_reports(spark, odd_dir).where("market_name = 'Imnagar'").count())
    assert counted == direct > 0
    # Registering again keeps the existing declarations.
    assert catalog.register_lakehouse(spark, lake, prefix) == made
