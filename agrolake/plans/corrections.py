"""Find and mend faulty prices: slipped digits, bad loads and several spellings of one name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions.parsing import type_price_rows, utc_date
from agrolake.plans import history
from agrolake.plans.history import BATCH, UPSERT_KEYS
from agrolake.plans.loads import Lakehouse, run_daily_batch
from agrolake.plans.sql_parts import TYPED_PRICES
from agrolake.session import new_work_dir
from agrolake.sources import files
from agrolake.sources.datasets import price_reports

OUTLIER_FACTOR = 2
FAULTY_DAYS = date(2024, 6, 1), date(2024, 6, 30)
SPELLED_COLUMNS = ["state_name", "market_name", "product_name", "variety"]


def outliers(typed: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Prices more than ``factor`` times above or below the median of their product and month.

    The median is taken over whole hundredths, so a price at exactly the limit is none. Each task reduces its rows
    to counts per distinct price first. Rows without a day, product or price have no usual price and are left out.

    The medians are stored before they are compared with the prices: Spark then sees that one row per product and month is
    small enough to broadcast, and leaves the prices where they are.
    """
    month = F.trunc("date_of_pricing", "month")
    rows = (typed.where("date_of_pricing IS NOT NULL AND product_name IS NOT NULL AND modal_price IS NOT NULL")
            .withColumn("month", month).withColumn("hundredths", (F.col("modal_price") * 100).cast("double")))
    usual = rows.groupBy("product_name", "month").agg(F.percentile("hundredths", F.lit(0.5)).alias("usual"))
    path = f"{new_work_dir(typed.sparkSession, 'outliers')}/usual_prices"
    files.write_parquet(usual, path)
    far = (F.col("hundredths") > F.col("usual") * factor) | (F.col("hundredths") * factor < F.col("usual"))
    return rows.join(files.read_parquet(typed.sparkSession, path, usual.schema), ["product_name", "month"]).where(far).select(
        "row_id", "date_of_pricing", "state_name", "market_name", "product_name", "modal_price",
        (F.col("usual") / 100).alias("usual_price"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed prices more than twice or less than half the product's median price of that month."""
    return outliers(type_price_rows(price_reports(spark, data_dir)))


PRICE_OUTLIERS_SQL = f"""
SELECT row_id, date_of_pricing, state_name, market_name, product_name, modal_price, usual / 100 AS usual_price
FROM (SELECT *, median(CAST(modal_price * 100 AS DOUBLE)) OVER (PARTITION BY product_name, date_trunc('month', date_of_pricing)) AS usual
      FROM ({TYPED_PRICES}) WHERE date_of_pricing IS NOT NULL AND product_name IS NOT NULL AND modal_price IS NOT NULL)
WHERE CAST(modal_price * 100 AS DOUBLE) > usual * 2 OR CAST(modal_price * 100 AS DOUBLE) * 2 < usual"""


def loaded_between(first: date, last: date) -> Column:
    """Whether a row was loaded on one of these UTC days, both included."""
    return utc_date(BATCH).between(F.lit(first), F.lit(last))


def withdraw_loads(spark: SparkSession, path: str, bronze: DataFrame, first: date, last: date) -> DataFrame:
    """Take the loads of some days out of the merged price table at ``path`` and report on their keys.

    Prices that they had replaced come back from ``bronze``, which keeps every load. Only the pricing days with a
    withdrawn price are written anew, and shown all at once; until then the table stays as it was. The result follows from
    bronze alone, so a repeated or interrupted withdrawal can be run again.
    """
    table = history.current_prices(spark, path)
    faulty = history.keyed_prices(bronze.where(loaded_between(first, last)))
    # A known, short list of days keeps the rows of all others from being moved.
    days = faulty.select(table.part).distinct().persist()
    days.count()
    others = history.keyed_prices(bronze.where(~loaded_between(first, last))).join(days, table.part, "left_semi")
    table.replace_parts(history.upsert_reduce(others.repartition(table.part)), days, together=True)
    withdrawn = faulty.groupBy(*UPSERT_KEYS).agg(F.max(BATCH).alias("withdrawn"))
    outcome = (F.when(F.col(BATCH).isNull(), "removed").when(F.col(BATCH) < F.col("withdrawn"), "restored").otherwise("kept"))
    current = table.read_parts(days).select(*UPSERT_KEYS, BATCH, "modal_price")
    days.unpersist()
    return (withdrawn.join(current, UPSERT_KEYS, "left")
            .select(*UPSERT_KEYS, outcome.alias("outcome"), BATCH, "modal_price"))


def withdraw_price_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each price that was loaded in June 2024, after those loads were taken back."""
    path = f"{new_work_dir(spark, 'withdraw_price_loads')}/prices_current"
    bronze = price_reports(spark, data_dir)
    history.upsert_prices(spark, path, bronze)
    return withdraw_loads(spark, path, bronze, *FAULTY_DAYS)


_WITHDRAWN_SQL = "CAST(timezone('UTC', source_file_load_date) AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"
WITHDRAW_PRICE_LOADS_SQL = f"""
SELECT date_of_pricing, row_id,
       CASE WHEN k.source_file_load_date IS NULL THEN 'removed' WHEN k.source_file_load_date < w.last THEN 'restored' ELSE 'kept' END AS outcome,
       k.source_file_load_date, k.modal_price
FROM (SELECT date_of_pricing, row_id, max(source_file_load_date) AS last FROM ({TYPED_PRICES})
      WHERE {_WITHDRAWN_SQL} AND date_of_pricing IS NOT NULL AND row_id IS NOT NULL GROUP BY ALL) w
LEFT JOIN ({history.MERGE_UPSERT_PRICES_SQL.replace("WHERE date_of_pricing", f"WHERE NOT ({_WITHDRAWN_SQL}) AND date_of_pricing")}) k
USING (date_of_pricing, row_id)"""


def name_spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each spelling in the given columns, the standard one of its name, and the rows that carry it.

    Spellings of one name differ only in case and in spaces at their ends. The most frequent is the standard; of several,
    the first in code-point order. Empty text is a name like any other.
    """
    names = F.explode(F.array(*[F.struct(F.lit(c).alias("name_column"), F.col(c).alias("spelling")) for c in columns]))
    counts = (rows.select(names.alias("n")).select("n.*").where("spelling IS NOT NULL")
              .groupBy("name_column", "spelling").agg(F.count("*").alias("price_rows"))
              .withColumn("name", F.lower(F.trim("spelling"))))
    standard = counts.groupBy("name_column", "name").agg(
        F.min(F.struct(-F.col("price_rows"), "spelling"))["spelling"].alias("standard_spelling"))
    return counts.join(standard, ["name_column", "name"]).select("name_column", "spelling", "standard_spelling", "price_rows")


def with_standard_names(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """The same rows and columns, each name in its standard spelling."""
    changed = spellings.where("spelling != standard_spelling")
    columns = rows.columns
    for column in SPELLED_COLUMNS:
        one = changed.where(F.col("name_column") == column).select(F.col("spelling").alias(column), "standard_spelling")
        rows = rows.join(one, column, "left").withColumn(column, F.coalesce("standard_spelling", column)).select(columns)
    return rows


def merge_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store how names are spelled and build silver, dimensions and fact on the standard spellings."""
    lake, bronze = Lakehouse(spark, new_work_dir(spark, "merge_name_spellings")), price_reports(spark, data_dir)
    path = f"{lake.root}/silver/name_spellings"
    name_spellings(bronze, SPELLED_COLUMNS).write.parquet(path)
    spellings = spark.read.parquet(path)
    run_daily_batch(lake, with_standard_names(bronze, spellings))
    return spellings


MERGE_NAME_SPELLINGS_SQL = f"""
SELECT name_column, spelling,
       first(spelling) OVER (PARTITION BY name_column, lower(trim(spelling, ' ')) ORDER BY price_rows DESC, spelling COLLATE "C") AS standard_spelling,
       price_rows
FROM ({" UNION ALL ".join(f"SELECT '{c}' AS name_column, {c} AS spelling, count(*) AS price_rows FROM price_reports WHERE {c} IS NOT NULL GROUP BY {c}"
                         for c in SPELLED_COLUMNS)})"""
