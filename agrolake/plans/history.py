"""Slowly changing product dimensions, keyed upserts and in-place table changes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions.parsing import DEFAULT_NOW, timestamp_literal, type_price_rows
from agrolake.operators import dimensions, merge, runlog
from agrolake.operators.runlog import SCD1_PROCESS, SCD2_PROCESS
from agrolake.plans.loads import silver_rows
from agrolake.plans.sql_parts import NOW_SQL, TYPED_PRICES
from agrolake.schemas import RUN_LOG_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from agrolake.session import new_work_dir
from agrolake.sources import tables
from agrolake.sources.datasets import price_reports
from agrolake.sources.versions import VersionedTable

BATCH = "source_file_load_date"
REGROUP_NOW = datetime(2026, 3, 2, tzinfo=timezone.utc)


def product_groups_per_batch(prices: DataFrame) -> DataFrame:
    """Each load batch's group for each product name (the majority group)."""
    return dimensions.batch_attribute(prices, "product_name", "productgroup_name", BATCH)


class ProductHistory:
    """A slowly changing product dimension that is kept by one loading process.

    Each run folds the batches loaded since the last one into the stored dimension, all at once, and logs each batch. The
    dimension's own versions are named after the greatest load time they hold, so a run that stopped between the data and
    the log applies nothing twice; the next run logs what is missing.
    """

    def __init__(self, spark: SparkSession, root: str, process: str, fold: Callable[..., DataFrame], schema: str):
        self.spark, self.process, self.fold = spark, process, fold
        self.table = VersionedTable(spark, f"{root}/dim_product", spark.createDataFrame([], schema).schema)
        self.log_path = f"{root}/run_log"

    def run(self, prices: DataFrame) -> DataFrame:
        applied = self.table.log().agg(F.max(F.col("change").cast("long"))).first()[0]
        mark = runlog.EPOCH_MICROS if applied is None else applied
        batch = runlog.incremental_slice(prices, mark)
        until = batch.agg(F.max(F.unix_micros(BATCH))).first()[0]
        if until is not None:
            # The first load has nothing stored to compare with.
            stored = None if applied is None else self.table.read()
            self.table.replace(self.fold(product_groups_per_batch(batch), "product_name", "productgroup_name", "product_id",
                                         BATCH, stored), change=str(until))
        self._log_batches(prices, until or mark)
        return self.table.read()

    def _log_batches(self, prices: DataFrame, until: int) -> None:
        """One ``Completed`` row per load batch applied and not yet logged."""
        log = tables.read_or_empty(self.spark, self.log_path, RUN_LOG_SCHEMA)
        logged = runlog.high_water_mark_micros(log, self.process)
        batches = runlog.incremental_slice(prices, logged).where(F.col(BATCH) <= runlog.micros_literal(until)).select(
            F.col(BATCH).alias("processed_table_datetime")).distinct()
        runlog.append_log(batches.select(
            F.lit(self.process).alias("process_name"),
            F.lit(None).cast("date").alias("processed_file_table_date"),
            F.lit(runlog.COMPLETED).alias("process_status"),
            "processed_table_datetime"), self.log_path)


def current_products(spark: SparkSession, root: str) -> ProductHistory:
    """Type 1: one row per product name, with its latest group."""
    return ProductHistory(spark, root, SCD1_PROCESS, dimensions.scd_type1_history, (
        "product_name string, productgroup_name string, product_id bigint, lakehouse_inserted_date timestamp, "
        "lakehouse_updated_date timestamp"))


def product_versions(spark: SparkSession, root: str) -> ProductHistory:
    """Type 2: one row per product name and group it had, with the time it was valid."""
    return ProductHistory(spark, root, SCD2_PROCESS, dimensions.scd_type2_history, (
        "product_name string, productgroup_name string, product_id bigint, start_date timestamp, end_date timestamp, "
        "lakehouse_inserted_date timestamp, lakehouse_updated_date timestamp"))


def scd_type1_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current group of each product name after every load batch, in order."""
    return current_products(spark, new_work_dir(spark, "scd_type1_product")).run(price_reports(spark, data_dir))


_BATCH_GROUPS_SQL = """
WITH c AS (SELECT source_file_load_date AS b, product_name, productgroup_name, count(*) AS n
           FROM price_reports WHERE product_name IS NOT NULL GROUP BY ALL),
g AS (SELECT b, product_name, productgroup_name FROM (
        SELECT *, row_number() OVER (PARTITION BY b, product_name
          ORDER BY productgroup_name IS NULL, n DESC, productgroup_name COLLATE "C") AS rn
        FROM c) WHERE rn = 1),
s AS (SELECT *, lag(productgroup_name) OVER w AS prev, lag(b) OVER w AS prev_b
      FROM g WINDOW w AS (PARTITION BY product_name ORDER BY b)),
ch AS (SELECT *, prev_b IS NULL OR productgroup_name IS DISTINCT FROM prev AS changed FROM s)"""

SCD_TYPE1_PRODUCT_SQL = _BATCH_GROUPS_SQL + """,
f AS (SELECT product_name, min(b) AS ins, arg_max(productgroup_name, b) AS grp,
             max(CASE WHEN changed THEN b END) AS upd
      FROM ch GROUP BY product_name)
SELECT product_name, grp AS productgroup_name,
       CAST(row_number() OVER (ORDER BY ins, product_name COLLATE "C") AS BIGINT) AS product_id,
       ins AS lakehouse_inserted_date, upd AS lakehouse_updated_date
FROM f"""


def scd_type2_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of each product name's group as versions with validity."""
    return product_versions(spark, new_work_dir(spark, "scd_type2_product")).run(price_reports(spark, data_dir))


SCD_TYPE2_PRODUCT_SQL = _BATCH_GROUPS_SQL + """,
v AS (SELECT product_name, productgroup_name, b AS start_date,
             lead(b) OVER (PARTITION BY product_name ORDER BY b) AS end_date
      FROM ch WHERE changed)
SELECT product_name, productgroup_name,
       CAST(row_number() OVER (ORDER BY start_date, product_name COLLATE "C") AS BIGINT)
         AS product_id,
       start_date, end_date, start_date AS lakehouse_inserted_date,
       coalesce(end_date, start_date) AS lakehouse_updated_date
FROM v"""


def arrivals_by_group(prices: DataFrame, versions: DataFrame) -> DataFrame:
    """Arrivals per product group as it was when the prices were loaded, and as it is today.

    Prices are first summed per product and load. Sorted by time among the versions, each sum then takes the group of the
    last version before it, so versions are never paired with prices.
    """
    loads = prices.where("product_name IS NOT NULL").groupBy("product_name", F.col(BATCH).alias("at")).agg(
        F.coalesce(F.sum("arrival_in_tonnes"), F.lit(0)).cast("decimal(28,2)").alias("tonnes"))
    opened = versions.select("product_name", F.col("start_date").alias("at"), F.struct("productgroup_name").alias("version"))
    # A version is valid from its start on: at equal times it comes first.
    past = Window.partitionBy("product_name").orderBy("at", F.col("version").isNull())
    rows = loads.unionByName(opened, allowMissingColumns=True).select(
        "tonnes", F.last("version", ignorenulls=True).over(past).alias("was"),
        F.last("version", ignorenulls=True).over(past.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("now"))
    none = F.lit(0).cast("decimal(28,2)")
    sides = F.explode(F.array(F.struct(F.col("was").alias("version"), F.col("tonnes").alias("was"), none.alias("now")),
                              F.struct(F.col("now").alias("version"), none.alias("was"), F.col("tonnes").alias("now"))))
    return (rows.where("tonnes IS NOT NULL").select(sides.alias("side"))
            .groupBy(F.col("side.version.productgroup_name").alias("productgroup_name"))
            .agg(F.sum("side.was").cast("decimal(28,2)").alias("tonnes_as_was"),
                 F.sum("side.now").cast("decimal(28,2)").alias("tonnes_as_is")))


def regrouped_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per product group under the groups valid at load time and under today's."""
    return arrivals_by_group(type_price_rows(price_reports(spark, data_dir)), scd_type2_product(spark, data_dir))


REGROUPED_ARRIVALS_SQL = f"""
WITH v AS ({SCD_TYPE2_PRODUCT_SQL}),
p AS (SELECT w.productgroup_name AS was, o.productgroup_name AS now, coalesce(arrival_in_tonnes, 0) AS tonnes
      FROM ({TYPED_PRICES}) t
      JOIN v w ON w.product_name = t.product_name AND w.start_date <= t.source_file_load_date
        AND (w.end_date IS NULL OR w.end_date > t.source_file_load_date)
      JOIN v o ON o.product_name = t.product_name AND o.end_date IS NULL)
SELECT productgroup_name, CAST(sum(was) AS DECIMAL(28,2)) AS tonnes_as_was, CAST(sum(now) AS DECIMAL(28,2)) AS tonnes_as_is
FROM (SELECT was AS productgroup_name, tonnes AS was, 0 AS now FROM p
      UNION ALL SELECT now, 0, tonnes FROM p)
GROUP BY productgroup_name"""

UPSERT_KEYS = ["date_of_pricing", "row_id"]


def upsert_reduce(rows: DataFrame, group_keys: list[str] = UPSERT_KEYS) -> DataFrame:
    """Latest load wins; within a load the greatest prices; first insert kept."""
    order = [F.col(c) for c in (BATCH, "modal_price", "maximum_price", "minimum_price",
                                 "arrival_in_tonnes")]
    extra = [k for k in group_keys if k not in SILVER_COLUMNS]
    return merge.latest_per_key(
        rows.drop("lakehouse_updated_date"), group_keys, order,
        [F.min("lakehouse_inserted_date").alias("lakehouse_inserted_date")]
    ).withColumn("lakehouse_updated_date", F.col(BATCH)).select(*SILVER_COLUMNS, *extra)


def current_prices(spark: SparkSession, path: str) -> VersionedTable:
    """The merged price table at ``path``: one row per pricing day and record number, one part per day."""
    return VersionedTable(spark, path, SILVER_SCHEMA, part="date_of_pricing")


def keyed_prices(batch: DataFrame) -> DataFrame:
    """Typed price rows with both parts of their key, as the merged table holds them."""
    return (silver_rows(batch, DEFAULT_NOW)
            .where(F.col("date_of_pricing").isNotNull() & F.col("row_id").isNotNull())
            .withColumn("lakehouse_inserted_date", F.col(BATCH))
            .withColumn("lakehouse_updated_date", F.col(BATCH)))


def upsert_prices(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert typed price rows; keys with a NULL part are left out."""
    merge.merge_parts(current_prices(spark, path), keyed_prices(batch), UPSERT_KEYS, upsert_reduce)


def merge_upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pricing day and record number, the latest load winning."""
    path = f"{new_work_dir(spark, 'merge_upsert_prices')}/prices_current"
    upsert_prices(spark, path, price_reports(spark, data_dir))
    return current_prices(spark, path).read()


MERGE_UPSERT_PRICES_SQL = f"""
SELECT date_of_pricing, row_id, state_name, market_name, productgroup_name, product_name,
       variety, origin, arrival_in_tonnes, minimum_price, maximum_price, modal_price,
       source_file_load_date, ins AS lakehouse_inserted_date,
       source_file_load_date AS lakehouse_updated_date
FROM (SELECT *, min(source_file_load_date) OVER k AS ins,
             row_number() OVER (k ORDER BY source_file_load_date DESC,
               modal_price DESC NULLS LAST, maximum_price DESC NULLS LAST,
               minimum_price DESC NULLS LAST, arrival_in_tonnes DESC NULLS LAST,
               state_name COLLATE "C" DESC NULLS LAST, market_name COLLATE "C" DESC NULLS LAST,
               productgroup_name COLLATE "C" DESC NULLS LAST,
               product_name COLLATE "C" DESC NULLS LAST, variety COLLATE "C" DESC NULLS LAST,
               origin COLLATE "C" DESC NULLS LAST) AS rn
      FROM ({TYPED_PRICES}) WHERE date_of_pricing IS NOT NULL AND row_id IS NOT NULL
      WINDOW k AS (PARTITION BY date_of_pricing, row_id))
WHERE rn = 1"""


def update_regroup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the group of every silver row of 'Onion' to 'Vegetables', in place."""
    path = f"{new_work_dir(spark, 'update_regroup_product')}/silver"
    silver = tables.replace_table(spark, silver_rows(price_reports(spark, data_dir), DEFAULT_NOW), path)
    regrouped = merge.update_where(
        silver,
        {"productgroup_name": F.lit("Vegetables"),
         "lakehouse_updated_date": timestamp_literal(REGROUP_NOW)},
        F.col("product_name") == "Onion")
    return tables.replace_table(spark, regrouped, path, change="onion-to-vegetables")


UPDATE_REGROUP_PRODUCT_SQL = f"""
SELECT date_of_pricing, row_id, state_name, market_name,
       CASE WHEN product_name = 'Onion' THEN 'Vegetables' ELSE productgroup_name END
         AS productgroup_name,
       product_name, variety, origin, arrival_in_tonnes, minimum_price, maximum_price,
       modal_price, source_file_load_date, {NOW_SQL} AS lakehouse_inserted_date,
       CASE WHEN product_name = 'Onion' THEN TIMESTAMPTZ '2026-03-02 00:00:00+00'
            ELSE {NOW_SQL} END AS lakehouse_updated_date
FROM ({TYPED_PRICES})"""


def add_column(spark: SparkSession, table: str, column: str, dtype: str) -> None:
    """Add a nullable column to a table's schema; stored files are not rewritten."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {dtype})")


def add_column_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver gains a NULL ``market_id`` column without a rewrite."""
    work = new_work_dir(spark, "add_column_evolve")
    path = f"{work}/silver"
    silver_rows(price_reports(spark, data_dir), DEFAULT_NOW).write.parquet(path)
    table = f"silver_prices_{work.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    add_column(spark, table, "market_id", "bigint")
    evolved = spark.table(table).schema
    spark.sql(f"DROP TABLE {table}")
    return spark.read.schema(evolved).parquet(path)


ADD_COLUMN_EVOLVE_SQL = f"""
SELECT date_of_pricing, row_id, state_name, market_name, productgroup_name, product_name,
       variety, origin, arrival_in_tonnes, minimum_price, maximum_price, modal_price,
       source_file_load_date, {NOW_SQL} AS lakehouse_inserted_date,
       {NOW_SQL} AS lakehouse_updated_date, CAST(NULL AS BIGINT) AS market_id
FROM ({TYPED_PRICES})"""
