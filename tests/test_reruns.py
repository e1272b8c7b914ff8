"""Reruns, retries after a failure, replays and batch-order laws."""

import os
from collections import Counter

from pyspark.sql import functions as F

from agrolake.operators import dimensions, merge, runlog
from agrolake.plans import history, loads
from agrolake.schemas import RUN_LOG_SCHEMA
from agrolake.session import new_work_dir
from agrolake.sources import tables
from agrolake.sources.datasets import price_reports
from agrolake.sources.versions import VERSION, VersionedTable
from agrolake.streaming import events
from tests.oracle import spark_rows


def _first_batches(spark, data_dir, n):
    prices = price_reports(spark, data_dir)
    cut = (prices.select("source_file_load_date").distinct()
           .orderBy("source_file_load_date").limit(n)
           .agg(F.max("source_file_load_date")).first()[0])
    return prices.where(F.col("source_file_load_date") <= F.lit(cut))


def test_daily_batch_rerun_adds_nothing(spark, odd_dir):
    lake = loads.Lakehouse(spark, new_work_dir(spark, "rerun-test"))
    bronze = price_reports(spark, odd_dir)
    loads.run_daily_batch(lake, bronze)
    before = {"silver": lake.read_silver().count(), "fact": lake.read_fact().count(),
              "log": lake.read_log().count(),
              **{d: lake.read_dim(d).count() for d in loads.DIMENSIONS}}
    loads.run_daily_batch(lake, bronze)
    after = {"silver": lake.read_silver().count(), "fact": lake.read_fact().count(),
             "log": lake.read_log().count(),
             **{d: lake.read_dim(d).count() for d in loads.DIMENSIONS}}
    assert before == after
    assert before["silver"] == before["fact"] == bronze.count()


def test_retry_after_failed_log_write_leaves_no_duplicates(spark, odd_dir):
    lake = loads.Lakehouse(spark, new_work_dir(spark, "retry-test"))
    bronze = price_reports(spark, odd_dir)
    mark = runlog.high_water_mark_micros(lake.read_log(), runlog.SILVER_PROCESS)
    # The data write of a run that then died before logging.
    tables.append_run(loads.silver_rows(bronze, loads.DEFAULT_NOW), lake.silver, mark)
    assert lake.read_log().count() == 0
    loads.load_silver(lake, bronze)
    assert lake.read_silver().count() == bronze.count()
    assert lake.read_log().count() == 1


def test_two_incremental_silver_runs_equal_one(spark, odd_dir):
    bronze = price_reports(spark, odd_dir)
    early = _first_batches(spark, odd_dir, 200)
    split = loads.Lakehouse(spark, new_work_dir(spark, "split-test"))
    loads.load_silver(split, early)
    loads.load_silver(split, bronze)
    whole = loads.Lakehouse(spark, new_work_dir(spark, "whole-test"))
    loads.load_silver(whole, bronze)
    assert spark_rows(split.read_silver()) == spark_rows(whole.read_silver())
    assert split.read_log().count() == 2


def test_upserts_batch_by_batch_equal_all_at_once_and_replays_change_nothing(spark, odd_dir):
    prices = _first_batches(spark, odd_dir, 40)
    batches = sorted(r[0] for r in prices.select("source_file_load_date").distinct().collect())
    stepwise = f"{new_work_dir(spark, 'upsert-steps')}/t"
    for i, b in enumerate(batches[:6]):
        history.upsert_prices(spark, stepwise, prices.where(F.col("source_file_load_date") == b))
    rest = prices.where(F.col("source_file_load_date") > F.lit(batches[5]))
    history.upsert_prices(spark, stepwise, rest)
    history.upsert_prices(spark, stepwise, rest)
    at_once = f"{new_work_dir(spark, 'upsert-once')}/t"
    history.upsert_prices(spark, at_once, prices)
    cols = history.SILVER_COLUMNS
    assert spark_rows(history.current_prices(spark, stepwise).read().select(cols)) == \
        spark_rows(history.current_prices(spark, at_once).read().select(cols))


def test_a_table_keeps_its_bucket_count(spark, odd_dir):
    changes = spark.read.parquet(f"{odd_dir}/price_events.parquet").where(
        "datetime_of_pricing IS NOT NULL AND row_id IS NOT NULL AND source_stream_load_datetime IS NOT NULL")
    path = f"{new_work_dir(spark, 'bucket-test')}/t"
    merge.merge_into(spark, path, changes, events.EVENT_KEYS, events.changes_reduce)
    count = merge.stored_buckets(spark, path)
    rows = events.read_target(spark, path).count()
    # A later merge asking for another count still uses the table's own.
    merge.merge_into(spark, path, changes, events.EVENT_KEYS, events.changes_reduce, buckets=count + 5)
    assert merge.stored_buckets(spark, path) == count
    assert events.read_target(spark, path).count() == rows
    expected = spark_rows(events.read_target(spark, path))
    # A finished staging copy whose publish never ran: the next merge publishes it first.
    spark.read.parquet(path).write.mode("overwrite").partitionBy(merge.bucket_column(count)).parquet(f"{path}.staging")
    merge.merge_into(spark, path, changes.limit(0), events.EVENT_KEYS, events.changes_reduce)
    assert spark_rows(events.read_target(spark, path)) == expected


def test_a_day_of_prices_leaves_the_files_of_other_days_alone(spark, odd_dir):
    prices = _first_batches(spark, odd_dir, 20)
    table = history.current_prices(spark, f"{new_work_dir(spark, 'day-merge')}/t")
    history.upsert_prices(spark, table.path, prices)
    before = set(table.read().inputFiles())
    day = table.read().agg(F.min("date_of_pricing")).first()[0]
    history.upsert_prices(spark, table.path, prices.where(F.col("date_of_pricing") == f"{day:%d/%m/%Y}"))
    after = set(table.read().inputFiles())
    assert len(before - after) == 1 and f"date_of_pricing={day}" in min(before - after)


def test_product_history_in_two_runs_equals_one_and_logs_each_batch_once(spark, odd_dir):
    prices = price_reports(spark, odd_dir)
    for kind in (history.current_products, history.product_versions):
        split = kind(spark, new_work_dir(spark, "split-history"))
        split.run(_first_batches(spark, odd_dir, 150))
        split.run(_first_batches(spark, odd_dir, 151))
        # A run that stopped before it logged: the next one logs its batches and applies nothing twice.
        logged = split.log_path
        split.log_path = f"{logged}-stopped"
        split.run(prices)
        split.log_path = logged
        found = split.run(prices)
        whole = kind(spark, new_work_dir(spark, "whole-history")).run(prices)
        assert spark_rows(found.drop("product_id")) == spark_rows(whole.drop("product_id"))
        assert spark_rows(found) == spark_rows(whole)
        log = spark.read.parquet(split.log_path)
        assert log.count() == log.distinct().count() == prices.select("source_file_load_date").distinct().count()


def test_single_batch_scd_merges_equal_the_set_based_history(spark, odd_dir):
    prices = _first_batches(spark, odd_dir, 12)
    per_batch = history.product_groups_per_batch(prices)
    batches = sorted(r[0] for r in per_batch.select("source_file_load_date").distinct().collect())
    empty1 = spark.createDataFrame([], (
        "product_name string, productgroup_name string, product_id bigint,"
        " lakehouse_inserted_date timestamp, lakehouse_updated_date timestamp"))
    empty2 = spark.createDataFrame([], (
        "product_name string, productgroup_name string, product_id bigint, start_date timestamp,"
        " end_date timestamp, lakehouse_inserted_date timestamp, lakehouse_updated_date timestamp"))
    dim1, dim2 = empty1, empty2
    for b in batches:
        batch = per_batch.where(F.col("source_file_load_date") == F.lit(b)).drop(
            "source_file_load_date")
        dim1 = _materialize(dimensions.scd_type1_merge(
            dim1, batch, "product_name", "productgroup_name", "product_id", b))
        dim2 = _materialize(dimensions.scd_type2_merge(
            dim2, batch, "product_name", "productgroup_name", "product_id", b))
    bulk1 = dimensions.scd_type1_history(per_batch, "product_name", "productgroup_name",
                                         "product_id", "source_file_load_date")
    bulk2 = dimensions.scd_type2_history(per_batch, "product_name", "productgroup_name",
                                         "product_id", "source_file_load_date")
    assert spark_rows(dim1) == spark_rows(bulk1.select(*dim1.columns))
    assert spark_rows(dim2) == spark_rows(bulk2.select(*dim2.columns))


def _materialize(df):
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def test_grouped_reports_ignore_partitioning(spark, odd_dir):
    from agrolake.operators import reports
    prices = price_reports(spark, odd_dir)
    a = Counter(map(tuple, reports.arrivals_ranking(prices).collect()))
    b = Counter(map(tuple, reports.arrivals_ranking(prices.repartition(13)).collect()))
    assert a == b


def test_dimension_members_written_before_a_stop_are_not_added_again(spark, odd_dir):
    lake = loads.Lakehouse(spark, new_work_dir(spark, "stopped-dimension"))
    rows = _first_batches(spark, odd_dir, 20)
    loads.load_dimensions(lake, rows, names=("market",))
    members = lake.read_dim("market").count()
    # What a run leaves that stops just before the marker: the rows, and no log entry.
    os.remove(f"{lake.dim_path('market')}/_SUCCESS".removeprefix("file:"))
    lake.seed_log(spark.createDataFrame([], RUN_LOG_SCHEMA))
    loads.load_dimensions(lake, rows, names=("market",))
    assert lake.read_dim("market").count() == members > 0


def test_a_change_is_applied_once_and_rows_of_a_stopped_one_are_never_read(spark):
    table = VersionedTable(spark, f"{new_work_dir(spark, 'versions')}/t")
    table.replace(spark.range(10))
    # What a change leaves that stopped before its switch.
    spark.range(99).write.parquet(f"{table.data}/{VERSION}=stopped")
    for _ in range(3):
        table.replace(table.read().selectExpr("id * 2 AS id"), change="doubled")
    assert sorted(r.id for r in table.read().collect()) == [2 * i for i in range(10)]
    assert table.replace(table.read().where("id < 0")).count() == 0


def test_replacing_parts_leaves_the_files_of_others_alone(spark):
    schema = spark.createDataFrame([], "day int, price int").schema
    table = VersionedTable(spark, f"{new_work_dir(spark, 'parts')}/t", schema, part="day")
    assert table.read().count() == 0
    table.replace_parts(spark.range(40).selectExpr("int(id % 4) AS day", "int(id) AS price"), spark.range(4).selectExpr("int(id)"))
    others = spark.createDataFrame([(2,), (3,)], "day int")
    before = set(table.read_parts(others).inputFiles())
    # Day 0 gets other rows, day 1 none, and day 4 is new.
    rows = spark.createDataFrame([(0, -1), (4, -4)], schema)
    for _ in range(2):
        table.replace_parts(rows, spark.createDataFrame([(0,), (1,), (4,)], "day int"), change="second")
    found = sorted((r.day, r.price) for r in table.read().collect())
    assert found == [(0, -1), *[(2, i) for i in range(2, 40, 4)], *[(3, i) for i in range(3, 40, 4)], (4, -4)]
    assert before == set(table.read_parts(others).inputFiles())
