"""Hand-derived cases on small frames built in the test."""

from datetime import date, datetime, timezone
from decimal import Decimal

from agrolake.functions.parsing import parse_decimal, parse_pricing_date
from agrolake.operators import dimensions, keys, quality, runlog
from agrolake.schemas import RUN_LOG_SCHEMA


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


T1, T2, T3 = utc(2024, 1, 1), utc(2024, 1, 2), utc(2024, 1, 3)


def test_measure_and_date_typing(spark):
    df = spark.createDataFrame([("1.005",), (" 7 ",), ("NR",), ("1,200",), (None,), ("",)],
                               "v string")
    got = [r[0] for r in df.select(parse_decimal("v", "decimal(18,2)")).collect()]
    assert got == [Decimal("1.01"), Decimal("7.00"), None, None, None, None]
    days = spark.createDataFrame([("02/01/2023",), ("31/02/2023",), ("1/2/2023",)], "d string")
    assert [r[0] for r in days.select(parse_pricing_date("d")).collect()] == [
        date(2023, 1, 2), None, None]


def test_file_cursor(spark):
    empty = spark.createDataFrame([], RUN_LOG_SCHEMA)
    assert runlog.next_file_day_value(empty, "ingest") == date(2023, 1, 1)
    log = spark.createDataFrame([
        ("ingest", date(2023, 1, 5), "Completed", None),
        ("ingest", date(2023, 1, 6), "Failed", None),
        ("other", date(2023, 1, 9), "Completed", None),
    ], RUN_LOG_SCHEMA)
    assert runlog.next_file_day_value(log, "ingest") == date(2023, 1, 6)


def test_high_water_mark_takes_strictly_newer_rows(spark):
    log = spark.createDataFrame([("silver", None, "Completed", T2)], RUN_LOG_SCHEMA)
    rows = spark.createDataFrame([(1, T1), (2, T2), (3, T3), (4, None)],
                                 "id int, source_file_load_date timestamp")
    mark = runlog.high_water_mark_micros(log, "silver")
    batch = runlog.incremental_slice(rows, mark)
    assert [r.id for r in batch.collect()] == [3]
    closing = runlog.record_run(batch, "silver").collect()
    assert [r.processed_table_datetime.timestamp() for r in closing] == [T3.timestamp()]
    after = log.unionByName(runlog.record_run(batch, "silver"))
    again = runlog.incremental_slice(rows, runlog.high_water_mark_micros(after, "silver"))
    assert again.count() == 0
    assert runlog.record_run(again, "silver").count() == 0


def test_dimension_appends_new_members_after_the_maximum(spark):
    dim = spark.createDataFrame([("B", 1), ("D", 5)], "name string, id bigint")
    batch = spark.createDataFrame([("C",), ("A",), ("A",), ("B",), (None,)], "name string")
    new = dimensions.load_dimension(batch, dim, ["name"], "id", T1)
    assert sorted((r.name, r.id) for r in new.collect()) == [("A", 6), ("C", 7)]


def test_dense_keys_match_a_global_row_number(spark):
    names = spark.createDataFrame([(f"n{i:05d}",) for i in range(2000)], "name string")
    keyed = keys.assign_dense_keys(names.repartition(7), ["name"], "id", offset=10,
                                   partitions=5)
    got = {r.name: r.id for r in keyed.collect()}
    assert got == {f"n{i:05d}": 11 + i for i in range(2000)}


def test_scd_type1_keeps_key_and_inserted_time(spark):
    dim = spark.createDataFrame([("Onion", "Bulb", 1, T1, T1)],
                                "product_name string, productgroup_name string, product_id bigint,"
                                " lakehouse_inserted_date timestamp, lakehouse_updated_date timestamp")
    batch = spark.createDataFrame([("Onion", "Veg"), ("Pea", "Pulse")],
                                  "product_name string, productgroup_name string")
    out = dimensions.scd_type1_merge(dim, batch, "product_name", "productgroup_name",
                                     "product_id", T2)
    rows = {r.product_name: r for r in out.collect()}
    assert (rows["Onion"].productgroup_name, rows["Onion"].product_id) == ("Veg", 1)
    assert rows["Onion"].lakehouse_inserted_date.timestamp() == T1.timestamp()
    assert rows["Onion"].lakehouse_updated_date.timestamp() == T2.timestamp()
    assert (rows["Pea"].productgroup_name, rows["Pea"].product_id) == ("Pulse", 2)


def _scd2_dim(spark, rows):
    return spark.createDataFrame(rows, (
        "product_name string, productgroup_name string, product_id bigint, start_date timestamp,"
        " end_date timestamp, lakehouse_inserted_date timestamp, lakehouse_updated_date timestamp"))


def test_scd_type2_closes_and_opens_versions(spark):
    dim = _scd2_dim(spark, [])
    schema = "product_name string, productgroup_name string"
    for clock, group in ((T1, "Bulb"), (T2, "Veg"), (T3, "Veg")):
        batch = spark.createDataFrame([("Onion", group)], schema)
        dim = _materialize(dimensions.scd_type2_merge(
            dim, batch, "product_name", "productgroup_name", "product_id", clock))
    rows = sorted(dim.collect(), key=lambda r: r.product_id)
    assert [(r.product_id, r.productgroup_name) for r in rows] == [(1, "Bulb"), (2, "Veg")]
    assert rows[0].end_date.timestamp() == T2.timestamp()
    assert rows[1].start_date.timestamp() == T2.timestamp() and rows[1].end_date is None


def _materialize(df):
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def test_change_detection_is_null_safe_and_exact(spark):
    current = spark.createDataFrame([("a", "Veg"), ("b", "Veg")], "n string, g string")
    batch = spark.createDataFrame([("a", None), ("b", "Veg ")], "n string, g string")
    got = {r.n: r.change for r in dimensions.detect_changes(batch, current, "n", "g").collect()}
    assert got == {"a": "Changed", "b": "Changed"}


def test_rules_keep_and_quarantine_add_up(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "v int")
    rules = {"positive": "v > 0"}
    assert [r.v for r in quality.expect_all_or_drop(df, rules).collect()] == [1]
    assert sorted(r.v is None and -99 or r.v for r in quality.quarantine(df, rules).collect()) \
        == [-99, -1]
