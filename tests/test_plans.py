"""Physical plans: pruning, pushdown, no Python on the hot path, no re-joins."""

import uuid

from agrolake.functions.parsing import DEFAULT_NOW
from agrolake.operators import  reports, runlog
from agrolake.plans.loads import silver_rows
from agrolake.sources.datasets import price_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    view = f"plan_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return "\n".join(r[0] for r in df.sparkSession.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}")
                     .collect())


def test_mark_is_pushed_to_the_scan(spark, odd_dir):
    batch = runlog.incremental_slice(price_reports(spark, odd_dir), 1_700_000_000_000_000)
    text = plan(batch)
    assert "PushedFilters: [IsNotNull(source_file_load_date), " \
           "GreaterThan(source_file_load_date," in text


def test_ranking_reads_only_the_columns_it_needs(spark, odd_dir):
    text = plan(reports.arrivals_ranking(price_reports(spark, odd_dir)))
    assert "ReadSchema: struct<state_name:string,product_name:string,arrival_in_tonnes:string>" \
        in text
    assert "partial_sum" in text


def test_typing_stays_in_the_jvm(spark, odd_dir):
    text = plan(silver_rows(price_reports(spark, odd_dir), DEFAULT_NOW))
    assert not any(node in text for node in PYTHON_NODES)
    assert "* Project" in text  # "*" marks whole-stage code generation


def test_keyed_merge_reduces_before_its_shuffle_and_survives_a_hot_key(spark):
    from datetime import datetime, timedelta, timezone

    from agrolake.operators import merge
    from agrolake.schemas import EVENT_SCHEMA
    from agrolake.session import new_work_dir
    from agrolake.streaming import events

    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Key 0 carries a third of the rows, each a new version.
    rows = [(1.0, base, "M", 2.0, 1.0, float(i), "O", "G", "P", 0 if i % 3 == 0 else i, "S", "V",
             base + timedelta(minutes=i)) for i in range(3000)]
    changes = spark.createDataFrame(rows, EVENT_SCHEMA)
    column = merge.bucket_column(8)
    reduced = events.changes_reduce(
        changes.withColumn(column, merge.key_bucket(events.EVENT_KEYS, 8)),
        [column, *events.EVENT_KEYS])
    text = plan(reduced)
    tree = text.split("\n\n")[0].splitlines()
    exchange = next(i for i, line in enumerate(tree) if "Exchange" in line)
    assert any("Aggregate" in line for line in tree[exchange + 1:])
    assert "partial_max" in text
    path = f"{new_work_dir(spark, 'hot-key-test')}/t"
    merge.merge_into(spark, path, changes, events.EVENT_KEYS, events.changes_reduce)
    hot = events.read_target(spark, path).where("row_id = 0").collect()
    assert len(hot) == 1 and hot[0].modal_price == 2997.0
    assert events.read_target(spark, path).count() == 1 + 2000
