from datetime import datetime, timezone

import pytest

from agrolake.plans import streams
from agrolake.schemas import EVENT_SCHEMA
from agrolake.session import new_work_dir
from agrolake.streaming import events
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    ("stream_copy_events", streams.stream_copy_events, streams.EVENTS_SQL),
    ("stream_ingest_events", streams.stream_ingest_events, streams.EVENTS_SQL),
    ("stream_quarantine_events", streams.stream_quarantine_events,
     streams.STREAM_QUARANTINE_EVENTS_SQL),
    ("apply_changes_events", streams.apply_changes_events, streams.APPLY_CHANGES_EVENTS_SQL),
    ("streaming_current_state", streams.streaming_current_state,
     streams.APPLY_CHANGES_EVENTS_SQL),
    ("stream_progress", streams.stream_progress, streams.STREAM_PROGRESS_SQL),
    ("export_event_batch", streams.export_event_batch, streams.EXPORT_EVENT_BATCH_SQL),
    ("events_materialized_view", streams.events_materialized_view, streams.EVENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_dedup_keeps_one_whole_row_per_key(spark, odd_dir):
    got = streams.stream_dedup_events(spark, odd_dir)
    con = duck(odd_dir)
    keys = con.execute("SELECT count(*) FROM (SELECT DISTINCT datetime_of_pricing, row_id "
                       "FROM price_events WHERE datetime_of_pricing IS NOT NULL)").fetchone()[0]
    assert got.count() == keys
    assert got.select("datetime_of_pricing", "row_id").distinct().count() == keys
    whole = spark_rows(got)
    source = spark_rows(spark.read.parquet(f"{odd_dir}/price_events.parquet"))
    assert all(row in source for row in whole)


def _event(row_id, seq, modal, t=datetime(2024, 1, 1, tzinfo=timezone.utc)):
    return (1.0, t, "M", 2.0, 1.0, modal, "O", "G", "P", row_id, "S", "V", seq)


def _land(spark, rows, folder):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    df.coalesce(1).write.mode("append").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)


def ts(day):
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def test_restarts_process_only_new_files_and_keep_latest_version(spark):
    root = new_work_dir(spark, "stream-restart-test")
    landing = f"{root}/landing"
    # Key 1 arrives with sequence 5, then 3 (older, arriving later), a replay of 5, then 7.
    _land(spark, [_event(1, ts(5), 10.0), _event(2, ts(1), 1.0)], landing)
    paths = streams.run_streaming(spark, landing, f"{root}/run", "json")
    _land(spark, [_event(1, ts(3), 30.0)], landing)
    streams.run_streaming(spark, landing, f"{root}/run", "json")
    current = {r.row_id: r.modal_price for r in events.read_target(spark, paths["current"]).collect()}
    assert current == {1: 10.0, 2: 1.0}
    _land(spark, [_event(1, ts(5), 10.0), _event(1, ts(7), 70.0)], landing)
    streams.run_streaming(spark, landing, f"{root}/run", "json")
    streams.run_streaming(spark, landing, f"{root}/run", "json")
    current = {r.row_id: r.modal_price for r in events.read_target(spark, paths["current"]).collect()}
    assert current == {1: 70.0, 2: 1.0}
    # Each landed row is ingested exactly once across four runs.
    assert events.read_sink(spark, paths["ingest"]).count() == 5
    # The clean stream keeps one row per key, across restarts.
    assert events.read_sink(spark, paths["clean"]).count() == 2


def test_quarantine_plus_clean_rule_is_the_input(spark):
    root = new_work_dir(spark, "stream-quarantine-test")
    landing = f"{root}/landing"
    rows = [_event(1, ts(1), 1.0), _event(1, ts(1), 1.0), _event(2, ts(2), 2.0, t=None),
            _event(None, ts(3), 3.0)]
    _land(spark, rows, landing)
    paths = streams.run_streaming(spark, landing, f"{root}/run", "json")
    assert events.read_sink(spark, paths["quarantine"]).count() == 1
    rejects = spark.read.parquet(paths["rejects"]).count()
    assert rejects == 2
    assert events.read_target(spark, paths["current"]).count() == 1


def test_replayed_change_batch_changes_nothing(spark):
    root = new_work_dir(spark, "changes-replay-test")
    target, rejects = f"{root}/current", f"{root}/rejects"
    batch = spark.createDataFrame([_event(1, ts(5), 10.0), _event(2, ts(2), None)],
                                  EVENT_SCHEMA)
    run = events.apply_changes_batch(target, rejects)
    run(batch, 0)
    first = spark_rows(events.read_target(spark, target))
    run(batch, 0)
    assert spark_rows(events.read_target(spark, target)) == first
