"""Streaming jobs over the price-event feed, and the batch jobs around it.

The feed is read as a stream of arriving files. Each job keeps its sinks
and checkpoints in a fresh work folder and returns what its sink holds
after every available file has been processed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions.parsing import DEFAULT_NOW, parse_double, parse_row_id, timestamp_literal
from agrolake.plans.sql_parts import sql_double
from agrolake.schemas import EVENT_COLUMNS, EVENT_SCHEMA, MEASURES
from agrolake.session import new_work_dir
from agrolake.sources import files, tables
from agrolake.sources.datasets import price_reports, table_path
from agrolake.streaming import events

EXPORT_DAY = "01/01/2023"
STREAM_QUERY = "daily_pricing_stream"


def _feed(data_dir: str) -> str:
    return table_path(data_dir, "price_events")


def stream_copy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpointed copy of newly arrived events to a JSON folder."""
    work = new_work_dir(spark, "stream_copy_events")
    events.copy_events(spark, _feed(data_dir), f"{work}/events_json",
                       f"{work}/checkpoints/copy", STREAM_QUERY)
    return events.read_sink(spark, f"{work}/events_json", "json")


EVENTS_SQL = "SELECT * FROM price_events"


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest table: each arrived event file loaded exactly once."""
    work = new_work_dir(spark, "stream_ingest_events")
    events.ingest_events(spark, _feed(data_dir), f"{work}/ingest", f"{work}/checkpoints/ingest")
    return events.read_sink(spark, f"{work}/ingest")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stream: first-seen event per pricing time and record, NULL times dropped."""
    work = new_work_dir(spark, "stream_dedup_events")
    stream = events.clean_events(events.event_stream(spark, _feed(data_dir), "parquet"))
    events.drain(events.file_sink(stream, f"{work}/clean", f"{work}/checkpoints/clean"))
    return events.read_sink(spark, f"{work}/clean")


def stream_quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events failing the pricing-time rule, written to a quarantine table."""
    work = new_work_dir(spark, "stream_quarantine_events")
    stream = events.quarantined_events(events.event_stream(spark, _feed(data_dir), "parquet"))
    events.drain(events.file_sink(stream, f"{work}/quarantine",
                                  f"{work}/checkpoints/quarantine"))
    return events.read_sink(spark, f"{work}/quarantine")


STREAM_QUARANTINE_EVENTS_SQL = "SELECT * FROM price_events WHERE datetime_of_pricing IS NULL"


def apply_changes_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each priced record, sequenced by load time."""
    work = new_work_dir(spark, "apply_changes_events")
    stream = events.event_stream(spark, _feed(data_dir), "parquet")
    events.apply_changes(stream, f"{work}/current", f"{work}/rejects",
                         f"{work}/checkpoints/changes")
    return events.read_target(spark, f"{work}/current")


APPLY_CHANGES_EVENTS_SQL = """
SELECT arrival_in_tonnes, datetime_of_pricing, market_name, maximum_price, minimum_price,
       modal_price, origin, productgroup_name, product_name, row_id, state_name, variety,
       source_stream_load_datetime
FROM (SELECT *, row_number() OVER (PARTITION BY datetime_of_pricing, row_id
        ORDER BY source_stream_load_datetime DESC, modal_price DESC NULLS LAST,
                 maximum_price DESC NULLS LAST, minimum_price DESC NULLS LAST,
                 arrival_in_tonnes DESC NULLS LAST, market_name COLLATE "C" DESC NULLS LAST,
                 origin COLLATE "C" DESC NULLS LAST,
                 productgroup_name COLLATE "C" DESC NULLS LAST,
                 product_name COLLATE "C" DESC NULLS LAST,
                 state_name COLLATE "C" DESC NULLS LAST,
                 variety COLLATE "C" DESC NULLS LAST) AS rn
      FROM price_events
      WHERE datetime_of_pricing IS NOT NULL AND row_id IS NOT NULL
        AND source_stream_load_datetime IS NOT NULL)
WHERE rn = 1"""


class PriceBoard:
    """A stored board of the latest prices, refreshed from a streaming table of events."""

    def __init__(self, spark: SparkSession, root: str, stream_name: str = "price_event_stream"):
        self.spark, self.stream_name = spark, stream_name
        self.table, self.board = f"{root}/events", f"{root}/board"
        self.checkpoint = f"{root}/checkpoints/events"

    def refresh(self, source: str, fmt: str = "parquet") -> DataFrame:
        """Take in the events that arrived, then replace the board with one made from the whole table."""
        events.offer_stream(events.event_stream(self.spark, source, fmt), self.stream_name)
        try:
            events.drain(events.file_sink(self.spark.table(self.stream_name), self.table, self.checkpoint))
        finally:
            self.spark.catalog.dropTempView(self.stream_name)
        stored = events.read_sink(self.spark, self.table)
        return tables.replace_table(self.spark, events.price_board(events.current_records(stored)), self.board)


def live_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest and the previous price per market, product and variety of the event stream."""
    return PriceBoard(spark, new_work_dir(spark, "live_price_board")).refresh(_feed(data_dir))


LIVE_PRICE_BOARD_SQL = f"""
SELECT state_name, market_name, product_name, variety, datetime_of_pricing, row_id, modal_price, previous_modal_price
FROM (SELECT *, lead(modal_price) OVER k AS previous_modal_price, row_number() OVER k AS place
      FROM ({APPLY_CHANGES_EVENTS_SQL}) WHERE modal_price > 0 AND NOT isnan(modal_price)
      WINDOW k AS (PARTITION BY state_name, market_name, product_name, variety
                   ORDER BY datetime_of_pricing DESC, row_id DESC))
WHERE place = 1"""


def run_streaming(spark: SparkSession, source: str, root: str, fmt: str = "parquet") -> dict:
    """The whole streaming run: ingest, then clean, quarantine and apply changes.

    The three downstream queries read the ingest table as a stream, each with
    its own checkpoint; the change target is fed rows not deduplicated by key.
    """
    paths = {name: f"{root}/{name}" for name in
             ("ingest", "clean", "quarantine", "current", "rejects")}
    cps = f"{root}/checkpoints"
    events.ingest_events(spark, source, paths["ingest"], f"{cps}/ingest", fmt)
    def ingested() -> DataFrame:
        return events.table_stream(spark, paths["ingest"])

    events.drain(events.file_sink(events.clean_events(ingested()), paths["clean"],
                                  f"{cps}/clean"))
    events.drain(events.file_sink(events.quarantined_events(ingested()),
                                  paths["quarantine"], f"{cps}/quarantine"))
    events.apply_changes(ingested(), paths["current"], paths["rejects"], f"{cps}/changes")
    return paths


def streaming_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole streaming run; returns the current-state target."""
    paths = run_streaming(spark, _feed(data_dir), new_work_dir(spark, "streaming_run"))
    return events.read_target(spark, paths["current"])


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, delivered rows and state of the drained copy query, after it stops.

    The rows are counted in the sink, because a query's progress keeps only its last updates.
    """
    work = new_work_dir(spark, "stream_progress")
    stream = events.event_stream(spark, _feed(data_dir), "parquet")
    query = events.file_sink(stream, f"{work}/events_json", f"{work}/checkpoints/copy",
                             "json", STREAM_QUERY)
    events.drain(query)
    query.stop()
    delivered = events.read_sink(spark, f"{work}/events_json", "json").count()
    return spark.createDataFrame(
        [(query.name, delivered, query.isActive)],
        "query_name string, rows_delivered bigint, is_active boolean")


STREAM_PROGRESS_SQL = """
SELECT 'daily_pricing_stream' AS query_name, CAST(count(*) AS BIGINT) AS rows_delivered,
       false AS is_active FROM price_events"""


def events_for_day(bronze: DataFrame, day: str, now: datetime) -> DataFrame:
    """Bronze rows of one pricing day (exact text) reshaped as typed events."""
    ts = timestamp_literal(now)
    typed = {
        "datetime_of_pricing": ts,
        "source_stream_load_datetime": ts,
        "row_id": parse_row_id("row_id"),
        **{m: parse_double(m) for m in MEASURES},
    }
    return (bronze.where(F.col("date_of_pricing") == day)
            .select(*[typed.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS]))


def export_events(spark: SparkSession, bronze: DataFrame, folder: str, day: str = EXPORT_DAY,
                  now: datetime = DEFAULT_NOW) -> None:
    """Append one pricing day of bronze rows to the event folder as JSON lines."""
    files.write_json(events_for_day(bronze, day, now), folder, mode="append")


def export_event_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pricing day of bronze rows appended to the event folder as events."""
    folder = f"{new_work_dir(spark, 'export_event_batch')}/events"
    export_events(spark, price_reports(spark, data_dir), folder)
    return files.read_json(spark, folder, EVENT_SCHEMA).select(*EVENT_COLUMNS)


EXPORT_EVENT_BATCH_SQL = f"""
SELECT {sql_double('arrival_in_tonnes')} AS arrival_in_tonnes,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS datetime_of_pricing, market_name,
       {sql_double('maximum_price')} AS maximum_price,
       {sql_double('minimum_price')} AS minimum_price,
       {sql_double('modal_price')} AS modal_price, origin, productgroup_name, product_name,
       CASE WHEN regexp_full_match(row_id, '[+-]?[0-9]+') THEN TRY_CAST(row_id AS BIGINT) END
         AS row_id, state_name, variety,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS source_stream_load_datetime
FROM price_reports WHERE date_of_pricing = '01/01/2023'"""


def events_materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table fully recomputed from the event files on each run."""
    path = f"{new_work_dir(spark, 'events_materialized_view')}/events_view"
    batch = spark.read.schema(EVENT_SCHEMA).parquet(_feed(data_dir))
    return tables.replace_table(spark, batch, path).select(*EVENT_COLUMNS)
