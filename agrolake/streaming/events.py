"""Streams of price events: copy, ingest, clean, quarantine and apply changes.

Every query drains what is available (``availableNow``) and stops, with its
checkpoint in a folder of its own outside the sink, so a restart handles
only files not yet processed. File sinks commit through their metadata log,
which makes each file's rows land exactly once. The change-data target is
kept by ``foreachBatch`` with an idempotent keyed merge, so a replayed
micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrolake.operators import merge, quality
from agrolake.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from agrolake.sources import tables

EVENT_KEYS = ["datetime_of_pricing", "row_id"]
SEQUENCE = "source_stream_load_datetime"
# The clean stream's rule: an event must carry its pricing time.
CLEAN_RULES = {"pricing_time_present": "datetime_of_pricing IS NOT NULL"}


def source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob."""
    fs, hpath = tables._fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def event_stream(spark: SparkSession, path: str, fmt: str = "json",
                 max_files_per_trigger: int | None = 1000) -> DataFrame:
    """New event files under ``path``, read with the declared event schema.

    A backlog is drained in micro-batches of at most ``max_files_per_trigger``
    files, which bounds the state and merge work of each batch.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).format(fmt)
    if fmt == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_path(spark, path))


def file_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
              query_name: str | None = None) -> StreamingQuery:
    """Append-mode file sink that drains the available input and stops."""
    writer = (stream.writeStream.outputMode("append").format(fmt)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if fmt == "json":
        writer = writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path)


def drain(query: StreamingQuery) -> int:
    """Wait for a draining query to finish; returns the rows of its latest progress updates.

    Spark keeps a limited number of updates; count the sink for the rows of all runs.
    """
    query.awaitTermination()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def copy_events(spark: SparkSession, source: str, sink: str, checkpoint: str,
                query_name: str = "daily_pricing_stream", fmt: str = "parquet") -> int:
    """Copy newly arrived events to a JSON folder; returns rows processed."""
    q = file_sink(event_stream(spark, source, fmt), sink, checkpoint, "json", query_name)
    return drain(q)


def ingest_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                  fmt: str = "parquet") -> int:
    """Load each newly arrived event file into the ingest table exactly once."""
    return drain(file_sink(event_stream(spark, source, fmt), table, checkpoint))


def table_stream(spark: SparkSession, table: str) -> DataFrame:
    """A table written by a file sink, read as a stream of its committed files."""
    return spark.readStream.schema(EVENT_SCHEMA).parquet(table)


def offer_stream(stream: DataFrame, name: str) -> str:
    """Offer a stream under a name, for SQL and for other queries; ``spark.table(name)`` reads it as a stream."""
    stream.createOrReplaceTempView(name)
    return name


def clean_events(stream: DataFrame) -> DataFrame:
    """First-seen event per (pricing time, record); NULL pricing times dropped.

    Exact deduplication keeps every key in the state store (RocksDB in the
    sessions this library builds); no watermark, so no late key slips by.
    """
    return quality.expect_all_or_drop(stream, CLEAN_RULES).dropDuplicates(EVENT_KEYS)


def quarantined_events(stream: DataFrame) -> DataFrame:
    """Events failing the clean rule, repeats kept."""
    return quality.quarantine(stream, CLEAN_RULES)


def changes_reduce(rows: DataFrame, group_keys: list[str] = EVENT_KEYS) -> DataFrame:
    """Latest version per key: greatest sequence, then greatest prices (NULL lowest)."""
    order = [F.col(c) for c in (SEQUENCE, "modal_price", "maximum_price", "minimum_price",
                                 "arrival_in_tonnes")]
    extra = [k for k in group_keys if k not in EVENT_COLUMNS]
    return merge.latest_per_key(rows, group_keys, order).select(*EVENT_COLUMNS, *extra)


def _valid_change() -> Column:
    return (F.col("datetime_of_pricing").isNotNull() & F.col("row_id").isNotNull()
            & F.col(SEQUENCE).isNotNull())


BOARD_KEYS = ["state_name", "market_name", "product_name", "variety"]


def current_records(events: DataFrame) -> DataFrame:
    """The current version of each record in a table of events, as ``apply_changes`` keeps it."""
    return changes_reduce(events.where(_valid_change()))


def price_board(records: DataFrame) -> DataFrame:
    """The latest price per market, product and variety, and the one before it.

    Records without a positive price are left out. Each task first keeps its two latest records per key, so a busy market
    reaches the next one as a few rows.
    """
    priced = records.where("modal_price > 0 AND NOT isnan(modal_price)").select(*BOARD_KEYS, *EVENT_KEYS, "modal_price")
    latest = Window.partitionBy(*BOARD_KEYS).orderBy(*[F.desc(c) for c in EVENT_KEYS])
    two = priced.withColumn("__place", F.row_number().over(latest)).where("__place <= 2")
    record = F.struct(*EVENT_KEYS, "modal_price")
    board = two.groupBy(*BOARD_KEYS).agg(F.max(record).alias("last"), F.min(record).alias("first"), F.count("*").alias("n"))
    return board.select(*BOARD_KEYS, "last.*", F.when(F.col("n") > 1, F.col("first.modal_price")).alias("previous_modal_price"))


def apply_changes_batch(target: str, rejects: str):
    """The ``foreachBatch`` body: merge valid changes, quarantine the rest.

    Rejected rows are written under their batch id with dynamic overwrite,
    so a replayed batch replaces its own rejects instead of adding them.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        merge.merge_into(spark, target, batch.where(_valid_change()), EVENT_KEYS,
                         changes_reduce)
        (batch.where(~_valid_change()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(rejects))
        batch.unpersist()
    return run


def apply_changes(stream: DataFrame, target: str, rejects: str, checkpoint: str) -> int:
    """Keep the current version of each priced record in ``target``."""
    q = (stream.writeStream.foreachBatch(apply_changes_batch(target, rejects))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return drain(q)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    if not tables.path_exists(spark, target):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.parquet(target).select(*EVENT_COLUMNS)


def read_sink(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rows committed by a file sink (empty before its first commit)."""
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], EVENT_SCHEMA)
    reader = spark.read.schema(EVENT_SCHEMA)
    if fmt == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return reader.format(fmt).load(path).select(*EVENT_COLUMNS)
