"""Runs that fetch from the web: the daily price files, and the place and weather services.

A run asks for what it lacks, lands the answers as they came before it uses them, and reports what stayed unanswered. How
requests are answered is a parameter (``Ask``): ``rest_lookup`` sends them, ``recorded_answers`` replays the log of earlier
tries that a data folder holds as ``web_answers``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions.parsing import DEFAULT_NOW, timestamp_literal
from agrolake.operators import enrichment, nested, runlog
from agrolake.operators.runlog import FIRST_FILE_DAY, INGEST_PROCESS
from agrolake.plans.enrichment import PRICE_FEATURES_SQL, REQUEST_END, REQUEST_START, publish_features
from agrolake.plans.loads import Lakehouse
from agrolake.schemas import BRONZE_SCHEMA, BRONZE_TEXT_COLUMNS, GEO_RESPONSE_SCHEMA
from agrolake.session import new_work_dir
from agrolake.sources import services, tables
from agrolake.sources.datasets import price_reports, run_log, web_answers
from agrolake.sources.http import Ask, csv_lines, recorded_answers

PRICE_FILE = r"/prices_([0-9]{8})\.csv\z"
PLACES_URL = "https://places.example/v1/search"
WEATHER_URL = "https://weather.example/v1/archive"
ANSWER_SCHEMA = "url string, status int, body string"


class PriceFileRun:
    """Lands daily price files: bronze rows and two reports under a lakehouse's root.

    ``bronze`` has a partition per file day, ``unanswered`` the due files without an answer, and ``malformed`` the lines that
    don't have the columns of a price row.
    """

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.bronze = f"{lake.root}/bronze/web_prices"
        self.answers = f"{lake.root}/bronze/web_price_files"
        self.unanswered = f"{lake.reports}/unanswered_files"
        self.malformed = f"{lake.reports}/malformed_lines"

    def due(self, urls: DataFrame, start: date = FIRST_FILE_DAY) -> DataFrame:
        """The distinct price files from ``start`` on whose day isn't logged: ``url``, ``file_day``."""
        day = F.try_to_date(F.regexp_extract("url", PRICE_FILE, 1), "MMddyyyy")
        files = urls.where(F.col("url").rlike(PRICE_FILE)).select("url", day.alias("file_day")).distinct()
        logged = runlog.completed(self.lake.read_log(), INGEST_PROCESS).select(
            F.col("processed_file_table_date").alias("file_day"))
        return files.where(F.col("file_day") >= F.lit(start)).join(logged, "file_day", "left_anti")

    def run(self, urls: DataFrame, ask: Ask, now: datetime = DEFAULT_NOW) -> None:
        """Fetch the due files and land the days whose files all arrived.

        Every day is a partition that a repeated run replaces, and it is logged after its rows are written. A run that
        stopped halfway is therefore simply run again.
        """
        spark = self.lake.spark
        answers = f"{self.answers}/{new_work_dir(spark, 'run').rsplit('/', 1)[-1]}"
        ask(self.due(urls)).write.parquet(answers)
        files = spark.read.parquet(answers)
        missing = files.where("body IS NULL")
        missing.select("url", "file_day", F.col("status").alias("last_status")).write.mode("overwrite").parquet(self.unanswered)
        landed = files.join(missing.select("file_day").distinct(), "file_day", "left_anti")
        lines = csv_lines(landed.select("url", "file_day", "body"), BRONZE_TEXT_COLUMNS)
        (lines.where("malformed IS NOT NULL").select("url", "line", F.col("malformed").alias("text"))
         .write.mode("overwrite").parquet(self.malformed))
        rows = lines.where("malformed IS NULL").select(
            *BRONZE_TEXT_COLUMNS, timestamp_literal(now).alias("source_file_load_date"), "file_day")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_day").parquet(self.bronze))
        days = landed.select("file_day").distinct()
        if not days.isEmpty():
            runlog.append_log(runlog.file_run_rows(days, INGEST_PROCESS), self.lake.log)

    def read(self) -> DataFrame:
        return tables.read_or_empty(self.lake.spark, self.bronze, BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())


def land_web_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the daily price files not yet logged, land the complete days in bronze and log them."""
    lake = Lakehouse(spark, new_work_dir(spark, "land_web_price_files"))
    lake.seed_log(run_log(spark, data_dir))
    tries = web_answers(spark, data_dir)
    landing = PriceFileRun(lake)
    landing.run(tries.select("url"), recorded_answers(tries))
    return landing.read()


class RequestLedger:
    """The requests of one service and what came back, landed as it came.

    Every run adds one row per request it made: ``url``, ``status`` and ``body``. A request counts as answered once a run
    got a body for it, and is never sent again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def tries(self) -> DataFrame:
        return tables.read_or_empty(self.spark, self.path, f"{ANSWER_SCHEMA}, run bigint")

    def answers(self) -> DataFrame:
        return self.tries().where("body IS NOT NULL").select("url", "body")

    def ask(self, requests: DataFrame, ask: Ask) -> None:
        """Send the requests that have no answer yet."""
        tries = self.tries()
        run = (tries.agg(F.max("run")).first()[0] or 0) + 1
        missing = requests.select("url").distinct().join(self.answers(), "url", "left_anti")
        ask(missing).select("url", "status", "body", F.lit(run).cast("long").alias("run")).write.mode("append").parquet(self.path)

    def unanswered(self) -> DataFrame:
        """The requests without an answer, each with the status of its last try."""
        last = self.tries().groupBy("url").agg(F.max(F.struct("run", "status"))["status"].alias("last_status"),
                                               F.count("body").alias("bodies"))
        return last.where("bodies = 0").select("url", "last_status")


class EnrichmentRun:
    """Places and weather for all markets, from requests to the published price features, under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.place_requests = RequestLedger(spark, f"{root}/bronze/place_answers")
        self.weather_requests = RequestLedger(spark, f"{root}/bronze/weather_answers")

    def run(self, prices: DataFrame, ask: Ask, now: datetime = DEFAULT_NOW) -> DataFrame:
        requests = services.geocoding_requests(prices, PLACES_URL, encode=services.percent_encoded)
        self.place_requests.ask(requests, ask)
        found = self.place_requests.answers().select(F.from_json("body", GEO_RESPONSE_SCHEMA).alias("answer")).select("answer.*")
        places = tables.replace_table(self.spark, nested.flatten_places(found), f"{self.root}/silver/places")

        wanted = enrichment.weather_requests(places, REQUEST_START, REQUEST_END)
        requests = services.weather_request_urls(wanted, WEATHER_URL, coordinate="%.5f", timezone=None)
        self.weather_requests.ask(requests, ask)
        found = (requests.select("market_name", "url").distinct().join(self.weather_requests.answers(), "url")
                 .select("market_name", F.from_json("body", services.WEATHER_ANSWER_SCHEMA).alias("answer"))
                 .select("answer.*", "market_name"))
        weather = tables.replace_table(self.spark, nested.flatten_daily(found), f"{self.root}/silver/weather")

        unanswered = self.place_requests.unanswered().union(self.weather_requests.unanswered())
        tables.replace_table(self.spark, unanswered, f"{self.root}/reports/unanswered_requests")
        return publish_features(self.spark, prices, places, weather, f"{self.root}/gold/price_features", now)


def enrichment_from_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every market, request weather for the places found and publish the price features."""
    run = EnrichmentRun(spark, new_work_dir(spark, "enrichment_from_web"))
    return run.run(price_reports(spark, data_dir), recorded_answers(web_answers(spark, data_dir)))


def _answers_sql(prefix: str) -> str:
    return f"""
SELECT url, arg_min(body, (-epoch_us(fetched_at), body)) AS body FROM web_answers
WHERE status = 200 AND body IS NOT NULL AND starts_with(url, '{prefix}') GROUP BY url"""


# The answers take the places of the tables that PRICE_FEATURES_SQL reads.
ENRICHMENT_FROM_WEB_SQL = f"""
WITH asked AS (SELECT DISTINCT '{PLACES_URL}?name=' || url_encode(market_name) || '&language=en&format=json' AS url
               FROM price_reports WHERE market_name IS NOT NULL),
geo_responses AS (
  SELECT from_json(body, '{{"results": [{{"name": "VARCHAR", "latitude": "DOUBLE", "longitude": "DOUBLE",
    "country": "VARCHAR", "admin1": "VARCHAR", "admin2": "VARCHAR", "population": "BIGINT"}}]}}').results AS results
  FROM ({_answers_sql(PLACES_URL)}) JOIN asked USING (url) WHERE json_valid(body)),
spots AS (SELECT DISTINCT r.name AS market_name, r.latitude AS latitude, r.longitude AS longitude
          FROM (SELECT unnest(results) AS r FROM geo_responses)),
weather_responses AS (
  SELECT a.latitude AS latitude, a.longitude AS longitude, a.daily_units AS daily_units, a.daily AS daily, market_name
  FROM (SELECT DISTINCT s.market_name, w.url, from_json(w.body, '{{"latitude": "DOUBLE", "longitude": "DOUBLE",
          "daily_units": {{"temperature_2m_max": "VARCHAR", "rain_sum": "VARCHAR"}},
          "daily": {{"time": ["VARCHAR"], "temperature_2m_max": ["DOUBLE"], "temperature_2m_min": ["DOUBLE"],
                    "rain_sum": ["DOUBLE"]}}}}') AS a
        FROM ({_answers_sql(WEATHER_URL)}) w JOIN spots s ON w.url = '{WEATHER_URL}?latitude='
          || printf('%.5f', s.latitude) || '&longitude=' || printf('%.5f', s.longitude)
          || '&start_date=2023-01-01&end_date=2023-12-31&daily=temperature_2m_max,temperature_2m_min,rain_sum'
        WHERE json_valid(w.body)))
{PRICE_FEATURES_SQL}"""
