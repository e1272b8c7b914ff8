"""Requests to the place-search and daily-weather services, and their answers.

Markets and places stay distributed: request URLs are built with column
functions, requests run on executors through ``rest_lookup``, and answers
are parsed with declared schemas. Callers supply the service base URLs.
Land the parsed answers (``ingest_*`` results) before reusing them, since a
re-run task would ask the service again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.schemas import GEO_RESPONSE_SCHEMA, WEATHER_RESPONSE_SCHEMA
from agrolake.sources.http import Fetch, rest_lookup

DAILY_MEASURES = ("temperature_2m_max", "temperature_2m_min", "rain_sum")
WEATHER_ANSWER_SCHEMA = T.StructType(
    [f for f in WEATHER_RESPONSE_SCHEMA.fields if f.name != "market_name"])


def percent_encoded(text: str) -> Column:
    """Text for a URL: UTF-8 bytes as ``%XX``, except ASCII letters, digits and ``-._~``."""
    encoded = F.url_encode(text)
    for form, plain in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form), F.lit(plain))
    return encoded


def geocoding_requests(markets: DataFrame, base_url: str, candidates: int | None = None,
                       language: str = "en", name_col: str = "market_name",
                       encode: Callable[[str], Column] = F.url_encode) -> DataFrame:
    """One request per distinct non-NULL market name, for all candidates or so many."""
    names = markets.select(F.col(name_col).alias("market_name")).where(
        F.col("market_name").isNotNull()).distinct()
    count = f"&count={candidates}" if candidates else ""
    url = F.concat(F.lit(f"{base_url}?name="), encode("market_name"),
                   F.lit(f"{count}&language={language}&format=json"))
    return names.select("market_name", url.alias("url"))


def ingest_geocoding(markets: DataFrame, base_url: str, candidates: int, fetch: Fetch | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Answers with a candidate list, tagged with the name looked up.

    Answers without ``results`` are dropped, as are failed requests; use
    ``rest_lookup`` on ``geocoding_requests`` to see their statuses.
    """
    answers = rest_lookup(geocoding_requests(markets, base_url, candidates), "url", fetch, partitions)
    parsed = (answers.where(F.col("status") == 200)
              .select("market_name", F.from_json("body", GEO_RESPONSE_SCHEMA).alias("a")))
    return (parsed.where(F.col("a.results").isNotNull())
            .select("a.results", "a.generationtime_ms", "market_name"))


def weather_request_urls(requests: DataFrame, base_url: str,
                         measures: tuple[str, ...] = DAILY_MEASURES, coordinate: str = "%s",
                         timezone: str | None = "GMT") -> DataFrame:
    """The daily-weather URL of each (market, latitude, longitude, start, end) request."""
    url = F.format_string(
        f"{base_url}?latitude={coordinate}&longitude={coordinate}&start_date=%s&end_date=%s"
        f"&daily={','.join(measures)}" + (f"&timezone={timezone}" if timezone else ""),
        F.col("latitude"), F.col("longitude"),
        F.date_format("start_date", "yyyy-MM-dd"), F.date_format("end_date", "yyyy-MM-dd"))
    return requests.withColumn("url", url)


def ingest_weather(requests: DataFrame, base_url: str, fetch: Fetch | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Daily weather answers tagged with the market and the requested coordinates.

    Failed requests are dropped; ``rest_lookup`` on ``weather_request_urls`` has their statuses.
    """
    answers = rest_lookup(weather_request_urls(requests, base_url), "url", fetch, partitions)
    parsed = (answers.where(F.col("status") == 200)
              .select("market_name",
                      F.col("latitude").alias("requested_latitude"),
                      F.col("longitude").alias("requested_longitude"),
                      F.from_json("body", WEATHER_ANSWER_SCHEMA).alias("a")))
    return parsed.select("a.*", "market_name", "requested_latitude", "requested_longitude")


def requests_for_year(places: DataFrame, year: int) -> DataFrame:
    """Distinct (market, latitude, longitude) places with one calendar year to request."""
    return (places.select("market_name", "latitude", "longitude")
            .where(F.col("market_name").isNotNull() & F.col("latitude").isNotNull()
                   & F.col("longitude").isNotNull()).distinct()
            .select("*", F.lit(date(year, 1, 1)).alias("start_date"),
                    F.lit(date(year, 12, 31)).alias("end_date")))
