"""Where to sell: prices at markets near each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions.parsing import type_price_rows
from agrolake.operators import nearby
from agrolake.plans.enrichment import GEO_PLACES_WITH_PRICES_SQL, geo_places_with_prices
from agrolake.plans.history import BATCH, UPSERT_KEYS
from agrolake.plans.sql_parts import TYPED_PRICES
from agrolake.sources.datasets import price_reports

_NAMES = ["state_name", "market_name", "product_name"]
_MEASURES = [BATCH, "modal_price", "maximum_price", "minimum_price", "arrival_in_tonnes"]


def nearby_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, product and day, the mean price and the best one at another market within 100 km."""
    latest = Window.partitionBy(*UPSERT_KEYS).orderBy(*[F.desc_nulls_last(c) for c in _MEASURES], *[F.asc_nulls_last(c) for c in _NAMES])
    # All steps below work within one day, so the rows are moved once.
    prices = (type_price_rows(price_reports(spark, data_dir)).where("date_of_pricing IS NOT NULL AND row_id IS NOT NULL")
              .repartition("date_of_pricing")
              .withColumn("place", F.row_number().over(latest)).where("place = 1")
              .dropna(subset=[*_NAMES, "modal_price"]))
    return nearby.best_nearby_prices(prices, nearby.located_markets(geo_places_with_prices(spark, data_dir)))


NEARBY_MARKET_PRICES_SQL = f"""
WITH latest AS (
  SELECT * FROM ({TYPED_PRICES}) WHERE date_of_pricing IS NOT NULL AND row_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date_of_pricing, row_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _MEASURES)},
                             {", ".join(f'{c} COLLATE "C" NULLS LAST' for c in _NAMES)}) = 1),
markets AS (
  SELECT state_name, market_name, latitude, longitude FROM ({GEO_PLACES_WITH_PRICES_SQL}) WHERE isfinite(latitude) AND isfinite(longitude)
  QUALIFY row_number() OVER (PARTITION BY state_name, market_name ORDER BY population DESC NULLS LAST, latitude, longitude) = 1),
daily AS (
  SELECT state_name, market_name, product_name, date_of_pricing, latitude, longitude,
         CAST(round(CAST(sum(modal_price) AS DECIMAL(28,2)) / count(*), 2) AS DECIMAL(36,2)) AS average_price
  FROM latest JOIN markets USING (state_name, market_name) WHERE product_name IS NOT NULL AND modal_price IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.state_name, a.market_name, a.product_name, a.date_of_pricing, a.average_price, b.state_name AS best_state_name,
         b.market_name AS best_market_name, b.average_price AS best_price,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM daily a JOIN daily b ON a.product_name = b.product_name AND a.date_of_pricing = b.date_of_pricing
   AND (a.state_name, a.market_name) != (b.state_name, b.market_name))
SELECT state_name, market_name, product_name, date_of_pricing, d.average_price, best_state_name, best_market_name, best_price, distance_km
FROM daily d LEFT JOIN (
  SELECT * EXCLUDE (average_price) FROM pairs WHERE distance_km <= 100
  QUALIFY row_number() OVER (PARTITION BY state_name, market_name, product_name, date_of_pricing ORDER BY best_price DESC, distance_km,
                             best_state_name COLLATE "C", best_market_name COLLATE "C") = 1)
USING (state_name, market_name, product_name, date_of_pricing)"""
