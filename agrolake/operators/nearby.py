"""Best prices at other markets within reach."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.session import new_work_dir, ship_package
from agrolake.sources import files

EARTH_RADIUS_KM = 6371.0
MARKET = ["state_name", "market_name"]

#: Pairs of markets that a task looks at together.
PAIRS_AT_ONCE = 1 << 21


def located_markets(places: DataFrame) -> DataFrame:
    """One place per market: the one with most people, then the southernmost, then the westernmost."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("latitude", "longitude")]
    best = F.max(F.struct("population", (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west")))
    return (places.where(finite[0] & finite[1]).groupBy(*MARKET).agg(best.alias("p"))
            .select(*MARKET, (-F.col("p.south")).alias("latitude"), (-F.col("p.west")).alias("longitude")))


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance (haversine) of places in degrees."""
    across = F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    along = F.pow(F.sin(F.radians(other_latitude - latitude) / 2), 2)
    share = along + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(share)))


def markets_in_reach(markets: DataFrame, reach_km: float) -> DataFrame:
    """Pairs of different markets at most ``reach_km`` apart: ``state_name``, ``market_name``, ``other_state``, ``other_market``, ``distance_km``.

    Space is cut into cubes as wide as the reach, so partners lie in the same or a neighbouring cube, also at the poles and
    the date line. Only those are compared. Each market is repeated for its neighbouring cubes on the side that Spark needn't
    broadcast.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    cubes = markets.select("*", *[F.floor(a * (EARTH_RADIUS_KM / reach_km)).alias(n) for a, n in zip(axes, "xyz")])
    others = cubes.select(F.col("state_name").alias("other_state"), F.col("market_name").alias("other_market"),
                          F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"), "x", "y", "z")
    for axis in "xyz":
        others = others.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    apart = distance_km(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude")))
    return (others.join(cubes, ["x", "y", "z"]).withColumn("distance_km", apart)
            .where((F.col("distance_km") <= reach_km)
                   & ((F.col("state_name") != F.col("other_state")) | (F.col("market_name") != F.col("other_market"))))
            .select(*MARKET, "other_state", "other_market", "distance_km"))


def best_in_reach(offers: pa.Table, reach_km: float) -> pa.Table:
    """The offers of one product and day, each with the best one at another market in reach.

    The best offers are looked at first, and a market that has found one in reach is done. So the work follows the number of
    offers, not that of pairs of markets near each other.
    """
    offers = offers.sort_by([("average_price", "descending"), ("state_name", "ascending"), ("market_name", "ascending")])
    prices = offers["average_price"].combine_chunks()
    cheaper = pc.fill_null(pc.not_equal(prices[1:], prices[:-1]), True).to_numpy(zero_copy_only=False)
    level = np.concatenate([[0], np.cumsum(cheaper)])
    ends = np.append(np.flatnonzero(cheaper) + 1, len(level))
    latitude, longitude = (np.radians(offers[c].to_numpy()) for c in ("latitude", "longitude"))
    points = np.stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)], axis=1)
    # A little wider than the reach; the exact distance decides.
    near = np.cos(min(reach_km / EARTH_RADIUS_KM, np.pi)) - 1e-12

    best, distance = np.full(len(level), -1), np.full(len(level), np.nan)
    searching = np.flatnonzero(offers["has_neighbours"].to_numpy())
    start, width = 0, 64
    while start < len(level) and len(searching):
        # Equal prices are looked at together, as the nearest of them wins.
        end = ends[min(np.searchsorted(ends, start + width), len(ends) - 1)]
        for some in np.array_split(searching, -(-len(searching) * (end - start) // PAIRS_AT_ONCE)):
            one, other = np.nonzero(points[some] @ points[start:end].T >= near)
            one, other = some[one], other + start
            share = (np.sin((latitude[other] - latitude[one]) / 2) ** 2
                     + np.cos(latitude[one]) * np.cos(latitude[other]) * np.sin((longitude[other] - longitude[one]) / 2) ** 2)
            km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(share)))
            order = np.lexsort((other, km, level[other], one))
            order = order[(km[order] <= reach_km) & (one[order] != other[order])]
            found, first = np.unique(one[order], return_index=True)
            best[found], distance[found] = other[order][first], km[order][first]
        searching = searching[best[searching] < 0]
        start, width = end, width * 2

    partner = pa.array(best, mask=best < 0)
    found = {"best_state_name": "state_name", "best_market_name": "market_name", "best_price": "average_price"}
    result = offers.select([*MARKET, "product_name", "date_of_pricing", "average_price"])
    for name, source in found.items():
        result = result.append_column(name, offers[source].take(partner))
    return result.append_column("distance_km", pa.array(distance, mask=best < 0))


def best_nearby_prices(prices: DataFrame, markets: DataFrame, reach_km: float = 100.0) -> DataFrame:
    """Each market's mean price per product and day, with the best one at another market in reach.

    ``prices`` has typed rows with names and a modal price. Markets without a place are left out. Of equal prices, the
    nearest market wins, then the first by state and name. A market alone in its reach has nulls there.

    Prices that are partitioned by day stay where they are unless the list of markets is too large to broadcast. The list is
    stored first, so that Spark knows its size before it moves any price.
    """
    spark = prices.sparkSession
    ship_package(spark)
    neighbours = markets_in_reach(markets, reach_km).select(*MARKET).distinct().withColumn("has_neighbours", F.lit(True))
    located = markets.join(neighbours, MARKET, "left").withColumn("has_neighbours", F.coalesce("has_neighbours", F.lit(False)))
    path = f"{new_work_dir(spark, 'nearby_prices')}/located_markets"
    files.write_parquet(located, path)

    # Sorted once for the mean and for the groups below; hash tables of all offers would take more memory.
    offer = Window.partitionBy("product_name", "date_of_pricing", *MARKET).orderBy("modal_price")
    whole = offer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Few enough digits in both parts leave the quotient enough of them to be rounded only once.
    mean = F.try_divide(F.sum("modal_price").over(whole).try_cast("decimal(28,2)"), F.count("*").over(whole).cast("decimal(10,0)"))
    average = F.round(F.coalesce(mean, F.avg("modal_price").over(whole)), 2).cast("decimal(36,2)")
    daily = (prices.select(*MARKET, "product_name", "date_of_pricing", average.alias("average_price"), F.row_number().over(offer).alias("place"))
             .where("place = 1").drop("place"))
    return daily.join(files.read_parquet(spark, path, located.schema), MARKET).groupBy("product_name", "date_of_pricing").applyInArrow(
        lambda offers: best_in_reach(offers, reach_km),
        "state_name string, market_name string, product_name string, date_of_pricing date, average_price decimal(36,2), "
        "best_state_name string, best_market_name string, best_price decimal(36,2), distance_km double")
