"""Geospatial price analysis: bands, extremes, grid cells, nearby stations and local markets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import PRICE
from forecourt.functions.geo import (
    cartesian_coordinates,
    has_valid_coordinates,
    site_id,
)
from forecourt.functions.prices import mean_price, price_summary, to_thousandths
from forecourt.operators.partitioning import prepare_for_skew_join
from forecourt.operators.proximity import cluster_sites, aggregate_within_radius
from forecourt.sources.scratch import materialize

_SITE_COLUMNS = ["site", "x", "y", "z"]


def assign_price_bands(current_prices: DataFrame) -> DataFrame:
    """Add each geolocated price's position in its product's range, and its equal-width band."""
    located_prices = current_prices.filter(has_valid_coordinates())
    price_ranges = located_prices.groupBy("product").agg(
        F.min(PRICE).alias("low"), F.max(PRICE).alias("high")
    )
    offset = to_thousandths() - to_thousandths("low")
    range_width = to_thousandths("high") - to_thousandths("low")
    band = (
        F.when(offset * 3 < range_width, "cheap")
        .when((offset * 3 < range_width * 2) | (range_width == 0), "middle")
        .otherwise("expensive")
    )
    return located_prices.join(F.broadcast(price_ranges), "product").select(
        *current_prices.columns,
        F.try_divide(offset, range_width).alias("range_position"),
        band.alias("band"),
    )


def get_price_extremes(current_prices: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` lowest and highest prices per product.

    Each task shuffles only its own top-ranked rows.
    """
    sort_key = F.when(F.col("side") == "cheapest", F.col(PRICE)).otherwise(
        -F.col(PRICE)
    )
    rank_window = Window.partitionBy("product", "side").orderBy(
        sort_key, "ideess", "station_key"
    )
    return (
        current_prices.withColumn("side", F.explode(F.lit(["cheapest", "dearest"])))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
    )


def aggregate_by_grid_cell(
    current_prices: DataFrame, resolutions: Sequence[int]
) -> DataFrame:
    """Compute price statistics per product and grid cell at each resolution (cells per degree)."""
    resolution = F.col("cells_per_degree")
    return (
        current_prices.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .groupBy(
            "product",
            resolution,
            F.floor(F.col("lat") * resolution).cast("int").alias("cell_y"),
            F.floor(F.col("lon") * resolution).cast("int").alias("cell_x"),
        )
        .agg(
            *price_summary("stations"),
            F.min(F.struct(PRICE, "ideess"))["ideess"].alias("cheapest_ideess"),
        )
    )


def find_cheapest_nearby(current_prices: DataFrame, radius_km: float) -> DataFrame:
    """For each geolocated price, count other stations within the radius and find the cheapest."""
    # Assign ids in price order so the search compares one number instead of (price, station) pairs.
    sorted_prices = _get_located_prices(current_prices).orderBy(
        PRICE, "station_key", "product"
    )
    offers = materialize(
        sorted_prices.withColumn("offer", F.monotonically_increasing_id())
    )
    site_key = ["site", "product"]
    sites = materialize(
        offers.groupBy(*_SITE_COLUMNS, "product").agg(
            F.count("*").alias("stations"), F.min("offer").alias("best")
        )
    )
    nearby_stats = aggregate_within_radius(
        sites, radius_km, ["product"], {"stations": "sum", "best": "min"}
    )
    # To avoid a self-match, compare a site's cheapest station against its second cheapest.
    rank = F.row_number().over(Window.partitionBy(*site_key).orderBy("offer"))
    second_cheapest = offers.withColumn("place", rank).filter("place = 2")
    site_stats = (
        sites.select(
            *site_key, F.col("stations").alias("here"), F.col("best").alias("first")
        )
        .join(
            second_cheapest.select(*site_key, F.col("offer").alias("second")),
            site_key,
            "left",
        )
        .join(nearby_stats, site_key, "left")
    )
    best_colocated_offer = F.coalesce(F.nullif("first", "offer"), "second")
    offer_lookup = offers.select("offer", "station_key", PRICE)
    return (
        offers.join(prepare_for_skew_join(site_stats), site_key)
        .withColumn("best", F.least("best", best_colocated_offer))
        .join(
            offer_lookup.toDF("best", "best_station_key", "best_price"), "best", "left"
        )
        .select(
            "station_key",
            "product",
            PRICE,
            (F.col("here") - 1 + F.coalesce("stations", F.lit(0))).alias("neighbours"),
            "best_station_key",
            "best_price",
            (F.col(PRICE) - F.col("best_price")).alias("saving"),
        )
    )


def find_local_markets(current_prices: DataFrame, radius_km: float) -> DataFrame:
    """Return each geolocated price of a single product with its local market's statistics.

    A market is a connected component of stations, linked when within ``radius_km`` of each other.
    """
    offers = materialize(_get_located_prices(current_prices))
    clusters = cluster_sites(offers.select(*_SITE_COLUMNS).distinct(), radius_km)
    members = materialize(
        offers.join(clusters, "site").select("station_key", PRICE, "group")
    )
    markets = members.groupBy("group").agg(
        F.min("station_key").alias("market_key"),
        F.count("*").alias("market_stations"),
        F.min(PRICE).alias("market_min_price"),
        mean_price().alias("market_avg_price"),
    )
    return members.join(prepare_for_skew_join(markets), "group").drop("group")


def _get_located_prices(current_prices: DataFrame) -> DataFrame:
    """Return the prices with valid coordinates, adding their site id and Cartesian position."""
    located_prices = current_prices.filter(has_valid_coordinates()).withColumns(
        {"site": site_id(), **cartesian_coordinates()}
    )
    return located_prices.select("station_key", "product", PRICE, *_SITE_COLUMNS)
