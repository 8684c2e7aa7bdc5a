"""Geospatial queries on current prices. A station is geolocated if lat and lon are in range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.feed import DIESEL
from forecourt.operators import maps
from forecourt.operators.star import EVERYTHING, Selection
from forecourt.plans.inputs import GoldTables

_PLACE = ["municipio", "provincia", "lat", "lon"]


def report_map_page(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return each geolocated station with its current price and price band."""
    return maps.assign_price_bands(GoldTables(spark, root, selection).current()).select(
        "station_key",
        "product",
        "ideess",
        "rotulo",
        *_PLACE,
        INGESTION_TS,
        PRICE,
        "range_position",
        "band",
    )


def extreme_stations(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING, count: int = 10
) -> DataFrame:
    """Return the cheapest and most expensive stations per product, with their locations."""
    return maps.get_price_extremes(
        GoldTables(spark, root, selection).current(), count
    ).select(
        "product",
        "side",
        "place",
        "ideess",
        "rotulo",
        "direccion",
        *_PLACE,
        INGESTION_TS,
        PRICE,
    )


def map_grid_cells(
    spark: SparkSession,
    root: str,
    selection: Selection = EVERYTHING,
    cells_per_degree: Sequence[int] = (1, 10, 100),
) -> DataFrame:
    """Aggregate current prices by grid cell and zoom level, for maps with too many stations."""
    return maps.aggregate_by_grid_cell(
        GoldTables(spark, root, selection).current(), cells_per_degree
    )


def cheapest_nearby_station(
    spark: SparkSession, root: str, radius_km: float = 5.0
) -> DataFrame:
    """Find the cheapest other station nearby, and the saving, for each station and product."""
    return maps.find_cheapest_nearby(GoldTables(spark, root).current(), radius_km)


def local_market_areas(
    spark: SparkSession, root: str, product: str = DIESEL.name, link_km: float = 2.0
) -> DataFrame:
    """Compare each station's price with the prices in its local market.

    Markets are the connected components formed by linking stations within ``link_km``.
    """
    return maps.find_local_markets(
        GoldTables(spark, root, Selection(products=[product])).current(), link_km
    )
