"""Loads typed stations and prices from flattened captures into SILVER."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from forecourt.columns import STATION_ATTRIBUTES
from forecourt.feed import FUEL_FEED, Feed
from forecourt.jobs.writes import insert_missing, upsert
from forecourt.operators.listings import (
    PRICE_KEY,
    first_prices,
    first_stations,
    get_latest_stations,
    rejected_prices,
)
from forecourt.sources.tables import (
    RAW_CAPTURES,
    REJECTED_PRICES,
    SILVER_PRICES,
    SILVER_STATIONS,
)
from forecourt.sources.warehouse import UNPARTITIONED, LoadResult, Warehouse


def load_stations(warehouse: Warehouse, listings: DataFrame) -> LoadResult:
    """Insert new stations, leaving existing ones unchanged."""
    return insert_missing(
        warehouse, SILVER_STATIONS, first_stations(listings), ["ideess"]
    )


def update_stations(warehouse: Warehouse, listings: DataFrame) -> LoadResult:
    """Upsert stations with their latest attributes."""
    stations = get_latest_stations(listings)
    return upsert(warehouse, SILVER_STATIONS, stations, ["ideess"], STATION_ATTRIBUTES)


def load_prices(
    warehouse: Warehouse,
    listings: DataFrame,
    days: Collection[str] | None = None,
    feed: Feed = FUEL_FEED,
    precedence: str = "ingestion_id",
) -> LoadResult:
    """Append new, valid prices from the listings for ``days``; existing rows are never updated."""
    prices = first_prices(listings, feed, precedence)
    return insert_missing(warehouse, SILVER_PRICES, prices, PRICE_KEY, days)


def quarantine_prices(
    warehouse: Warehouse,
    days: Collection[str] = (UNPARTITIONED,),
    feed: Feed = FUEL_FEED,
) -> LoadResult:
    """Rebuild the rejected prices table for ``days``, or for all of RAW by default."""
    rejected = rejected_prices(warehouse.read_for_parsing(RAW_CAPTURES, days), feed)
    return warehouse.replace(REJECTED_PRICES, rejected, days)
