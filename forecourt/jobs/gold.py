"""Merge SILVER into the GOLD star schema. Existing keys are preserved and no rows are deleted.

Each merge covers all of SILVER, or only the price partitions for the given ``days``. If a new
dimension member's surrogate key collides with another, that merge fails without writing anything.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import functions as F

from forecourt.columns import ACTION, INSERTED, PRICE, STATION_ATTRIBUTES, INGESTION_TS
from forecourt.feed import FUEL_FEED, Feed
from forecourt.functions.keys import datetime_key_range
from forecourt.jobs.writes import insert_missing, run_concurrent_writes, store_changes
from forecourt.operators import dimensions
from forecourt.operators.merge import (
    missing_keys,
    detect_changes,
    assert_no_key_collisions,
)
from forecourt.operators.star import of_stations
from forecourt.sources.tables import (
    GOLD_DATETIMES,
    GOLD_FACTS,
    GOLD_PRODUCTS,
    GOLD_STATIONS,
    SILVER_PRICES,
    SILVER_STATIONS,
)
from forecourt.sources.warehouse import LoadResult, Warehouse, collect_partitions


def merge_stations(warehouse: Warehouse) -> LoadResult:
    """Upsert the station dimension (SCD Type 1). Nulls also overwrite existing attributes."""
    source_df = dimensions.build_station_dimension(warehouse.read(SILVER_STATIONS))
    target_df = warehouse.read(GOLD_STATIONS)
    changes_df = detect_changes(target_df, source_df, ["ideess"], STATION_ATTRIBUTES)
    changes_df = assert_no_key_collisions(changes_df, target_df, "station_key")
    return store_changes(
        warehouse, GOLD_STATIONS, changes_df, ["ideess"], STATION_ATTRIBUTES
    )


def find_backfill_days(warehouse: Warehouse) -> list[str]:
    """Return the days with SILVER prices for stations not yet in the station dimension."""
    read = warehouse.read
    new_stations_df = read(SILVER_STATIONS).join(
        read(GOLD_STATIONS), "ideess", "left_anti"
    )
    return collect_partitions(
        SILVER_PRICES, of_stations(read(SILVER_PRICES), new_stations_df, "ideess")
    )


def merge_products(warehouse: Warehouse, feed: Feed = FUEL_FEED) -> LoadResult:
    """Insert feed products that are missing from the product dimension."""
    products_df = dimensions.build_product_dimension(warehouse.spark, feed)
    return insert_missing(warehouse, GOLD_PRODUCTS, products_df, ["product"])


def merge_datetimes(
    warehouse: Warehouse, days: Collection[str] | None = None, zone: str = "UTC"
) -> LoadResult:
    """Insert new capture timestamps into the dimension, with calendar attributes in ``zone``."""
    timestamps_df = dimensions.get_capture_times(warehouse.read(SILVER_PRICES, days))
    missing_df = missing_keys(
        warehouse.read(GOLD_DATETIMES, days), timestamps_df, INGESTION_TS
    )
    inserts_df = dimensions.build_datetime_dimension(missing_df, zone).withColumn(
        ACTION, F.lit(INSERTED)
    )
    target_df = warehouse.read(GOLD_DATETIMES)
    if days:
        target_df = target_df.filter(
            F.col("datetime_key").between(*datetime_key_range(days))
        )
    return warehouse.append(
        GOLD_DATETIMES, assert_no_key_collisions(inserts_df, target_df, "datetime_key")
    )


def merge_facts(
    warehouse: Warehouse, days: Collection[str] | None = None
) -> LoadResult:
    """Upsert facts: update changed prices and insert new rows that match every dimension."""
    days = warehouse.days(SILVER_PRICES) if days is None else days
    read, merge_key = warehouse.read, GOLD_FACTS.key
    prices_df = dimensions.aggregate_to_fact_grain(
        read(SILVER_PRICES, days), read(GOLD_PRODUCTS)
    )
    changes_df = detect_changes(read(GOLD_FACTS, days), prices_df, merge_key, [PRICE])
    # Most prices are already loaded, so join only the changes to the two growing dimensions.
    keyed_df = dimensions.with_dimension_keys(
        changes_df, read(GOLD_STATIONS), read(GOLD_DATETIMES, days)
    )
    return store_changes(warehouse, GOLD_FACTS, keyed_df, merge_key, [PRICE])


def refresh_gold(
    warehouse: Warehouse,
    days: Collection[str] | None = None,
    feed: Feed = FUEL_FEED,
    zone: str = "UTC",
) -> list[LoadResult]:
    """Merge the three dimensions before the facts to preserve referential integrity."""
    dimension_results = run_concurrent_writes(
        warehouse,
        lambda: merge_stations(warehouse),
        lambda: merge_products(warehouse, feed),
        lambda: merge_datetimes(warehouse, days, zone),
    )
    return [*dimension_results, merge_facts(warehouse, days)]
