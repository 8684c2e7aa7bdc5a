"""Builds star schema rows from SILVER: dimension members and facts with their surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.columns import INGESTION_TS
from forecourt.feed import FUEL_FEED, Feed
from forecourt.functions.keys import datetime_key, station_key
from forecourt.functions.times import calendar_parts
from forecourt.operators.dedupe import deduplicate_dimension, get_min_prices


def build_station_dimension(stations: DataFrame) -> DataFrame:
    """Build one dimension row per SILVER station id, with the surrogate key to use if it is new."""
    return deduplicate_dimension(stations, "ideess").select(
        station_key(F.col("ideess")).alias("station_key"), "*"
    )


def build_product_dimension(spark: SparkSession, feed: Feed = FUEL_FEED) -> DataFrame:
    """Build one dimension row per product in the feed."""
    members = [
        F.struct(
            F.lit(product.key).alias("product_key"),
            F.lit(product.name).alias("product"),
        )
        for product in feed.products
    ]
    return spark.tvf.inline(F.array(*members))


def get_capture_times(prices: DataFrame) -> DataFrame:
    """Return the distinct capture timestamps in ``prices``."""
    return prices.select(INGESTION_TS).distinct()


def build_datetime_dimension(
    capture_times: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Build dimension rows from distinct capture times, with calendar fields in ``time_zone``."""
    keyed_times = capture_times.select(
        datetime_key(INGESTION_TS).alias("datetime_key"), INGESTION_TS
    )
    return keyed_times.withColumns(calendar_parts(INGESTION_TS, time_zone))


def aggregate_to_fact_grain(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate SILVER prices to the fact grain: the lowest per station, known product and time."""
    keyed_prices = prices.join(
        F.broadcast(_keys(products, "product", "product_key")), "product"
    )
    return get_min_prices(keyed_prices, ["ideess", "product_key", INGESTION_TS])


def with_dimension_keys(
    prices: DataFrame, stations: DataFrame, datetimes: DataFrame
) -> DataFrame:
    """Add station and datetime keys, using the lowest if several match. Drop unmatched rows."""
    with_station_keys = prices.join(_keys(stations, "ideess", "station_key"), "ideess")
    return with_station_keys.join(
        _keys(datetimes, INGESTION_TS, "datetime_key"), INGESTION_TS
    )


def _keys(dimension: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    return deduplicate_dimension(
        dimension.select(natural_key, surrogate_key), natural_key
    )
