"""Deduplicates by key using aggregates, so hot keys are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.columns import PRICE, INGESTION_TS


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its first row's ``order_cols``, sorted by them ascending, nulls last."""
    return df.groupBy(*key_cols).agg(*_first_row_aggs(order_cols))


def deduplicate_dimension(dimension: DataFrame, join_key: str) -> DataFrame:
    """Keep the first row per ``join_key``, ordered by all columns, to prevent join fan-out.

    The key is taken from the selected row rather than the grouping column. This gives a shuffle
    join its own exchange on this side, without which Spark cannot split a skewed partition.
    """
    return (
        dimension.groupBy(F.col(join_key).alias("_key"))
        .agg(*_first_row_aggs(dimension.columns))
        .drop("_key")
    )


def drop_null_prices(prices: DataFrame) -> DataFrame:
    """Drop rows with a null price. Zero and negative prices are kept."""
    return prices.filter(F.col(PRICE).isNotNull())


def get_min_prices(prices: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the lowest non-null price for each key."""
    return drop_null_prices(prices).groupBy(*key_cols).agg(F.min(PRICE).alias(PRICE))


def get_latest_prices(
    prices: DataFrame, key_cols: Sequence[str], long_runs: bool = True
) -> DataFrame:
    """Return the latest non-null price and its timestamp per key, breaking ties by lowest price.

    Selecting by timestamp and price requires a sort. Set ``long_runs`` when keys repeat the same
    price many times: a hash aggregate per distinct price then runs first to reduce the sort input.
    """
    candidates = drop_null_prices(prices)
    if long_runs:
        candidates = candidates.groupBy(*key_cols, PRICE).agg(
            F.max(INGESTION_TS).alias(INGESTION_TS)
        )
    latest = F.min(F.struct(-F.unix_micros(INGESTION_TS), PRICE, INGESTION_TS))
    return candidates.groupBy(*key_cols).agg(
        latest[INGESTION_TS].alias(INGESTION_TS), latest[PRICE].alias(PRICE)
    )


def _first_row_aggs(order_cols: Sequence[str]) -> list[Column]:
    """Build aggregates that extract the first row's ``order_cols`` from a single struct minimum."""
    first_row = F.min(
        F.struct(*(field for name in order_cols for field in (F.isnull(name), name)))
    )
    return [first_row[name].alias(name) for name in order_cols]
