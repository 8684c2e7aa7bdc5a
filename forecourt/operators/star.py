"""Star schema joins between facts and dimensions, and the report filters applied to them.

The product dimension has one row per product in the feed, so it is always broadcast. The station
and time dimensions grow, so only the rows for their hot keys get a broadcast hint. Spark broadcasts
the rest automatically while it is small, and otherwise shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.columns import PRICE, STATION_ATTRIBUTES, INGESTION_TS
from forecourt.functions.times import in_period
from forecourt.operators.dedupe import deduplicate_dimension, get_latest_prices
from forecourt.operators.partitioning import (
    BUSY_ROWS,
    find_hot_keys,
    repartition_by_keys,
)

STATION_SERIES = ["station_key", "product_key"]

# Up to this many station keys are pushed down as an IN filter instead of being joined.
MAX_LISTED_KEYS = 1000


@dataclass(frozen=True)
class Selection:
    """Report filters, combined with AND. A filter set to ``None`` is ignored.

    Names and station ids must match exactly. The period includes ``start`` and excludes ``end``;
    naive datetimes are treated as UTC.
    """

    products: Sequence[str] | None = None
    provinces: Sequence[str] | None = None
    municipalities: Sequence[str] | None = None
    brands: Sequence[str] | None = None
    start: datetime | None = None
    end: datetime | None = None
    stations: Sequence[str] | None = None

    @property
    def narrows_stations(self) -> bool:
        """Whether any filter on stations is set."""
        filters = (self.provinces, self.municipalities, self.brands, self.stations)
        return any(values is not None for values in filters)

    def of_products(self, products: DataFrame) -> DataFrame:
        """Filter the product dimension to the selected products."""
        return _filter_by_values(products, product=self.products)

    def of_stations(self, stations: DataFrame) -> DataFrame:
        """Deduplicate stations, keeping the first row per key, then apply the station filters."""
        return _filter_by_values(
            deduplicate_dimension(stations, "station_key"),
            provincia=self.provinces,
            municipio=self.municipalities,
            rotulo=self.brands,
            ideess=self.stations,
        )

    def of_period(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ingestion timestamp is in the selected period."""
        return df.filter(in_period(INGESTION_TS, self.start, self.end))


EVERYTHING = Selection()


def with_product_name(df: DataFrame, products: DataFrame) -> DataFrame:
    """Replace ``product_key`` with the product name, dropping rows with unmatched keys."""
    columns = ["product" if name == "product_key" else name for name in df.columns]
    return df.join(F.broadcast(products), "product_key").select(*columns)


def of_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Filter ``facts`` to the given ``products``."""
    return facts.join(F.broadcast(products), "product_key", "left_semi")


def of_stations(
    df: DataFrame, stations: DataFrame, key: str = "station_key"
) -> DataFrame:
    """Filter ``df`` to the given ``stations``, using predicate pushdown when there are few."""
    keys = stations.select(key)
    key_values = [row[key] for row in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return df.filter(F.col(key).isin(key_values))
    return df.join(keys, key, "left_semi")


def join_dimensions(
    df: DataFrame, stations: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the product name and station columns. ``stations`` must have one row per key."""
    return with_product_name(df, products).join(stations, "station_key")


def current_prices(
    facts: DataFrame, stations: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each known station's latest price per product, however old, with its attributes."""
    return join_dimensions(get_latest_prices(facts, STATION_SERIES), stations, products)


def build_star_view(
    facts: DataFrame,
    stations: DataFrame,
    products: DataFrame,
    datetimes: DataFrame,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Inner join the facts to the station, product and time dimensions.

    Station attributes are several times the size of a fact, so they are added after the fact's
    last shuffle. Stations and capture times with at least ``busy_rows`` facts are broadcast: their
    facts are shuffled at most once, by the other join key, and never concentrate in one task.
    """
    calendar_cols = ["fecha", "hora", "dia", "mes", "ano"]
    stations = stations.drop("ideess")
    times = datetimes.select("datetime_key", *calendar_cols)
    joined_dfs = []
    if (hot_keys := find_hot_keys(facts, "station_key", busy_rows)) is not None:
        hot_station_facts, hot_stations, facts = _split_by_keys(
            facts, stations, hot_keys
        )
        joined_dfs.append(
            hot_station_facts.join(times, "datetime_key").join(
                hot_stations, "station_key"
            )
        )
    if (hot_keys := find_hot_keys(facts, "datetime_key", busy_rows)) is not None:
        hot_time_facts, hot_times, facts = _split_by_keys(facts, times, hot_keys)
        # Sorted by station, the repeated attributes compress very well when the view is written.
        with_stations = repartition_by_keys(hot_time_facts, "station_key").join(
            stations.hint("merge"), "station_key"
        )
        joined_dfs.append(with_stations.join(hot_times, "datetime_key"))
    joined_dfs.append(facts.join(times, "datetime_key").join(stations, "station_key"))
    return with_product_name(
        reduce(DataFrame.unionByName, joined_dfs), products
    ).select(
        "station_key",
        "product",
        INGESTION_TS,
        PRICE,
        "ideess",
        *STATION_ATTRIBUTES,
        *calendar_cols,
    )


def _split_by_keys(
    facts: DataFrame, dimension: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the facts matching ``keys``, their broadcast dimension rows, and all other facts."""
    return (
        facts.join(keys, keys.columns, "left_semi"),
        F.broadcast(dimension.join(keys, keys.columns, "left_semi")),
        facts.join(keys, keys.columns, "left_anti"),
    )


def _filter_by_values(df: DataFrame, **choices: Sequence[str] | None) -> DataFrame:
    for column, values in choices.items():
        if values is not None:
            df = df.filter(
                F.col(column).isin([values] if isinstance(values, str) else [*values])
            )
    return df
