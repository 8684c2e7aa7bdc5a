"""Filtered access to the GOLD star schema for reports."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.functions.times import get_max_timestamp
from forecourt.operators import star
from forecourt.operators.dedupe import get_latest_prices, drop_null_prices
from forecourt.operators.star import EVERYTHING, Selection
from forecourt.sources.tables import (
    GOLD_DATETIMES,
    GOLD_FACTS,
    GOLD_PRODUCTS,
    GOLD_STATIONS,
)
from forecourt.sources.warehouse import Warehouse

# Identifies a price series by the station's natural key, avoiding a station dimension join.
ID_SERIES_KEY = ["ideess", "product_key"]


class GoldTables:
    """Lazily loaded GOLD tables under ``root``, filtered by ``selection``."""

    def __init__(
        self, spark: SparkSession, root: str, selection: Selection = EVERYTHING
    ) -> None:
        self._warehouse = Warehouse(spark, root)
        self._selection = selection

    @cached_property
    def facts(self) -> DataFrame:
        """All facts up to the period end, since prices from before the period may still apply."""
        return self._facts(None, self._selection.end)

    @cached_property
    def period_facts(self) -> DataFrame:
        """Only the facts captured within the period."""
        return self._facts(self._selection.start, self._selection.end)

    def facts_from(self, start: datetime | None, series_cols: list[str]) -> DataFrame:
        """Return prices from ``start`` to the period end, plus each series' latest prior price.

        Earlier history is aggregated during the scan, which avoids sorting it.
        """
        prices = self._facts(start, self._selection.end).select(
            *series_cols, INGESTION_TS, PRICE
        )
        if start is None:
            return prices
        return prices.unionByName(
            get_latest_prices(self._facts(None, start), series_cols)
        )

    def recent_facts(self, lookback: timedelta) -> DataFrame:
        """Return the period's facts from ``lookback`` before its latest price for a known product.

        The search for that price starts at the latest day partition and doubles its range
        backwards on each attempt.
        """
        days = self._warehouse.written_days(GOLD_FACTS)
        end = self._selection.end
        search_starts = [
            datetime.fromisoformat(days[-(2**n)]) for n in range(len(days).bit_length())
        ]
        for start in [*search_starts, None]:
            prices = star.of_products(
                drop_null_prices(self._facts(start, end)), self.products
            )
            if latest_ts := get_max_timestamp(prices, INGESTION_TS):
                return self._selection.of_period(self._facts(latest_ts - lookback, end))
        return self.facts.limit(0)

    @cached_property
    def stations(self) -> DataFrame:
        """The selected stations, one row per key."""
        return self._selection.of_stations(self._warehouse.read(GOLD_STATIONS))

    @cached_property
    def products(self) -> DataFrame:
        """The selected products."""
        return self._selection.of_products(self._warehouse.read(GOLD_PRODUCTS))

    @cached_property
    def datetimes(self) -> DataFrame:
        """The time dimension."""
        return self._warehouse.read(GOLD_DATETIMES)

    def current(self) -> DataFrame:
        """Return the latest price per selected station and product, with dimension attributes."""
        return star.current_prices(self.facts, self.stations, self.products)

    def named(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected products and replace the product key with its name."""
        return star.with_product_name(df, self.products)

    def described(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected stations and products and add their attributes."""
        return star.join_dimensions(df, self.stations, self.products)

    def _facts(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read facts for a time range, applying all filters at the scan, before any shuffle."""
        facts = self._warehouse.read_period(GOLD_FACTS, start, end)
        if self._selection.narrows_stations:
            facts = star.of_stations(facts, self.stations)
        return (
            facts
            if self._selection.products is None
            else star.of_products(facts, self.products)
        )
