"""Parameterized queries bound to example arguments for the sample warehouses."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.feed import DIESEL, PETROL
from forecourt.operators.star import Selection
from forecourt.plans import history, layers, reports

POLLED_STATION = "514"
THREE_WEEKS = Selection(start=datetime(2025, 1, 6), end=datetime(2025, 1, 27))
MAIN_MARKET = Selection(
    products=(DIESEL.name, PETROL.name), provinces=("VALDRAMIRA",), brands=("ZURVANA",)
)


def station_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the SILVER price history of the continuously polled station."""
    return layers.station_price_history(spark, root, POLLED_STATION)


def stations_in_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Return the stations in one large municipality."""
    return layers.stations_in_municipality(spark, root, "Outes")


def report_slice(spark: SparkSession, root: str) -> DataFrame:
    """Return three weeks of fuel prices for two brands in the largest province."""
    period = {"start": THREE_WEEKS.start, "end": THREE_WEEKS.end}
    selection = replace(MAIN_MARKET, brands=("ZURVANA", "OLMEXIA"), **period)
    return reports.report_slice(spark, root, selection)


def prices_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Return all prices as of noon on 2025-01-15."""
    return reports.prices_as_of(spark, root, datetime(2025, 1, 15, 12))


def cross_filtered_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Return the province, municipality and brand rankings, cross-filtered by the largest brand."""
    return reports.cross_filtered_rankings(
        spark, root, Selection(brands=MAIN_MARKET.brands)
    )


def station_drillthrough(spark: SparkSession, root: str) -> DataFrame:
    """Return a three-week drill-through for the continuously polled station."""
    return history.station_drillthrough(spark, root, POLLED_STATION, THREE_WEEKS)


def report_selection_history(spark: SparkSession, root: str) -> DataFrame:
    """Return a two-week history for the largest brand in the largest province, starting mid-slot."""
    selection = replace(
        MAIN_MARKET, start=datetime(2025, 1, 13, 1), end=datetime(2025, 1, 27, 1)
    )
    return history.report_selection_history(spark, root, selection)
