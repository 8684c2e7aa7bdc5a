"""Report queries: the star view, current prices, and territory and brand comparisons.

A station's current price is its latest non-null price, regardless of age. Zero and negative
prices are included.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.functions.times import micros_between
from forecourt.operators import rankings, star
from forecourt.operators.dedupe import get_latest_prices
from forecourt.operators.star import EVERYTHING, Selection
from forecourt.plans.inputs import ID_SERIES_KEY, GoldTables


def star_view(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the denormalized reporting view: facts joined to their three dimensions."""
    gold = GoldTables(spark, root, selection)
    return star.build_star_view(
        gold.period_facts, gold.stations, gold.products, gold.datetimes
    )


def report_slice(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return facts matching the product, province, municipality, brand and time filters."""
    return star_view(spark, root, selection).select(
        "ideess",
        "product",
        INGESTION_TS,
        "fecha",
        PRICE,
        "rotulo",
        "municipio",
        "provincia",
    )


def current_prices(
    spark: SparkSession,
    root: str,
    selection: Selection = EVERYTHING,
    max_age: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return current prices, flagged as stale if over ``max_age`` older than the latest one."""
    current_df = GoldTables(spark, root, selection).current()
    age_micros = micros_between(
        INGESTION_TS, current_df.agg(F.max(INGESTION_TS)).scalar()
    )
    return current_df.select(
        "station_key",
        "product",
        "ideess",
        "rotulo",
        "municipio",
        "provincia",
        INGESTION_TS,
        PRICE,
    ).withColumn("is_stale", age_micros > max_age // timedelta(microseconds=1))


def prices_as_of(spark: SparkSession, root: str, moment: datetime) -> DataFrame:
    """Return the latest price per station and product captured at or before ``moment``."""
    gold = GoldTables(spark, root, Selection(end=moment + timedelta(microseconds=1)))
    return gold.named(get_latest_prices(gold.facts, ID_SERIES_KEY))


def rank_provinces(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Rank provinces by mean current price per product, cheapest first."""
    return rankings.rank_provinces(GoldTables(spark, root, selection).current())


def rank_municipalities(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Rank municipalities across provinces by mean current price per product, cheapest first."""
    current_df = GoldTables(spark, root, selection).current()
    return rankings.rank_by_mean_price(current_df, rankings.LEVELS["municipio"])


def rank_brands(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Rank brands by mean current price per product, cheapest first."""
    return rankings.rank_by_mean_price(
        GoldTables(spark, root, selection).current(), rankings.LEVELS["rotulo"]
    )


def cross_filtered_rankings(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the province, municipality and brand rankings filtered by ``selection``."""
    return rankings.rank_levels(GoldTables(spark, root, selection).current())


def report_territory_page(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return linked rankings for every possible filter on one province, municipality or brand."""
    return rankings.build_linked_rankings(GoldTables(spark, root, selection).current())


def territory_price_rollup(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Roll up current price statistics from municipality to national level."""
    return rankings.rollup_by_territory(GoldTables(spark, root, selection).current())


def brand_local_premium(spark: SparkSession, root: str) -> DataFrame:
    """Compare each brand's current prices with competing brands in the same municipalities."""
    return rankings.compute_brand_premiums(GoldTables(spark, root).current())
