"""Price history and trend queries.

An observation is a station's lowest non-null price for a product at one capture time. A series is
the time-ordered observations of one station and product. A step is a pair of consecutive
observations, regardless of the gap between them. When a selection filters by period, the first
step of each series still starts from the last price before that period.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.functions.prices import price_summary
from forecourt.functions.times import HOUR, slot_floor
from forecourt.operators import rankings, rivals, series, trends
from forecourt.operators.dedupe import get_min_prices
from forecourt.operators.star import EVERYTHING, STATION_SERIES, Selection
from forecourt.operators.timeline import Analysis, ChunkedTimeline, apply_per_series
from forecourt.plans.inputs import ID_SERIES_KEY, GoldTables


def price_trend(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the mean, minimum and maximum price per product and capture time."""
    gold = GoldTables(spark, root, selection)
    observations = get_min_prices(gold.period_facts, [*ID_SERIES_KEY, INGESTION_TS])
    return gold.named(
        observations.groupBy("product_key", INGESTION_TS).agg(
            *price_summary("stations")
        )
    )


def report_selection_history(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Summarize the selected stations' prices per capture, with rise, cut and unchanged counts."""
    gold = GoldTables(spark, root, selection)
    prices = gold.facts_from(selection.start, STATION_SERIES)
    steps = selection.of_period(
        apply_per_series(prices, STATION_SERIES, series.variation)
    )
    return gold.named(
        trends.summarize_changes_by_capture(
            steps.join(gold.stations, "station_key", "left_semi")
        )
    )


def report_evolution_page(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return each province's price trend by three-hour slot, with the change from the previous slot.

    A slot that partly overlaps the period includes only the observations inside the period.
    """
    gold = GoldTables(spark, root, selection)
    prices = gold.facts_from(
        selection.start and slot_floor(selection.start), STATION_SERIES
    )
    closes = gold.described(trends.get_slot_closes(prices, STATION_SERIES))
    return trends.compute_province_trends(closes, selection.start)


def station_drillthrough(
    spark: SparkSession, root: str, ideess: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return one station's attributes, prices and price changes over a period."""
    gold = GoldTables(spark, root, replace(selection, stations=[ideess]))
    timeline = ChunkedTimeline(STATION_SERIES)
    observations = timeline.observations(
        gold.facts_from(selection.start, STATION_SERIES)
    )
    station_cols = ["ideess", "rotulo", "direccion", "municipio", "provincia"]
    return gold.described(
        selection.of_period(series.variation(observations, timeline))
    ).select(
        "station_key",
        "product",
        INGESTION_TS,
        *station_cols,
        PRICE,
        "previous_price",
        "delta",
        "direction",
    )


def price_variation(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return each observation with its delta and direction relative to the previous one."""
    gold = GoldTables(spark, root, selection)
    return selection.of_period(_analyze_series(gold, series.variation, selection.start))


def price_change_events(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return each price change with its timestamp, delta and the time the previous price was set."""
    # The previous price may have been set at any time, so read the full history before the period.
    return (
        selection.of_period(
            _analyze_series(GoldTables(spark, root, selection), series.price_settings)
        )
        .filter(F.isnotnull("previous_price"))
        .select(
            "ideess",
            "product",
            INGESTION_TS,
            "previous_price",
            PRICE,
            "delta",
            "previous_since",
        )
    )


def price_runs(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Split each series into contiguous runs of rising, falling or stable prices."""
    return _analyze_series(
        GoldTables(spark, root, selection), series.runs, selection.start
    )


def recent_price_summary(
    spark: SparkSession, root: str, selection: Selection = EVERYTHING, days: int = 7
) -> DataFrame:
    """Summarize each series over a lookback window of ``days`` ending at the latest observation."""
    gold = GoldTables(spark, root, selection)
    return gold.named(
        apply_per_series(
            gold.recent_facts(timedelta(days)), ID_SERIES_KEY, series.summary
        )
    )


def rival_price_response(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Measure how often each brand reprices first, and how often and how fast local rivals follow."""
    gold = GoldTables(spark, root)
    changes = gold.described(
        apply_per_series(gold.facts, STATION_SERIES, series.changes)
    )
    return rivals.compute_rival_responses(changes, hours * HOUR)


def daily_price_states(spark: SparkSession, root: str) -> DataFrame:
    """Return daily open, high, low and close per series, forward-filling days without a capture."""
    return _analyze_series(GoldTables(spark, root), series.daily_states)


def time_weighted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Return the time-weighted mean price per series, avoiding bias from irregular captures."""
    return _analyze_series(GoldTables(spark, root), series.time_weighted_mean)


def price_trend_slopes(spark: SparkSession, root: str) -> DataFrame:
    """Return the linear trend slope and price standard deviation of each series."""
    return _analyze_series(GoldTables(spark, root), series.slopes)


def price_change_timing(
    spark: SparkSession, root: str, zone: str = "Europe/Madrid"
) -> DataFrame:
    """Summarize observed price rises and cuts by local weekday and hour."""
    gold = GoldTables(spark, root)
    steps = apply_per_series(gold.facts, ID_SERIES_KEY, series.variation)
    return gold.named(trends.summarize_change_timing(steps, zone))


def calendar_price_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up prices over the time dimension: day, month, year and total."""
    gold = GoldTables(spark, root)
    return gold.named(trends.rollup_by_calendar(gold.facts, gold.datetimes))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate daily price percentiles per product, for bands around the trend line."""
    gold = GoldTables(spark, root)
    return gold.named(trends.estimate_daily_quantiles(gold.facts))


def province_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Return each province's daily price rank and its day-over-day change."""
    gold = GoldTables(spark, root)
    closes = gold.described(trends.get_daily_closes(gold.facts, STATION_SERIES))
    return rankings.build_province_rank_history(closes)


def brand_repricing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Return the count and mean size of each brand's rises and cuts, and its median hold time."""
    gold = GoldTables(spark, root)
    price_events = apply_per_series(gold.facts, STATION_SERIES, series.price_settings)
    return trends.build_repricing_profile(gold.described(price_events))


def petrol_diesel_spread(spark: SparkSession, root: str) -> DataFrame:
    """Return the same-station petrol-diesel spread by province and day."""
    gold = GoldTables(spark, root)
    pairs = trends.get_daily_fuel_pairs(gold.named(gold.facts))
    return trends.compute_province_spreads(pairs.join(gold.stations, "station_key"))


def _analyze_series(
    gold: GoldTables, analysis: Analysis, start: datetime | None = None
) -> DataFrame:
    return gold.named(
        apply_per_series(gold.facts_from(start, ID_SERIES_KEY), ID_SERIES_KEY, analysis)
    )
