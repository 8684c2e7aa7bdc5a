"""Queries that fit price models on the GOLD tables and return their results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from forecourt.columns import PRICE
from forecourt.feed import DIESEL
from forecourt.models import bands, effects, forecast, regimes, segments
from forecourt.operators.dedupe import get_latest_prices
from forecourt.operators.star import STATION_SERIES, Selection
from forecourt.operators.trends import get_daily_closes
from forecourt.plans.inputs import ID_SERIES_KEY, GoldTables
from forecourt.sources.scratch import materialize, create_scratch_folder
from forecourt.sources.tables import FORECAST_SCORES, PRICE_EFFECTS
from forecourt.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def learned_price_bands(spark: SparkSession, root: str, count: int = 3) -> DataFrame:
    """Assign each current price to a band by clustering the prices of its product."""
    gold = GoldTables(spark, root)
    current_prices = gold.named(get_latest_prices(gold.facts, ID_SERIES_KEY))
    return bands.fit_price_bands(
        current_prices.select("ideess", "product", PRICE), count
    )


def station_pricing_segments(
    spark: SparkSession, root: str, product: str = DIESEL.name, count: int = 4
) -> DataFrame:
    """Segment stations by typical price level and repricing frequency."""
    gold = GoldTables(spark, root, Selection(products=[product]))
    daily_closes = get_daily_closes(gold.facts, ["ideess"])
    return segments.segment_stations(segments.pricing_features(daily_closes), count)


def expected_price_model(
    spark: SparkSession, root: str, model_root: str | None = None
) -> DataFrame:
    """Return each current price with the expected price for the station's province and brand.

    The fitted effects are written to the table ``price_effects`` under ``model_root``.
    """
    features = materialize(_read_price_features(spark, root))
    load_result = _open_model_warehouse(spark, model_root).replace(
        PRICE_EFFECTS, effects.fit_effects(features)
    )
    return effects.with_expected_price(features, load_result.written())


def price_effects(spark: SparkSession, root: str) -> DataFrame:
    """Estimate additive province and brand effects on each product's mean price, all else equal."""
    return effects.fit_effects(_read_price_features(spark, root))


def next_day_price_forecast(
    spark: SparkSession, root: str, test_days: int = 7, model_root: str | None = None
) -> DataFrame:
    """Forecast closing prices one day ahead over a holdout of the last ``test_days`` days.

    Error metrics for the model and a naive previous-price baseline are logged and written to
    the table ``forecast_scores`` under ``model_root``.
    """
    forecasts = materialize(_run_backtest(spark, root, test_days))
    load_result = _open_model_warehouse(spark, model_root).replace(
        FORECAST_SCORES, forecast.evaluate_forecasts(forecasts)
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("forecast errors per product: %s", load_result.written().collect())
    return forecasts


def forecast_accuracy(spark: SparkSession, root: str, test_days: int = 7) -> DataFrame:
    """Compare each product's holdout forecast error with a naive previous-price baseline."""
    return forecast.evaluate_forecasts(_run_backtest(spark, root, test_days))


def trend_regime_detection(
    spark: SparkSession, root: str, rules: regimes.RegimeRules = regimes.RegimeRules()
) -> DataFrame:
    """Split each province's price series into sustained trend regimes at its turning points."""
    gold = GoldTables(spark, root)
    daily_closes = gold.described(get_daily_closes(gold.facts, STATION_SERIES))
    return regimes.detect_regimes(daily_closes, rules)


def _read_price_features(spark: SparkSession, root: str) -> DataFrame:
    current_prices = GoldTables(spark, root).current()
    return current_prices.select("station_key", "product", "provincia", "rotulo", PRICE)


def _run_backtest(spark: SparkSession, root: str, test_days: int) -> DataFrame:
    gold = GoldTables(spark, root)
    return forecast.backtest(
        gold.named(get_daily_closes(gold.facts, ID_SERIES_KEY)), test_days
    )


def _open_model_warehouse(spark: SparkSession, model_root: str | None) -> Warehouse:
    return Warehouse(spark, model_root or create_scratch_folder(spark, "models"))
