"""Forecasts each station's next daily close from the median price change in its feature bucket.

The median minimises absolute error and is robust to data entry errors. Buckets are keyed by
product, weekday and recent price change rate; sparse buckets fall back to the product level.
Closes that follow a suspected data entry error go into a separate bucket, which uses the
station's recent median as its base price instead of the outlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import PRICE
from forecourt.functions.prices import to_thousandths
from forecourt.operators.ordering import quantile, with_cumulative_counts
from forecourt.sources.scratch import materialize

# Number of previous closes used for the rolling median and the price change rate, respectively.
LEVEL_LOOKBACK = 5
RATE_LOOKBACK = 14

# Relative deviation from the recent median above which a close is a suspected data entry error.
OUTLIER_THRESHOLD = 0.25

# Minimum number of training days required to fit a drift for a bucket.
MIN_DAYS = 3


def backtest(closes: DataFrame, test_days: int = 7) -> DataFrame:
    """Hold out the last ``test_days`` days of ``closes``, train on the rest and forecast them.

    A close is only forecast if its series has a close on the previous day. The forecast falls back
    to that previous close when training found no improvement over it.
    """
    features = materialize(_with_lag_features(closes))
    is_test = F.col("fecha") > F.date_sub(
        features.agg(F.max("fecha")).scalar(), test_days
    )
    examples = features.filter(F.isnotnull("previous_price"))
    # Small enough to broadcast: there are only a few dozen buckets per product.
    drifts = F.broadcast(_fit_drifts(examples.filter(~is_test)))
    narrow_drifts = (
        drifts.filter(F.col("days") >= MIN_DAYS)
        .drop("days")
        .toDF("narrow", "narrow_drift")
    )
    broad_drifts = drifts.drop("days").toDF("broad", "broad_drift")
    prediction = F.col("base") + F.coalesce("narrow_drift", "broad_drift")
    forecast = F.coalesce(prediction, to_thousandths("previous_price")) / 1000
    return (
        examples.filter(is_test)
        .join(narrow_drifts, "narrow", "left")
        .join(broad_drifts, "broad", "left")
        .select(
            "ideess",
            "product",
            "fecha",
            "previous_price",
            F.col(PRICE).alias("actual_price"),
            forecast.alias("forecast_price"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error of the model and the previous-price baseline per product."""

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(
            F.abs(
                F.col(prediction_col).cast("double")
                - F.col("actual_price").cast("double")
            )
        )

    return forecasts.groupBy("product").agg(
        F.count("*").alias("forecasts"),
        mean_absolute_error("forecast_price").alias("model_mae"),
        mean_absolute_error("previous_price").alias("naive_mae"),
    )


def _with_lag_features(closes: DataFrame) -> DataFrame:
    """Add features from earlier closes only. Window partitions are small, at one row per day."""
    series_window = Window.partitionBy("ideess", "product").orderBy("fecha")
    lagged_closes = [
        F.lag("close", offset).over(series_window)
        for offset in range(1, LEVEL_LOOKBACK + 1)
    ]
    has_previous_day = F.lag("fecha").over(series_window) == F.date_sub("fecha", 1)
    change_rate = F.avg("changed").over(series_window.rowsBetween(-RATE_LOOKBACK, -1))
    previous_close = to_thousandths("previous_price")
    median = F.get("recent", F.floor(F.size("recent") / 2).cast("int"))
    is_outlier = (F.size("recent") >= 3) & (
        F.abs(previous_close - median) > F.abs(median) * OUTLIER_THRESHOLD
    )
    bucket_key = F.concat_ws(
        "/", "product", F.weekday("fecha"), F.rint(F.col("rate") * 4)
    )
    return (
        closes.withColumn("close", to_thousandths())
        .withColumns(
            {
                "previous_price": F.when(
                    has_previous_day, F.lag(PRICE).over(series_window)
                ),
                "recent": F.sort_array(F.array_compact(F.array(*lagged_closes))),
                "changed": (F.col("close") != lagged_closes[0]).cast("int"),
            }
        )
        .withColumn("rate", change_rate)
        .select(
            "ideess",
            "product",
            "fecha",
            PRICE,
            "previous_price",
            F.when(~is_outlier, bucket_key).alias("narrow"),
            F.when(is_outlier, "/suspect").otherwise(F.col("product")).alias("broad"),
            F.when(is_outlier, median).otherwise(previous_close).alias("base"),
        )
    )


def _fit_drifts(train_df: DataFrame) -> DataFrame:
    """Fit each bucket's drift from ``base``, dropping buckets where the previous price beats it.

    Stations follow the same market on a given day, so each day counts as one observation. The
    drift is the price change that the median station reached or exceeded on 90% of days.
    """
    daily_key = ["situation", "fecha"]
    residual = to_thousandths() - F.col("base")
    residual_counts = (
        train_df.withColumn("situation", F.explode(F.array("narrow", "broad")))
        .groupBy(*daily_key, residual.alias("miss"))
        .agg(
            F.count("*").alias("count"),
            F.sum(
                F.abs(to_thousandths() - to_thousandths("previous_price"))
                - F.abs(residual)
            ).alias("gain"),
        )
    )
    p10 = F.percentile("move", 0.1)
    p90 = F.percentile("move", 0.9)
    drift = (
        F.when(F.count("*") < MIN_DAYS, 0)
        .when(p10 > 0, p10)
        .when(p90 < 0, p90)
        .otherwise(0)
    )
    return (
        with_cumulative_counts(residual_counts, daily_key, "miss")
        .groupBy(*daily_key)
        .agg(quantile("miss", 50).alias("move"), F.sum("gain").alias("gain"))
        .groupBy("situation")
        .agg(
            F.count("*").alias("days"),
            drift.alias("drift"),
            F.sum("gain").alias("gain"),
        )
        .filter(F.col("gain") >= 0)
        .drop("gain")
    )
