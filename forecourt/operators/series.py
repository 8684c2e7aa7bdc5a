"""Price series analyses. Each takes observations and a timeline, as ``apply_per_series`` expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.functions.prices import direction, to_thousandths
from forecourt.functions.times import DAY, micros_between, utc_date
from forecourt.operators.timeline import Timeline

_PREVIOUS_PRICE = {"previous_price": PRICE}


def variation(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``previous_price``, ``delta`` and ``direction`` to every observation."""
    return _with_delta(timeline.look_back(observations, _PREVIOUS_PRICE))


def changes(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the observations where the price changed, excluding the first of each series."""
    is_changed = F.col("previous_price") != F.col(PRICE)
    return _with_delta(
        timeline.look_back(observations, _PREVIOUS_PRICE, keep=is_changed)
    )


def price_settings(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each series' first observation and price changes, with details of the previous price.

    ``previous_since`` is when the previous price was set. ``previous_delta`` is the change that set
    it, or null if the series started at that price.
    """
    is_new_price = ~F.col("previous_price").eqNullSafe(F.col(PRICE))
    new_prices = _with_delta(
        timeline.look_back(observations, _PREVIOUS_PRICE, keep=is_new_price)
    )
    return timeline.look_back(
        new_prices, {"previous_since": INGESTION_TS, "previous_delta": "delta"}
    )


def runs(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Return maximal runs of steps in the same direction; adjacent runs share an observation."""
    steps = timeline.look_back(
        observations,
        {**_PREVIOUS_PRICE, "start_ts": INGESTION_TS},
        keep=F.isnotnull("start_ts"),
    ).withColumns(
        {
            "direction": direction(F.col(PRICE), F.col("previous_price")),
            "steps": F.lit(1),
            "moved": to_thousandths() - to_thousandths("previous_price"),
        }
    )
    return timeline.merge_spans(steps, "direction", ["steps", "moved"]).select(
        *timeline.series,
        "start_ts",
        F.col(INGESTION_TS).alias("end_ts"),
        "direction",
        "steps",
        (F.col("moved").cast("decimal(11,0)") / 1000)
        .cast("decimal(11,3)")
        .alias("net_change"),
    )


def summary(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each series' observation count and its first, last, minimum and maximum price."""
    return (
        observations.groupBy(*timeline.series)
        .agg(
            F.count("*").alias("observations"),
            F.min_by(PRICE, INGESTION_TS).alias("first_price"),
            F.max_by(PRICE, INGESTION_TS).alias("last_price"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
        )
        .withColumn("net_change", F.col("last_price") - F.col("first_price"))
    )


def daily_states(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute OHLC prices per series and UTC day, forward-filling gaps with the last close."""
    ohlc_exprs = {
        "open_price": F.min_by(PRICE, INGESTION_TS),
        "min_price": F.min(PRICE),
        "max_price": F.max(PRICE),
        "close_price": F.max_by(PRICE, INGESTION_TS),
    }
    daily_prices = observations.groupBy(
        *timeline.series, utc_date(INGESTION_TS).alias("day")
    ).agg(
        F.count("*").alias("observations"),
        *(expr.alias(name) for name, expr in ohlc_exprs.items()),
    )
    # With one row per day, even a hot series is short enough for a plain window.
    next_day = F.lead("day").over(Window.partitionBy(*timeline.series).orderBy("day"))
    is_observed = F.col("fecha") == F.col("day")
    return (
        daily_prices.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
        )
        .withColumn("fecha", F.date_add("day", "offset"))
        .select(
            *timeline.series,
            "fecha",
            F.when(is_observed, F.col("observations"))
            .otherwise(0)
            .alias("observations"),
            *(
                F.when(is_observed, F.col(name))
                .otherwise(F.col("close_price"))
                .alias(name)
                for name in ohlc_exprs
            ),
        )
    )


def time_weighted_mean(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute each series' mean price, weighting every price by how long it was in effect."""
    duration = micros_between("previous_ts", INGESTION_TS)
    weighted_price = to_thousandths("previous_price").cast("double") * duration
    return (
        timeline.look_back(
            observations, {**_PREVIOUS_PRICE, "previous_ts": INGESTION_TS}
        )
        .groupBy(*timeline.series)
        .agg(
            F.min(INGESTION_TS).alias("first_ts"),
            F.max(INGESTION_TS).alias("last_ts"),
            F.count("*").alias("observations"),
            (F.sum(weighted_price) / F.sum(duration) / 1000).alias("weighted_price"),
        )
    )


def slopes(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute each series' least-squares slope in euros per day and price standard deviation."""
    # Measure from the series origin: averaging epoch times as doubles loses microsecond precision.
    elapsed = micros_between("origin", INGESTION_TS).cast("double")
    price = to_thousandths().cast("double")
    price_varies = F.min(PRICE) != F.max(PRICE)
    slope = F.when(price_varies, F.regr_slope(price, elapsed) * (DAY / 1000)).when(
        F.count("*") > 1, 0.0
    )
    return (
        timeline.with_origin(observations)
        .groupBy(*timeline.series)
        .agg(
            F.count("*").alias("observations"),
            slope.alias("slope_per_day"),
            F.when(price_varies, F.stddev_pop(price) / 1000)
            .otherwise(0.0)
            .alias("price_stddev"),
        )
    )


def _with_delta(df: DataFrame) -> DataFrame:
    price = F.col(PRICE)
    previous = F.col("previous_price")
    return df.withColumns(
        {"delta": price - previous, "direction": direction(price, previous)}
    )
