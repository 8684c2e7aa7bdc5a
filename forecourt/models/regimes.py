"""Segments each province's price series into sustained rising, falling and stable periods."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.prices import to_thousandths

_SERIES_KEY = ["product", "provincia"]
_SCHEMA = (
    "product string, provincia string, start_date date, end_date date, regime string, days int, "
    "start_price double, end_price double, slope_per_day double"
)


@dataclass(frozen=True)
class RegimeRules:
    """Thresholds for regime detection. Prices are in euros per litre."""

    # Minimum duration of a sustained price, and of a period unless the whole series is shorter.
    min_days: int = 3
    # A period is stable if its absolute price change per day is below this value.
    stable_slope: float = 0.001
    # Fluctuations below this size never produce a change point, however smooth the series is.
    noise_floor: float = 0.002


def detect_regimes(closes: DataFrame, rules: RegimeRules = RegimeRules()) -> DataFrame:
    """Detect regimes in daily station closes, returning one row per product, province and period.

    Adjacent periods share a change point and differ in ``regime``.
    """

    def segment_series(price_changes: pd.DataFrame) -> pd.DataFrame:
        price_series = chained_price_index(price_changes)
        days = np.array([date.toordinal() for date in price_series.index])
        levels = price_series.to_numpy()
        change_points = find_change_points(days, levels, rules)
        regimes = _classify_slopes(
            np.diff(levels[change_points]) / np.diff(days[change_points]), rules
        )
        change_points = np.delete(
            change_points, 1 + np.flatnonzero(regimes[1:] == regimes[:-1])
        )
        start, end = change_points[:-1], change_points[1:]
        slopes = (levels[end] - levels[start]) / (days[end] - days[start])
        return pd.DataFrame(
            {
                **price_changes.iloc[0][_SERIES_KEY],
                "start_date": price_series.index[start],
                "end_date": price_series.index[end],
                "regime": _classify_slopes(slopes, rules),
                "days": days[end] - days[start],
                "start_price": levels[start],
                "end_price": levels[end],
                "slope_per_day": slopes,
            }
        )

    return (
        aggregate_price_changes(closes, rules)
        .groupBy(*_SERIES_KEY)
        .applyInPandas(segment_series, _SCHEMA)
    )


def aggregate_price_changes(closes: DataFrame, rules: RegimeRules) -> DataFrame:
    """Average the smoothed changes between consecutive station closes per product and province.

    Each series has at most one row per date pair, so it fits in one task at any input volume.
    """
    series_window = Window.partitionBy("station_key", "product").orderBy("fecha")
    radius = rules.min_days - 1
    nearby_closes = F.array(
        *(
            F.lead("close", n).over(series_window)
            for n in range(-2 * radius, 2 * radius + 1)
        )
    )
    return (
        closes.withColumn("close", to_thousandths())
        .withColumn("around", nearby_closes)
        .withColumn("level", _rolling_median(F.col("around"), radius))
        .withColumn("since", F.lag("fecha").over(series_window))
        .withColumn("move", F.col("level") - F.lag("level").over(series_window))
        .where(F.isnotnull("since"))
        .groupBy(*_SERIES_KEY, "since", "fecha")
        .agg(
            F.count("*").alias("stations"),
            (F.avg("move") / 1000).alias("move"),
            (F.avg("level") / 1000).alias("mean"),
        )
    )


def _rolling_median(closes: Column, radius: int) -> Column:
    """Return the median of the centre element of ``closes`` and ``radius`` elements on each side.

    Preserves steps and ramps of any size, and removes spikes that revert within ``radius`` closes,
    including data entry errors. At series boundaries the window shifts inwards, and the close is
    clamped between the window's median and its extrapolated trend (Tukey's end rule).
    """

    def count_nulls(start: int) -> Column:
        return radius - F.size(F.array_compact(F.slice(closes, start, radius)))

    shift = count_nulls(radius + 1) - count_nulls(2 * radius + 2)
    window = F.sort_array(
        F.array_compact(F.slice(closes, shift + radius + 1, 2 * radius + 1))
    )
    median = F.get(window, F.shiftright(F.size(window) - 1, 1))
    extrapolated = F.coalesce(2 * median - F.get(closes, 2 * (shift + radius)), median)
    return F.sort_array(F.array(closes[2 * radius], median, extrapolated))[1]


def chained_price_index(price_changes: pd.DataFrame) -> pd.Series:
    """Chain station-level price changes into a daily index, shifted to match the mean price.

    Unlike a simple mean, the index does not jump when a cheap or expensive station starts or stops
    reporting.
    """
    dates, date_indices = np.unique(
        price_changes[["since", "fecha"]], return_inverse=True
    )
    start, end = date_indices.reshape(-1, 2).T
    mean_changes, mean_prices, station_counts = (
        price_changes[["move", "mean", "stations"]].to_numpy(float).T
    )
    levels = np.zeros(len(dates))
    for day in range(1, len(dates)):
        weights = station_counts * (end == day)
        total_weight = weights.sum()
        levels[day] = (
            (levels[start] + mean_changes) @ weights / total_weight
            if total_weight
            else levels[day - 1]
        )
    return pd.Series(
        levels + np.average(mean_prices - levels[end], weights=station_counts), dates
    )


def find_change_points(
    days: np.ndarray, levels: np.ndarray, rules: RegimeRules
) -> np.ndarray:
    """Return the change point indices of the best piecewise linear fit, including both endpoints.

    Uses optimal partitioning (Jackson et al., 2005), with a penalty per change point that scales
    with the estimated noise of the series.
    """
    size = len(days)
    # The median absolute second difference of white noise is 1.65 times its standard deviation.
    noise = np.median(np.abs(np.diff(levels, 2))) / 1.65 if size > 2 else 0.0
    penalty = 4 * max(noise, rules.noise_floor) ** 2 * np.log(size + 1)
    cost = np.concatenate([[0.0], np.full(size - 1, np.inf)])
    previous = np.zeros(size, int)
    for end in range(1, size):
        dx, dy = (days[:end] - days[end]).astype(float), levels[:end] - levels[end]
        slope = dy / dx
        sum_yy, sum_xy, sum_xx = (
            np.cumsum(terms[::-1])[::-1] for terms in (dy**2, dy * dx, dx**2)
        )
        total_cost = (
            cost[:end] + sum_yy - 2 * slope * sum_xy + slope**2 * sum_xx + penalty
        )
        total_cost[-dx < rules.min_days] = np.inf
        cost[end], previous[end] = total_cost.min(), total_cost.argmin()

    change_points = [size - 1]
    while change_points[-1] > 0:
        change_points.append(previous[change_points[-1]])
    return np.array(change_points[::-1])


def _classify_slopes(slopes: np.ndarray, rules: RegimeRules) -> np.ndarray:
    conditions = [slopes >= rules.stable_slope, slopes <= -rules.stable_slope]
    return np.select(conditions, ["rising", "falling"], "stable")
