"""Fits price bands by optimal one-dimensional k-means over a histogram of prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.prices import to_thousandths


def fit_price_bands(prices: DataFrame, num_bands: int = 3) -> DataFrame:
    """Add each price's ``band``, numbered from 1 for the cheapest, and its ``band_mean``.

    Per product, the bands minimise the within-band sum of squares. The fit uses only one count per
    distinct price, and there are at most a thousand distinct prices per euro.
    """

    def fit_product_bands(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("value")
        values = histogram["value"].to_numpy()
        weights = histogram["count"].to_numpy(float)
        starts = find_optimal_breaks(
            values.astype(float), weights, min(num_bands, len(values))
        )
        means = np.add.reduceat(values * weights, starts) / np.add.reduceat(
            weights, starts
        )
        return pd.DataFrame(
            {
                "product": histogram["product"].iloc[0],
                "band": np.arange(1, len(starts) + 1),
                "low": values[starts],
                "high": np.maximum.reduceat(values, starts),
                "band_mean": means / 1000,
            }
        )

    band_ranges = (
        prices.groupBy("product", to_thousandths().alias("value"))
        .count()
        .groupBy("product")
        .applyInPandas(
            fit_product_bands,
            "product string, band int, low bigint, high bigint, band_mean double",
        )
    )
    return (
        prices.join(F.broadcast(band_ranges), "product")
        .where(to_thousandths().between(F.col("low"), F.col("high")))
        .select(*prices.columns, "band", "band_mean")
    )


def find_optimal_breaks(
    values: np.ndarray, weights: np.ndarray, num_clusters: int
) -> list[int]:
    """Return each cluster's start index in the least-squares partition of sorted, weighted values.

    The optimal start of the last cluster never decreases as values are added, so each dynamic
    programming layer is solved by divide and conquer in O(n log n) time (Grønlund et al., 2017).
    """
    size = len(values)
    centred = values - np.average(values, weights=weights)
    cum_weights = np.concatenate([[0.0], np.cumsum(weights)])
    cum_sums = np.concatenate([[0.0], np.cumsum(weights * centred)])
    previous_scores = np.concatenate([[-np.inf], cum_sums[1:] ** 2 / cum_weights[1:]])
    backpointers = []
    for layer in range(1, num_clusters):
        best_scores = np.full(size + 1, -np.inf)
        best_starts = np.zeros(size + 1, int)
        stack = [(layer + 1, size, layer, size - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end > max_end:
                continue
            end = (min_end + max_end) // 2
            starts = np.arange(min_start, min(max_start, end - 1) + 1)
            gain = (cum_sums[end] - cum_sums[starts]) ** 2 / (
                cum_weights[end] - cum_weights[starts]
            )
            scores = previous_scores[starts] + gain
            best_scores[end], best_starts[end] = scores.max(), starts[scores.argmax()]
            stack.append((min_end, end - 1, min_start, best_starts[end]))
            stack.append((end + 1, max_end, best_starts[end], max_start))
        previous_scores = best_scores
        backpointers.append(best_starts)

    bounds = [size]
    for best_starts in reversed(backpointers):
        bounds.append(int(best_starts[bounds[-1]]))
    return [0, *reversed(bounds[1:])]
