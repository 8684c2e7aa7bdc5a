"""Segments stations by median price and price change rate using k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import PRICE
from forecourt.functions.prices import to_thousandths
from forecourt.sources.scratch import materialize

# Iteration stops once at most this fraction of stations would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.005

_FEATURES = {"x": "typical_price", "y": "change_rate"}
_CELLS_PER_UNIT = 24
_RESTARTS = 12
_MAX_PASSES = 100


def pricing_features(closes: DataFrame) -> DataFrame:
    """Return the median close and price change rate of each station with at least two closes."""
    previous_price = F.lag(PRICE).over(Window.partitionBy("ideess").orderBy("fecha"))
    return (
        closes.withColumn("changed", F.col(PRICE) != previous_price)
        .groupBy("ideess")
        .agg(
            (F.median(to_thousandths()) / 1000).alias("typical_price"),
            F.avg(F.col("changed").cast("int")).alias("change_rate"),
        )
        .filter(F.isnotnull("change_rate"))
    )


def segment_stations(
    features: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` (1 is the cheapest) by running k-means on the standardised features.

    Multiple initialisations run on a small grid summary of the stations. The best one is then
    refined on the full dataset, which usually takes one or two iterations.
    """
    points = _standardise(materialize(features))
    cells = _grid_summary(points)
    if not len(cells):
        return points.select(*features.columns, F.lit(1).alias("segment"))
    centres = _refine_centres(
        points, sorted(_init_centres(cells, num_segments, seed)), num_segments
    )
    return points.select(
        *features.columns, (_nearest_centre(centres) + 1).alias("segment")
    )


def _standardise(features: DataFrame) -> DataFrame:
    stats = features.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name)).alias(
                axis
            )
            for axis, name in _FEATURES.items()
        )
    ).first()
    scaled = {}
    for axis, name in _FEATURES.items():
        mean, stddev, has_variance = stats[axis]
        scaled[axis] = (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
    return features.withColumns(scaled)


def _grid_summary(points: DataFrame) -> np.ndarray:
    """Collect the mean x, mean y and point count of each non-empty grid cell.

    Cell size grows with distance from the origin, so even a trillion stations occupy fewer than
    half a million cells.
    """
    cell_key = [F.floor(F.asinh(axis) * _CELLS_PER_UNIT) for axis in _FEATURES]
    cells = points.groupBy(*cell_key).agg(F.avg("x"), F.avg("y"), F.count("*"))
    return np.array([row[2:] for row in sorted(cells.collect())], dtype=float)


def _init_centres(
    cells: np.ndarray, num_segments: int, seed: int
) -> list[tuple[float, float]]:
    """Return the centres from the best of several weighted k-means++ runs over the grid cells."""
    points, weights = cells[:, :2], cells[:, 2]
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < num_segments and sampling_weights.any():
            new_centre = points[
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            ]
            centres = np.vstack([centres, new_centre])
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_PASSES):
            labels = squared_distances(centres).argmin(axis=1)
            previous_centres = centres.copy()
            for index in np.unique(labels):
                centres[index] = np.average(
                    points, axis=0, weights=weights * (labels == index)
                )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    runs = (run_kmeans() for _ in range(_RESTARTS))
    best_centres = min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return [tuple(centre) for centre in best_centres.tolist()]


def _refine_centres(
    points: DataFrame, centres: list[tuple[float, float]], num_segments: int
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm on all stations.

    If there are too few clusters, split the one with the largest within-cluster sum of squares.
    """
    for _ in range(_MAX_PASSES):
        point = F.struct("x", "y")
        clusters = (
            points.groupBy(_nearest_centre(centres).alias("index"))
            .agg(
                F.struct(F.avg("x"), F.avg("y")).alias("mean"),
                (F.count("*") * (F.var_pop("x") + F.var_pop("y"))).alias("scatter"),
                F.min(point).alias("least"),
                F.max(point).alias("greatest"),
            )
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in sorted(clusters)]
        splittable = [
            cluster for cluster in clusters if cluster.least != cluster.greatest
        ]
        if len(means) < num_segments and splittable:
            cluster_to_split = max(splittable, key=lambda cluster: cluster.scatter)
            means.remove(tuple(cluster_to_split.mean))
            means += [tuple(cluster_to_split.least), tuple(cluster_to_split.greatest)]
        elif len(means) == len(centres):
            is_reassigned = (_nearest_centre(centres) != _nearest_centre(means)).cast(
                "int"
            )
            if points.agg(F.avg(is_reassigned)).first()[0] <= CONVERGENCE_TOLERANCE:
                return centres
        centres = sorted(means)
    raise RuntimeError(f"the segments did not settle in {_MAX_PASSES} passes")


def _nearest_centre(centres: list[tuple[float, float]]) -> Column:
    candidates = (
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("far"),
            F.lit(index).alias("index"),
        )
        for index, (x, y) in enumerate(centres)
    )
    return F.array_min(F.array(*candidates))["index"]
