"""Tests for distributed ranks and quantiles against in-memory reference implementations."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators.ordering import (
    median,
    quantile,
    with_cumulative_counts,
    with_rank,
)
from tests.support import to_sorted_tuples

_RANDOM = random.Random(5)
GROUPS = {
    None: [_RANDOM.randrange(-50, 50) for _ in range(400)],
    "even": [1, 2, 30, 41],
    "odd": [_RANDOM.randrange(1000) for _ in range(31)],
    "one": [7],
    "tied": [4] * 6,
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (name, value) for name, group_values in GROUPS.items() for value in group_values
    ]
    return spark.createDataFrame(rows, "name string, value long")


@pytest.mark.parametrize("width", [None, 1, 10, 10_000])
def test_quantiles_are_exact_for_any_bucket_width(values, width):
    bucket = width and F.floor(F.col("value") / width)
    counts_df = with_cumulative_counts(
        values.groupBy("name", "value").count(), ["name"], "value", bucket
    )
    quartiles = quantile("value", 25), quantile("value", 75)
    actual_df = counts_df.groupBy("name").agg(median("value"), *quartiles)
    assert to_sorted_tuples(actual_df) == [
        (
            name,
            statistics.median(group_values),
            *np.percentile(group_values, [25, 75], method="inverted_cdf"),
        )
        for name, group_values in GROUPS.items()
    ]


def test_rank_counts_smaller_values_within_group(values):
    ranked_df = with_rank(
        values, ["name"], "value", F.floor(F.col("value") / 10), "rank"
    )
    assert to_sorted_tuples(ranked_df) == [
        (name, value, 1 + sum(other < value for other in group_values))
        for name, group_values in GROUPS.items()
        for value in sorted(group_values)
    ]
