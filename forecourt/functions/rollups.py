"""Grouping sets for hierarchical rollups, such as year, month and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rollup_sets(base_cols: Sequence[str], hierarchy: Sequence[str]) -> list[list[str]]:
    """Build grouping sets of ``base_cols`` plus each ``hierarchy`` prefix, from empty to full."""
    return [[*base_cols, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)]


def rollup_level(hierarchy: Sequence[str], labels: Sequence[str]) -> Column:
    """Return an aggregate for the rollup level, to distinguish subtotal nulls from data nulls."""
    level = F.lit("total")
    for column, label in zip(hierarchy, labels, strict=True):
        level = F.when(F.grouping(column) == 0, label).otherwise(level)
    return level.alias("level")
