"""Exact ranks and quantiles, computed from counts per distinct value instead of sorted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``below`` (the group's rows with a lower value) and ``total`` (all rows in the group).

    ``counts`` must have one row per group and value, with its frequency in ``count``.

    Without ``bucket``, a single task sorts each group's distinct values. That is fine for prices,
    which have at most a thousand values per euro. For unbounded cardinality, pass a coarse,
    non-decreasing function of the value. Buckets are then sorted in parallel, and only the bucket
    totals are combined in a single task.
    """
    if bucket is None:
        return counts.withColumns(
            _cumulative_columns(group_cols, value_col, "count", "below", "total")
        )

    bucket_keys = [*group_cols, "_bucket"]
    bucket_counts = counts.withColumn("_bucket", bucket).withColumns(
        {
            **_cumulative_columns(
                bucket_keys, value_col, "count", "_below_in_bucket", "_bucket_total"
            ),
            "_leads": F.row_number().over(
                Window.partitionBy(*bucket_keys).orderBy(value_col)
            )
            == 1,
        }
    )
    offset_partition_cols = [
        *group_cols,
        "_leads",
        F.when(~F.col("_leads"), F.col("_bucket")),
    ]
    offsets = bucket_counts.withColumns(
        _cumulative_columns(
            offset_partition_cols, value_col, "_bucket_total", "_below_bucket", "_total"
        )
    )

    def first_in_bucket(col_name: str) -> Column:
        return F.max(F.when(F.col("_leads"), F.col(col_name))).over(
            Window.partitionBy(*bucket_keys)
        )

    return offsets.select(
        *counts.columns,
        (first_in_bucket("_below_bucket") + F.col("_below_in_bucket")).alias("below"),
        first_in_bucket("_total").alias("total"),
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` % of rows at or below it.

    Use as an aggregate over the output of :func:`with_cumulative_counts`.
    """
    return _min_value_where(
        value_col, _cumulative_count() * 100 >= F.col("total") * percent
    )


def median(value_col: str) -> Column:
    """Return the exact median, averaging the two middle values if the row count is even.

    Use as an aggregate over the output of :func:`with_cumulative_counts`.
    """
    upper_median = _min_value_where(value_col, _cumulative_count() * 2 > F.col("total"))
    return (quantile(value_col, 50) + upper_median).cast("double") / 2


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket: Column,
    rank_col: str,
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a lower value.

    Scales to groups of any size: ties are aggregated before the shuffle, and ``bucket``
    distributes the distinct values as in :func:`with_cumulative_counts`.
    """
    counts = with_cumulative_counts(
        df.groupBy(*group_cols, value_col).count(), group_cols, value_col, bucket
    )
    # A struct key makes the join null-safe, so a null name is ranked like any other group.
    join_key = F.struct(*group_cols, value_col).alias("_place")
    ranks = counts.select(join_key, (F.col("below") + 1).cast("int").alias(rank_col))
    return df.select("*", join_key).join(ranks, "_place").drop("_place")


def _cumulative_columns(
    group_cols: Sequence[str | Column],
    value_col: str,
    weight_col: str,
    below_col: str,
    total_col: str,
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        below_col: F.sum(weight_col).over(running_window) - F.col(weight_col),
        total_col: F.sum(weight_col).over(full_window),
    }


def _cumulative_count() -> Column:
    return F.col("below") + F.col("count")


def _min_value_where(value_col: str, condition: Column) -> Column:
    return F.min(F.when(condition, F.col(value_col)))
