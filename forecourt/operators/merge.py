"""Upsert helpers: find missing rows, detect inserts and updates, and apply them to a target.

The target holds the full history and compresses so well that its file size understates its real
size, so these joins use a sort-merge hint and never broadcast it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import ACTION, INSERTED, UNCHANGED, UPDATED


def find_missing_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in ``target``."""
    return source.join(target.select(*keys).hint("merge"), list(keys), "left_anti")


def missing_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key`` in ``source`` that are not in ``target``.

    Uses a left join and a null filter because Spark would push an anti join below the distinct,
    and then shuffle and sort every source row.
    """
    target_keys = target.select(key, F.lit(True).alias("_stored"))
    source_keys = source.select(key).distinct()
    return (
        source_keys.join(target_keys.hint("merge"), key, "left")
        .filter(F.isnull("_stored"))
        .select(key)
    )


def detect_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Return the source rows that are new or differ from a target row, with their ``action``.

    ``source`` must have one row per key. ``target`` may contain duplicate keys; it is aggregated
    by key before the join, so duplicates never fan out the source rows.
    """
    target_summary = target.groupBy(*keys).agg(
        F.lit(True).alias("_stored"),
        *(F.min(name).alias(f"_least_{name}") for name in update_cols),
        *(_is_uniform(name).alias(f"_uniform_{name}") for name in update_cols),
    )
    is_unchanged = reduce(
        and_,
        (
            F.col(f"_uniform_{name}") & F.col(f"_least_{name}").eqNullSafe(F.col(name))
            for name in update_cols
        ),
    )
    action = F.when(F.isnull("_stored"), INSERTED).when(~is_unchanged, UPDATED)
    return (
        source.join(target_summary.hint("merge"), list(keys), "left")
        .select(*source.columns, action.alias(ACTION))
        .filter(F.isnotnull(ACTION))
    )


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``changes`` into ``target`` and label each row with its ``action``.

    Matched rows have all ``update_cols`` overwritten, even with nulls, and keep their other
    columns. No rows are deleted, and duplicates are preserved.
    """
    updates = changes.filter(F.col(ACTION) == UPDATED).select(
        *keys, F.struct(*update_cols).alias("_new")
    )
    is_changed = F.isnotnull("_new") & (F.col("_new") != F.struct(*update_cols))
    new_values = {
        name: F.when(is_changed, F.col("_new")[name]).otherwise(F.col(name))
        for name in update_cols
    }
    updated_target = (
        target.join(updates, list(keys), "left")
        .withColumn(ACTION, F.when(is_changed, UPDATED).otherwise(UNCHANGED))
        .withColumns(new_values)
        .select(*target.columns, ACTION)
    )
    return updated_target.unionByName(changes.filter(F.col(ACTION) == INSERTED))


def assert_no_key_collisions(
    changes: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Return ``changes`` with a lazy check that raises if an inserted ``key`` is not unique."""
    is_insert = F.col(ACTION) == INSERTED
    is_duplicate = F.count_if(is_insert).over(Window.partitionBy(key)) > 1
    existing_keys = target.select(key, F.lit(True).alias("_taken")).distinct()
    collision_error = F.raise_error(
        F.concat(F.lit(f"a new member's {key} is already in use: "), key)
    )
    return (
        changes.join(existing_keys, key, "left")
        .withColumn("_clashes", is_insert & (F.col("_taken") | is_duplicate))
        .withColumn(
            key, F.when(F.col("_clashes"), collision_error).otherwise(F.col(key))
        )
        .select(*changes.columns)
    )


def _is_uniform(col_name: str) -> Column:
    """Return an aggregate that is true if all rows have the same value, treating null as a value."""
    has_no_nulls = F.count(col_name) == F.count("*")
    return (F.count(col_name) == 0) | (
        has_no_nulls & (F.min(col_name) == F.max(col_name))
    )
