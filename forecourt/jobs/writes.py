"""Idempotent inserts and upserts, and concurrent writes to multiple tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.columns import ACTION, UPDATED
from forecourt.operators.merge import apply_changes, find_missing_rows, detect_changes
from forecourt.sources.scratch import staged
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import LoadResult, Warehouse, collect_partitions


def insert_missing(
    warehouse: Warehouse,
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    days: Collection[str] | None = None,
) -> LoadResult:
    """Append the ``source`` rows whose key is not in the table. ``source`` must have unique keys.

    If ``source`` is known to fall within ``days``, pass them to skip reading other partitions.
    """
    return warehouse.append(
        table, find_missing_rows(warehouse.read(table, days), source, keys)
    )


def upsert(
    warehouse: Warehouse,
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> LoadResult:
    """Update ``update_columns`` in rows that match ``source``, and insert unmatched source rows."""
    changes = detect_changes(warehouse.read(table), source, keys, update_columns)
    return store_changes(warehouse, table, changes, keys, update_columns)


def store_changes(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> LoadResult:
    """Write ``changes``: rewrite the partitions that have updates, and append the other rows."""
    with staged(changes) as staged_changes:
        updated_partitions = collect_partitions(
            table, staged_changes.filter(F.col(ACTION) == UPDATED)
        )
        merged = apply_changes(
            warehouse.read(table, updated_partitions),
            staged_changes,
            keys,
            update_columns,
        )
        return warehouse.replace(table, merged, updated_partitions)


def run_concurrent_writes(
    warehouse: Warehouse, *writes: Callable[[], LoadResult]
) -> list[LoadResult]:
    """Run writes to different tables concurrently, so a small write does not leave cores idle.

    All writes finish before the first failure, if any, is raised.
    """
    with_session = inheritable_thread_target(warehouse.spark)
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [pool.submit(with_session(write)) for write in writes]
    return [future.result() for future in futures]
