"""Enforce the star schema's primary and foreign key constraints, quarantining all removed rows."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import UNCHANGED, PRICE
from forecourt.operators.merge import missing_keys
from forecourt.operators.partitioning import estimate_num_partitions
from forecourt.sources.scratch import staged
from forecourt.sources.tables import (
    DIMENSIONS,
    GOLD_FACTS,
    GOLD_STATIONS,
    QUARANTINED_FACTS,
    QUARANTINED_STATIONS,
    Table,
)
from forecourt.sources.warehouse import (
    REVISION,
    Warehouse,
    partition_expr,
    collect_partitions,
)


def repair_star(warehouse: Warehouse) -> None:
    """Move duplicate stations and orphaned, null-price or duplicate facts to quarantine tables.

    Station deduplication keeps the first row ordered by all columns, nulls last. Fact deduplication
    keeps the lowest price. Only days with removed facts are rewritten, and a rerun is a no-op.
    """
    warehouse.create([QUARANTINED_STATIONS, QUARANTINED_FACTS])
    stations_df = _read_with_revision(warehouse, GOLD_STATIONS).withColumn(
        "outcome", F.lit(None)
    )
    stations_df = _mark_duplicates(
        stations_df, GOLD_STATIONS, list(GOLD_STATIONS.columns)
    )
    _quarantine_and_rewrite(warehouse, GOLD_STATIONS, QUARANTINED_STATIONS, stations_df)

    facts_df = _read_with_revision(warehouse, GOLD_FACTS)
    orphan_checks = []
    num_partitions = estimate_num_partitions(facts_df)
    with ExitStack() as stack:
        for key, dimension in DIMENSIONS.items():
            orphan_keys_df = missing_keys(
                warehouse.read(dimension), warehouse.read(GOLD_FACTS), key
            )
            # Orphan keys are usually few. Staging exposes their size to Spark, so it can broadcast
            # them instead of shuffling the facts.
            orphan_keys_df = stack.enter_context(staged(orphan_keys_df))
            facts_df = facts_df.join(
                orphan_keys_df.withColumn(f"unknown_{key}", F.lit(True)), key, "left"
            )
            is_orphan = F.isnull(key) | F.col(f"unknown_{key}")
            orphan_checks.append(F.when(is_orphan, f"no_{key.removesuffix('_key')}"))
        reject_reason = F.coalesce(*orphan_checks, F.when(F.isnull(PRICE), "no_price"))
        facts_df = facts_df.withColumn("outcome", reject_reason).repartition(
            num_partitions, *GOLD_FACTS.key
        )
        facts_df = _mark_duplicates(
            facts_df, GOLD_FACTS, [PRICE, "station_key", "datetime_key"]
        )
        _quarantine_and_rewrite(warehouse, GOLD_FACTS, QUARANTINED_FACTS, facts_df)


def _read_with_revision(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.scan(table).select(
        *table.columns, F.col(REVISION).alias("from_revision")
    )


def _mark_duplicates(df: DataFrame, table: Table, order_cols: list[str]) -> DataFrame:
    """Fill null ``outcome`` values: first per key by ``order_cols`` is kept, the rest duplicate."""
    key_window = Window.partitionBy(*table.key).orderBy(
        "outcome", *map(F.asc_nulls_last, order_cols)
    )
    dedup_outcome = F.when(F.row_number().over(key_window) == 1, UNCHANGED).otherwise(
        "duplicate"
    )
    return df.withColumn("outcome", F.coalesce("outcome", dedup_outcome))


def _quarantine_and_rewrite(
    warehouse: Warehouse, table: Table, quarantine_table: Table, flagged_df: DataFrame
) -> None:
    """Quarantine rejected rows, then rewrite the affected partitions without them.

    This order prevents data loss if the job fails between the two writes. A retry finds the same
    rows at the same revision and does not quarantine them again.
    """
    with staged(flagged_df.select(*quarantine_table.columns)) as staged_df:
        rejected_df = staged_df.filter(F.col("outcome") != UNCHANGED)
        if partitions := collect_partitions(table, rejected_df):
            warehouse.append(
                quarantine_table,
                rejected_df.exceptAll(warehouse.read(quarantine_table, partitions)),
            )
            valid_df = staged_df.filter(
                (F.col("outcome") == UNCHANGED) & partition_expr(table).isin(partitions)
            )
            warehouse.replace(
                table, valid_df, partitions, estimate_num_partitions(valid_df)
            )
