"""Partitioning and skew helpers for cases where byte sizes mislead adaptive query execution."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target number of narrow rows, such as prices, for one task to sort or aggregate.
TASK_ROWS_SETTING = "spark.forecourt.rowsPerTask"
TASK_ROWS = 1_000_000

# Up to this many partitions, Spark streams shuffle output to disk. With more, every map task
# buffers its rows first, and one split of a price file holds tens of millions of rows.
STREAMED_PARTITIONS = 200

# Minimum row count for a key to be considered hot, and the maximum number of hot keys to broadcast.
BUSY_ROWS = 20_000
MAX_BUSY_KEYS = 10_000


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the session's full number of shuffle partitions.

    Spark would otherwise coalesce partitions that are small in bytes. That hurts when rows are
    highly compressible, like a hot station's repeated prices, or expensive to process.
    """
    return df.repartition(_get_shuffle_partitions(df), *keys)


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count for ``df`` from its row count rather than its compressed size.

    This triggers a count, so ``df`` should be read directly from files. The result is capped at
    the larger of ``STREAMED_PARTITIONS`` and the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    tasks_needed = df.count() / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    # Use otherwise idle cores for tasks as small as a tenth of the target row count.
    num_partitions = max(
        tasks_needed, min(tasks_needed * 10, spark.sparkContext.defaultParallelism), 1
    )
    return min(
        ceil(num_partitions), max(STREAMED_PARTITIONS, _get_shuffle_partitions(df))
    )


def find_hot_keys(
    df: DataFrame, key: str, busy_rows: int = BUSY_ROWS
) -> DataFrame | None:
    """Collect the hottest keys into a broadcast DataFrame, or return ``None`` if no key is hot."""
    counts = df.groupBy(key).count().filter(F.col("count") >= busy_rows)
    hot_keys = (
        counts.orderBy(F.desc("count"), key).limit(MAX_BUSY_KEYS).select(key).toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def prepare_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Rebalance per-key ``aggregates`` before joining them back to rows that may be skewed.

    Spark splits a skewed join partition only if both sides come straight from an exchange, and an
    aggregate on the join key would otherwise feed the join directly.
    """
    return aggregates.hint("rebalance")


def _get_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
