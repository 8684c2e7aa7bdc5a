"""Data quality checks for stored layers: constraints, reconciliation and coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.functions.times import HOUR, SLOT, micros_between, period_index, utc_date
from forecourt.operators.dedupe import drop_null_prices

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*key_cols).count().filter(F.col("count") > 1)


def count_constraint_violations(
    df: DataFrame, key_cols: Sequence[str], required_cols: Sequence[str] = ()
) -> DataFrame:
    """Count primary key ``violations`` and nulls in each key or required column, in one pass."""
    counts_per_key = df.groupBy(*key_cols).agg(
        F.count("*").alias("_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in required_cols),
    )
    rules = {
        "primary_key": F.col("_rows") - 1,
        **{
            f"not_null:{name}": F.when(F.isnull(name), F.col("_rows"))
            for name in key_cols
        },
        **{f"not_null:{name}": F.col(name) for name in required_cols},
    }
    totals = counts_per_key.agg(
        *(_total(violations).alias(rule) for rule, violations in rules.items())
    )
    return totals.unpivot([], None, "rule", "violations")


def orphans(facts: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Count the fact rows and distinct ``join_key`` values with no match in the dimension."""
    unmatched_keys = (
        facts.groupBy(join_key).count().join(dimension, join_key, "left_anti")
    )
    return unmatched_keys.agg(
        _total("count").alias("orphans"), F.count("*").alias("missing_keys")
    )


def reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count the prices that match, differ or exist in only one layer, per day and product."""
    key_cols = ["ideess", "product", INGESTION_TS]
    silver_price = F.col("silver")
    gold_price = F.col("gold")
    # Aggregating the union deduplicates both layers and matches their keys in a single shuffle.
    combined = drop_null_prices(silver).select(*key_cols, F.col(PRICE).alias("silver"))
    combined = combined.unionByName(
        drop_null_prices(gold).select(*key_cols, F.col(PRICE).alias("gold")),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy(*key_cols)
        .agg(F.min("silver").alias("silver"), F.min("gold").alias("gold"))
        .groupBy(utc_date(INGESTION_TS).alias("fecha"), "product")
        .agg(
            F.count_if(silver_price == gold_price).alias("matching"),
            F.count_if(silver_price != gold_price).alias("differing"),
            F.count_if(gold_price.isNull()).alias("silver_only"),
            F.count_if(silver_price.isNull()).alias("gold_only"),
        )
    )


def find_unloaded_times(captures: DataFrame, prices: DataFrame) -> DataFrame:
    """Return capture times with no prices; ``is_late`` flags any before the latest loaded time."""
    loaded_times = prices.select(INGESTION_TS).distinct()
    is_late = F.col(INGESTION_TS) < prices.agg(F.max(INGESTION_TS)).scalar()
    return (
        captures.groupBy(INGESTION_TS)
        .agg(*_capture_volume_aggs())
        .join(loaded_times, INGESTION_TS, "left_anti")
        .withColumn("is_late", F.coalesce(is_late, F.lit(False)))
    )


def schedule_coverage(captures: DataFrame) -> DataFrame:
    """Return every three-hour slot from the first capture to the last, flagging missed slots."""
    slots = captures.select(
        period_index(INGESTION_TS, SLOT).alias("slot"), "record_count"
    )
    slot_stats = slots.groupBy("slot").agg(
        *_capture_volume_aggs(),
        (F.count_if(F.col("record_count") > 0) == 0).alias("is_missed"),
    )
    schedule = slots.agg(F.sequence(F.min("slot"), F.max("slot")).alias("slots"))
    return (
        schedule.select(F.explode("slots").alias("slot"))
        .join(slot_stats, "slot", "left")
        .fillna({"captures": 0, "stations_listed": 0, "is_missed": True})
        .withColumn("slot", F.timestamp_micros(F.col("slot") * SLOT))
        .withColumnRenamed("slot", "slot_start")
    )


def find_reporting_gaps(prices: DataFrame, threshold_micros: int) -> DataFrame:
    """Return station reporting gaps longer than ``threshold_micros``, including ongoing gaps.

    Such a gap cannot fit inside one period of the threshold's length, so each station is
    pre-aggregated to its first and last report per period, regardless of polling frequency.
    """
    reports = drop_null_prices(prices)
    periods = reports.groupBy(
        "ideess", period_index(INGESTION_TS, threshold_micros).alias("period")
    ).agg(
        F.min(INGESTION_TS).alias("first_seen"), F.max(INGESTION_TS).alias("last_seen")
    )
    next_seen = F.lead("first_seen").over(
        Window.partitionBy("ideess").orderBy("period")
    )
    latest_ts = reports.agg(F.max(INGESTION_TS)).scalar()
    gap_micros = micros_between("last_seen", F.coalesce("next_seen", latest_ts))
    return (
        periods.select("ideess", "last_seen", next_seen.alias("next_seen"))
        .filter(gap_micros > threshold_micros)
        .withColumn("gap_hours", gap_micros / HOUR)
    )


def compute_daily_coverage(prices: DataFrame) -> DataFrame:
    """Count rows per UTC day, with approximate station, snapshot and 7-day station counts."""
    # Hash the ids first because the sketch ignores empty strings, which are valid ids.
    daily_sketches = prices.groupBy(utc_date(INGESTION_TS).alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("ideess"), SKETCH_BITS).alias("stations"),
        F.hll_sketch_agg(F.unix_micros(INGESTION_TS), SKETCH_BITS).alias("snapshots"),
    )

    def current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, value))

    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("day", "age").alias("fecha"))
        .agg(
            current_day_value(F.col("row_count")).alias("row_count"),
            current_day_value(F.hll_sketch_estimate("stations")).alias("stations"),
            current_day_value(F.hll_sketch_estimate("snapshots")).alias("snapshots"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations_7d"),
        )
        .filter(F.isnotnull("row_count"))
    )


def _capture_volume_aggs() -> list[Column]:
    return [
        F.count("*").alias("captures"),
        _total("record_count").alias("stations_listed"),
    ]


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
