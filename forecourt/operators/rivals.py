"""Price leader and follower analysis for brands in the same municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import INGESTION_TS
from forecourt.functions.times import HOUR, micros_between, period_index
from forecourt.sources.scratch import materialize

_MARKET_KEY = ["product", "direction", "provincia", "municipio"]


def compute_rival_responses(changes: DataFrame, max_delay_micros: int) -> DataFrame:
    """Count total, leading and answered price changes per product, brand and direction.

    A change leads if no rival changed price in the same direction at the same time or up to
    ``max_delay_micros`` earlier. It is answered if a rival did so up to ``max_delay_micros`` later.
    Stations without a brand, province or municipality have no rivals and are excluded. Changes are
    never joined pairwise.
    """
    valid_changes = changes.dropna(subset=["rotulo", "provincia", "municipio"])
    brand_changes = materialize(
        valid_changes.groupBy(*_MARKET_KEY, INGESTION_TS, "rotulo").count()
    )
    sole_brand = F.when(F.count("*") == 1, F.min("rotulo")).alias("brand")
    events = _with_adjacent_times(
        brand_changes.groupBy(*_MARKET_KEY, INGESTION_TS).agg(sole_brand),
        max_delay_micros,
    )

    next_is_same_brand = F.col("next.brand") == F.col("rotulo")
    response_ts = F.when(next_is_same_brand, F.col("next.after_run")).otherwise(
        F.col("next")[INGESTION_TS]
    )
    delay = micros_between(INGESTION_TS, response_ts)
    count = F.col("count")
    is_follower = F.isnull("brand") | (
        micros_between("before_run", INGESTION_TS) <= max_delay_micros
    )
    answered_count = F.sum(F.when(delay <= max_delay_micros, count).otherwise(0))
    total_delay = F.sum(
        F.when(delay <= max_delay_micros, delay.cast("decimal(19,0)") * count)
    ).cast("double")
    return (
        brand_changes.join(events, [*_MARKET_KEY, INGESTION_TS])
        .groupBy("product", "rotulo", "direction")
        .agg(
            F.sum(count).alias("changes"),
            F.sum(F.when(is_follower, 0).otherwise(count)).alias("leads"),
            answered_count.alias("answered"),
            F.try_divide(total_delay / HOUR, answered_count).alias("avg_answer_hours"),
        )
    )


def _with_adjacent_times(events: DataFrame, max_delay_micros: int) -> DataFrame:
    """Add the timestamps just before and after each event's same-brand run, and the ``next`` event.

    Events more than ``max_delay_micros`` away are irrelevant, so each market is partitioned into
    periods of that length, and each period is sorted with only its two adjacent periods.
    """
    event_period = period_index(INGESTION_TS, max_delay_micros)
    asc_window = Window.partitionBy(*_MARKET_KEY, "period").orderBy(INGESTION_TS)
    desc_window = Window.partitionBy(*_MARKET_KEY, "period").orderBy(
        F.desc(INGESTION_TS)
    )
    df = events.withColumn(
        "period", F.explode(F.sequence(event_period - 1, event_period + 1))
    )
    for name, window, agg_func in (
        ("after_run", desc_window, F.min),
        ("before_run", asc_window, F.max),
    ):
        is_same_brand = F.coalesce(
            F.lag("brand").over(window) == F.col("brand"), F.lit(False)
        )
        df = df.withColumn(
            name, F.when(~is_same_brand, F.lag(INGESTION_TS).over(window))
        )
        df = df.withColumn(name, agg_func(name).over(window))
    next_event = F.lead(F.struct(INGESTION_TS, "brand", "after_run")).over(asc_window)
    return df.withColumn("next", next_event).filter(F.col("period") == event_period)
