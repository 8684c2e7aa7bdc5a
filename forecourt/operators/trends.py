"""Time-based price aggregations across stations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.feed import DIESEL, PETROL
from forecourt.functions.prices import (
    direction,
    exact_mean,
    mean_price,
    price_summary,
    to_thousandths,
)
from forecourt.functions.rollups import rollup_level, rollup_sets
from forecourt.functions.times import (
    HOUR,
    MINUTE,
    in_period,
    micros_between,
    slot_start,
    utc_date,
    utc_hour,
)
from forecourt.operators.dedupe import (
    get_min_prices,
    get_latest_prices,
    drop_null_prices,
)
from forecourt.operators.ordering import median, quantile, with_cumulative_counts
from forecourt.operators.partitioning import estimate_num_partitions

PERCENTILES = (5, 25, 50, 75, 95)

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def get_daily_closes(prices: DataFrame, series_cols: list[str]) -> DataFrame:
    """Return the latest price per series for each UTC date (``fecha``) that has one."""
    return get_latest_prices(
        prices.withColumn("fecha", utc_date(INGESTION_TS)), [*series_cols, "fecha"]
    )


def get_slot_closes(prices: DataFrame, series_cols: list[str]) -> DataFrame:
    """Return the latest price per series for each three-hour slot that has one."""
    prices_with_slot = prices.withColumn("slot_start", slot_start(INGESTION_TS))
    return get_latest_prices(
        prices_with_slot, [*series_cols, "slot_start"], long_runs=False
    )


def compute_province_trends(
    closes: DataFrame, start: datetime | None = None
) -> DataFrame:
    """Aggregate prices by product, province and slot, with the change from the previous slot.

    Closes before ``start`` are excluded from the output and only serve as the first slot's baseline.
    """
    group_cols = ["product", "provincia"]
    mean = F.col("mean")
    previous_mean = F.col("previous_mean")
    window = Window.partitionBy(*group_cols).orderBy("slot_start", "shown")
    is_superseded = F.lead("slot_start").over(window).eqNullSafe(F.col("slot_start"))
    return (
        closes.groupBy(
            *group_cols,
            "slot_start",
            in_period(INGESTION_TS, start, None).alias("shown"),
        )
        .agg(*price_summary("stations"), exact_mean().alias("mean"))
        .withColumn("superseded", is_superseded)
        .filter(~F.col("superseded"))
        .withColumn("previous_mean", F.lag("mean").over(window))
        .filter("shown")
        .withColumn("delta", (mean - previous_mean).cast("double") / 1000)
        .withColumn("direction", direction(mean, previous_mean))
        .drop("mean", "previous_mean", "shown", "superseded")
    )


def summarize_changes_by_capture(steps: DataFrame) -> DataFrame:
    """Aggregate price statistics and price changes by product and capture time."""
    delta = F.col("delta")
    return steps.groupBy("product_key", INGESTION_TS).agg(
        *price_summary("stations"),
        F.count_if(delta > 0).alias("rises"),
        F.count_if(delta < 0).alias("cuts"),
        F.count_if(delta == 0).alias("unchanged"),
        mean_price("delta").alias("avg_delta"),
    )


def rollup_by_calendar(facts: DataFrame, datetimes: DataFrame) -> DataFrame:
    """Roll up price statistics per product over the time dimension: day, month, year and total."""
    calendar_cols = ["ano", "mes", "dia"]
    # Pre-aggregate by station and day, because the four grouping sets each copy every input row.
    station_days = (
        get_min_prices(facts, ["station_key", "product_key", "datetime_key"])
        .join(datetimes.select("datetime_key", *calendar_cols), "datetime_key")
        .groupBy("product_key", *calendar_cols, "station_key")
        .agg(
            F.count("*").alias("prices"),
            F.sum(to_thousandths()).alias("total"),
            F.min(PRICE).alias("low"),
            F.max(PRICE).alias("high"),
        )
    )
    return (
        station_days.groupingSets(
            rollup_sets(["product_key"], calendar_cols), "product_key", *calendar_cols
        )
        .agg(
            rollup_level(calendar_cols, ["year", "month", "day"]),
            F.sum("prices").alias("observations"),
            F.count_distinct("station_key").alias("stations"),
            (F.sum("total") / (F.sum("prices") * 1000)).alias("avg_price"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
        )
        .select(
            "product_key",
            "level",
            *calendar_cols,
            "observations",
            "stations",
            "avg_price",
            "min_price",
            "max_price",
        )
    )


def summarize_change_timing(steps: DataFrame, time_zone: str) -> DataFrame:
    """Summarize steps, rises and cuts by product, local weekday (1 is Monday) and local hour."""
    local_ts = F.from_utc_timestamp(INGESTION_TS, time_zone)
    delta = F.col("delta")
    return (
        steps.filter(delta.isNotNull())
        .withColumn("size", F.when(delta != 0, F.abs(delta)))
        .groupBy(
            "product_key",
            (F.weekday(utc_date(local_ts)) + 1).alias("local_weekday"),
            utc_hour(local_ts).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("steps"),
            F.count_if(delta > 0).alias("rises"),
            F.count_if(delta < 0).alias("cuts"),
            mean_price("size").alias("avg_abs_change"),
        )
    )


def build_repricing_profile(price_events: DataFrame) -> DataFrame:
    """Compute price change counts, mean change sizes and median hold time per product and brand."""
    group_cols = ["product", "rotulo"]
    delta_thousandths = to_thousandths("delta")
    hold_micros = F.when(
        F.isnotnull("previous_delta"), micros_between("previous_since", INGESTION_TS)
    )
    hold_histogram = price_events.groupBy(*group_cols, hold_micros.alias("hold")).agg(
        F.count("previous_delta").alias("count"),
        F.count_if(delta_thousandths.isNull()).alias("starts"),
        F.count_if(delta_thousandths > 0).alias("ups"),
        F.count_if(delta_thousandths < 0).alias("downs"),
        F.sum(F.when(delta_thousandths > 0, delta_thousandths)).alias("risen"),
        F.sum(F.when(delta_thousandths < 0, -delta_thousandths)).alias("fallen"),
    )
    minute_bucket = F.floor(F.col("hold") / MINUTE)
    return (
        with_cumulative_counts(hold_histogram, group_cols, "hold", bucket=minute_bucket)
        .groupBy(*group_cols)
        .agg(
            F.sum("starts").alias("stations"),
            F.sum("ups").alias("rises"),
            F.sum("downs").alias("cuts"),
            _mean_change_size("risen", "ups").alias("avg_rise"),
            _mean_change_size("fallen", "downs").alias("avg_cut"),
            (median("hold") / HOUR).alias("median_hold_hours"),
        )
    )


def get_daily_fuel_pairs(prices: DataFrame) -> DataFrame:
    """Return the latest ``petrol`` and ``diesel`` prices captured together per station and day.

    Pairing only halves the row count, so the input is first repartitioned by station and day with
    an explicit partition count. Each task then holds only its own partition's pairs, and both
    aggregations share one shuffle.
    """
    fuels = {"petrol": PETROL.name, "diesel": DIESEL.name}
    min_price_aggs = (
        F.min(F.when(F.col("product") == product, F.col(PRICE))).alias(fuel)
        for fuel, product in fuels.items()
    )
    return (
        drop_null_prices(prices)
        .filter(F.col("product").isin(*fuels.values()))
        .withColumn("fecha", utc_date(INGESTION_TS))
        .repartition(estimate_num_partitions(prices), "station_key", "fecha")
        .groupBy("station_key", "fecha", INGESTION_TS)
        .agg(*min_price_aggs)
        .dropna(subset=list(fuels))
        .groupBy("station_key", "fecha")
        .agg(*(F.max_by(fuel, INGESTION_TS).alias(fuel) for fuel in fuels))
    )


def compute_province_spreads(pairs: DataFrame) -> DataFrame:
    """Aggregate the same-station petrol-diesel spread by province and day."""
    spread = F.col("petrol") - F.col("diesel")
    return pairs.groupBy("provincia", "fecha").agg(
        F.count("*").alias("stations"),
        mean_price("petrol").alias("avg_petrol"),
        mean_price("diesel").alias("avg_diesel"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        F.count_if(spread < 0).alias("diesel_dearer"),
    )


def find_outliers(observations: DataFrame, iqr_factor: int = 3) -> DataFrame:
    """Return prices more than ``iqr_factor`` IQRs outside their product's daily quartiles."""
    group_cols = ["product_key", "fecha"]
    prices_with_date = observations.withColumn("fecha", utc_date(INGESTION_TS))
    price = F.col(PRICE)
    q1 = F.col("q1")
    q3 = F.col("q3")
    bounds = (
        with_cumulative_counts(
            prices_with_date.groupBy(*group_cols, PRICE).count(), group_cols, PRICE
        )
        .groupBy(*group_cols)
        .agg(quantile(PRICE, 25).alias("q1"), quantile(PRICE, 75).alias("q3"))
        .withColumns(
            {
                "floor": q1 - (q3 - q1) * iqr_factor,
                "ceiling": q3 + (q3 - q1) * iqr_factor,
            }
        )
    )
    side = F.when(price < F.col("floor"), "low").when(price > F.col("ceiling"), "high")
    # The bounds are small enough to broadcast: one row per product and calendar day.
    return (
        prices_with_date.join(F.broadcast(bounds), group_cols)
        .withColumn("side", side)
        .filter(F.isnotnull("side"))
        .select(*observations.columns, "q1", "q3", "side")
    )


def estimate_daily_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate price percentiles per product and UTC day using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        drop_null_prices(facts)
        .groupBy("product_key", utc_date(INGESTION_TS).alias("fecha"))
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx(PRICE, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumns(
            {f"p{p:02d}": F.col("estimates")[i] for i, p in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def _mean_change_size(total_col: str, count_col: str) -> Column:
    return F.try_divide(F.sum(total_col), F.sum(count_col) * 1000)
