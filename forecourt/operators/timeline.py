"""Skew-aware window operations on price time series.

A window partitioned by series puts a whole series into one task. That is the cheapest plan for a
typical station, and a bottleneck for one that is polled all day. :func:`apply_per_series` therefore
runs the same analysis with two strategies: per-series windows for regular stations, and time chunks
merged at their boundaries for hot (skewed) stations. Both produce exactly the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.functions.times import MINUTE, period_index
from forecourt.operators.dedupe import get_min_prices, drop_null_prices
from forecourt.operators.partitioning import repartition_by_keys
from forecourt.operators.star import of_stations

# Row count threshold above which a station is treated as a hot key.
HOT_ROWS_SETTING = "spark.forecourt.hotStationRows"
DEFAULT_HOT_ROWS = 100_000

# Caps the broadcast list of hot stations. Any station beyond the cap ranks below this many larger
# ones, so its share of the rows is tiny and it falls back to the unchunked Timeline.
MAX_HOT_STATIONS = 50_000

CHUNK_LENGTH = 15 * MINUTE


class Timeline:
    """Window operations for series that fit in one task. Chained calls share a shuffle and sort."""

    def __init__(self, series_cols: Sequence[str]) -> None:
        self.series = list(series_cols)

    def observations(self, prices: DataFrame) -> DataFrame:
        """Deduplicate by series and timestamp, keeping the lowest non-null price."""
        window = Window.partitionBy(*self.series).orderBy(INGESTION_TS, PRICE)
        lagged = drop_null_prices(prices).select(
            *self.series,
            INGESTION_TS,
            PRICE,
            F.lag(INGESTION_TS).over(window).alias("_before"),
        )
        return lagged.filter(~F.col("_before").eqNullSafe(F.col(INGESTION_TS))).drop(
            "_before"
        )

    def look_back(
        self, df: DataFrame, columns: Mapping[str, str], keep: Column | None = None
    ) -> DataFrame:
        """Add lag columns from the previous row in each series, given as ``{new name: source}``.

        Timestamps must be unique within a series. The ``keep`` predicate filters the result and is
        applied as early as possible.
        """
        return self._shift(
            df, columns, F.asc(INGESTION_TS), F.lit(True) if keep is None else keep
        )

    def look_ahead(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add lead columns from the next row in each series."""
        return self._shift(df, columns, F.desc(INGESTION_TS), F.lit(True))

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Add an ``origin`` for elapsed time, constant per series and close to its timestamps."""
        return df.withColumn(
            "origin", F.min(INGESTION_TS).over(Window.partitionBy(*self.series))
        )

    def merge_spans(
        self, spans: DataFrame, label: str, sum_cols: Sequence[str]
    ) -> DataFrame:
        """Merge adjacent spans that have the same ``label``, summing ``sum_cols``.

        A span runs from ``start_ts`` to the row's ingestion timestamp.
        """
        return _merge_adjacent_spans(spans, self.series, label, sum_cols)

    def _shift(
        self, df: DataFrame, columns: Mapping[str, str], order_by: Column, keep: Column
    ) -> DataFrame:
        window = Window.partitionBy(*self.series).orderBy(order_by)
        return df.withColumns(_lag_columns(columns, window)).filter(keep)


class ChunkedTimeline(Timeline):
    """Window operations for series of any size, partitioned into time chunks.

    Only the first and last row of each chunk depend on other chunks. A second window groups just
    those boundary rows, so its largest partition is bounded by the time range, not the row count.
    """

    def observations(self, prices: DataFrame) -> DataFrame:
        return get_min_prices(prices, [*self.series, INGESTION_TS])

    def with_origin(self, df: DataFrame) -> DataFrame:
        return df.withColumn("origin", df.agg(F.min(INGESTION_TS)).scalar())

    def merge_spans(
        self, spans: DataFrame, label: str, sum_cols: Sequence[str]
    ) -> DataFrame:
        chunk_cols = [*self.series, "_chunk"]
        chunk_spans = _merge_adjacent_spans(
            self._chunked(spans), chunk_cols, label, sum_cols
        )
        window = Window.partitionBy(*chunk_cols).orderBy(INGESTION_TS)
        is_interior = (
            F.lag(INGESTION_TS).over(window).isNotNull()
            & F.lead(INGESTION_TS).over(window).isNotNull()
        )
        regrouped = chunk_spans.withColumn(
            "_chunk", F.when(is_interior, F.col("_chunk"))
        )
        return _merge_adjacent_spans(regrouped, chunk_cols, label, sum_cols).drop(
            "_chunk"
        )

    def _shift(
        self, df: DataFrame, columns: Mapping[str, str], order_by: Column, keep: Column
    ) -> DataFrame:
        window = Window.partitionBy(*self.series, "_chunk").orderBy(order_by)
        lagged = self._chunked(df).withColumns(
            {
                "_opens": F.lag(INGESTION_TS).over(window).isNull(),
                "_closes": F.lead(INGESTION_TS).over(window).isNull(),
                **_lag_columns(columns, window),
            }
        )
        is_boundary = F.col("_opens") | F.col("_closes")
        regrouped = lagged.filter(is_boundary | keep).withColumn(
            "_chunk", F.when(~is_boundary, F.col("_chunk"))
        )
        merged = repartition_by_keys(regrouped, *self.series, "_chunk").withColumns(
            {
                name: F.when(F.col("_opens"), cross_chunk_lag).otherwise(F.col(name))
                for name, cross_chunk_lag in _lag_columns(columns, window).items()
            }
        )
        return merged.filter(keep).drop("_chunk", "_opens", "_closes")

    def _chunked(self, df: DataFrame) -> DataFrame:
        chunked = df.withColumn("_chunk", period_index(INGESTION_TS, CHUNK_LENGTH))
        return repartition_by_keys(chunked, *self.series, "_chunk")


Analysis = Callable[[DataFrame, Timeline], DataFrame]


def apply_per_series(
    prices: DataFrame, series_cols: Sequence[str], analysis: Analysis
) -> DataFrame:
    """Apply ``analysis`` to each series' observations; ``series_cols[0]`` is the station column.

    ``prices`` is fully scanned only once. Hot station detection reads a single column, and the hot
    stations' rows are read with a filter that is pushed down to the scan.
    """
    station_col = series_cols[0]
    timeline = Timeline(series_cols)
    chunked_timeline = ChunkedTimeline(series_cols)
    hot_keys_arrow = find_hot_stations(prices, station_col).toArrow()
    if not hot_keys_arrow.num_rows:
        return analysis(timeline.observations(prices), timeline)
    hot_keys = F.broadcast(prices.sparkSession.createDataFrame(hot_keys_arrow))
    regular_result = analysis(
        timeline.observations(prices.join(hot_keys, station_col, "left_anti")), timeline
    )
    hot_result = analysis(
        chunked_timeline.observations(of_stations(prices, hot_keys, station_col)),
        chunked_timeline,
    )
    return regular_result.unionByName(hot_result)


def find_hot_stations(df: DataFrame, station_col: str) -> DataFrame:
    """Return stations whose row count exceeds the skew threshold, reading only ``station_col``."""
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    hot_stations = df.groupBy(station_col).count().filter(F.col("count") > threshold)
    return (
        hot_stations.orderBy(F.desc("count"), station_col)
        .limit(MAX_HOT_STATIONS)
        .select(station_col)
    )


def _lag_columns(columns: Mapping[str, str], window: WindowSpec) -> dict[str, Column]:
    return {name: F.lag(source).over(window) for name, source in columns.items()}


def _merge_adjacent_spans(
    spans: DataFrame, group_cols: Sequence[str], label: str, sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(INGESTION_TS)
    same_label = F.lag(label).over(window).eqNullSafe(F.col(label))
    is_adjacent = F.lag(INGESTION_TS).over(window).eqNullSafe(F.col("start_ts"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("_breaks", ~(same_label & is_adjacent))
        .withColumn("_span", F.count_if("_breaks").over(cumulative_window))
        .groupBy(*group_cols, "_span", label)
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max(INGESTION_TS).alias(INGESTION_TS),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_span")
    )
