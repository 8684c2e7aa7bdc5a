"""Lookups and counts over SILVER, GOLD and the logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.columns import SUCCESS, INGESTION_TS
from forecourt.functions.keys import datetime_key, station_key
from forecourt.functions.times import calendar_parts
from forecourt.jobs import run_log
from forecourt.operators import dimensions
from forecourt.sources import tables
from forecourt.sources.warehouse import Warehouse


def station_price_history(spark: SparkSession, root: str, ideess: str) -> DataFrame:
    """Return one station's full SILVER price history, ordered by product and time."""
    return (
        _read_silver_prices(spark, root)
        .filter(F.col("ideess") == ideess)
        .orderBy("product", INGESTION_TS)
    )


def stations_in_municipality(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Return SILVER stations whose municipality exactly matches ``name``, in any province."""
    return (
        Warehouse(spark, root)
        .read(tables.SILVER_STATIONS)
        .filter(F.col("municipio") == name)
    )


def rows_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Count SILVER price rows by product name."""
    counts = (
        _read_silver_prices(spark, root)
        .groupBy("product")
        .agg(F.count("*").alias("num_registros"))
    )
    return counts.orderBy("product")


def silver_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows, distinct capture times and distinct stations in the price history."""
    return _read_silver_prices(spark, root).agg(
        F.count("*").alias("total"),
        F.count_distinct(INGESTION_TS).alias("snapshots"),
        F.count_distinct("ideess").alias("estaciones"),
    )


def capture_times(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct capture times that have SILVER prices."""
    return dimensions.get_capture_times(_read_silver_prices(spark, root))


def snapshot_count(spark: SparkSession, root: str) -> DataFrame:
    """Count the distinct capture times in SILVER."""
    return capture_times(spark, root).agg(F.count("*").alias("snapshots"))


def calendar_attributes(
    spark: SparkSession, root: str, zone: str = "Europe/Madrid"
) -> DataFrame:
    """Derive the local date, time of day, day, month and year of each SILVER capture time."""
    return capture_times(spark, root).withColumns(calendar_parts(INGESTION_TS, zone))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Return SILVER prices with the station and time keys that an initial load would assign."""
    return _read_silver_prices(spark, root).withColumns(
        {
            "station_key": station_key(F.col("ideess")),
            "datetime_key": datetime_key(INGESTION_TS),
        }
    )


def fact_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Build keyed fact rows from the SILVER prices that match all three stored dimensions."""
    stations, products, datetimes = map(
        Warehouse(spark, root).read, tables.DIMENSIONS.values()
    )
    prices = dimensions.aggregate_to_fact_grain(
        _read_silver_prices(spark, root), products
    )
    facts = dimensions.with_dimension_keys(prices, stations, datetimes)
    return facts.select(*tables.GOLD_FACTS.columns)


def gold_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows in each GOLD table."""
    warehouse = Warehouse(spark, root)
    counts = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables.GOLD
    )
    return reduce(DataFrame.unionByName, counts)


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return one row with the counts a refresh logs: RAW captures, SILVER prices and GOLD facts."""
    counts = run_log.layer_counts(Warehouse(spark, root))
    return spark.range(1, numPartitions=1).withColumns(counts).select(*counts)


def layer_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count and latest capture time of RAW, SILVER and GOLD to check freshness."""
    warehouse = Warehouse(spark, root)
    layers = {
        "RAW": tables.RAW_CAPTURES,
        "SILVER": tables.SILVER_PRICES,
        "GOLD": tables.GOLD_FACTS,
    }
    layer_stats = (
        warehouse.read(table).agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.max(INGESTION_TS).alias("last_ingestion"),
        )
        for layer, table in layers.items()
    )
    return reduce(DataFrame.unionByName, layer_stats)


def etl_log_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the ETL log, latest capture first, with row count deltas for successful runs."""
    # This window stays small: the log grows by eight rows a day, regardless of price volume.
    run_window = Window.partitionBy("status").orderBy("log_id")
    delta_cols = {
        count_col.replace("_count", "_added"): F.when(
            F.col("status") == SUCCESS,
            F.col(count_col) - F.lag(count_col).over(run_window),
        )
        for count_col in run_log.COUNTED_TABLES
    }
    etl_log = Warehouse(spark, root).read(tables.ETL_LOG)
    return etl_log.withColumns(delta_cols).orderBy(
        F.desc_nulls_first(INGESTION_TS), F.desc("log_id")
    )


def recent_task_runs(
    spark: SparkSession, root: str, name: str = run_log.REFRESH_TASK, count: int = 5
) -> DataFrame:
    """Return a task's recent scheduled runs with their state, times and error, latest first."""
    tiebreakers = map(
        F.asc_nulls_last,
        ("state", "query_start_time", "completed_time", "error_message"),
    )
    runs = Warehouse(spark, root).read(tables.TASK_RUNS).filter(F.col("name") == name)
    return runs.orderBy(F.desc("scheduled_time"), *tiebreakers).limit(count)


def _read_silver_prices(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).read(tables.SILVER_PRICES)
