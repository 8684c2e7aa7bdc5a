"""Dry runs of the batch jobs: each reads the stored tables and writes to a sandbox."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.columns import ACTION, INSERTED, UNCHANGED, PRICE, INGESTION_TS, UPDATED
from forecourt.functions.times import (
    SECOND,
    timestamp_literal,
    micros_between,
    get_max_timestamp,
)
from forecourt.jobs import gold, silver
from forecourt.jobs.ingest import IngestResult, ingest
from forecourt.jobs.refresh import OK, refresh, run_refresh_task
from forecourt.jobs.repair import repair_star
from forecourt.jobs.run_log import REFRESH_TASK
from forecourt.operators.listings import flatten
from forecourt.operators.rankings import rank_provinces
from forecourt.plans.inputs import GoldTables
from forecourt.sources import tables
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import LOAD_ID, LoadResult, Warehouse

_REFRESHED = (tables.RAW_CAPTURES, *tables.SILVER, *tables.GOLD, tables.ETL_LOG)

# Base time for simulated runs if the task has never been scheduled.
_SCHEDULE_ORIGIN = datetime(2025, 1, 1, tzinfo=UTC)


def capture_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append new, valid documents and return the capture table without payloads."""
    captures = _ingest_documents(spark, root).captures.table_after()
    return captures.select("ingestion_id", INGESTION_TS, "record_count", "source_url")


def ingestion_status_log(spark: SparkSession, root: str) -> DataFrame:
    """Return each landed document's status (stored, duplicate or rejected) and any error."""
    return _ingest_documents(spark, root).log.written()


def silver_station_load(spark: SparkSession, root: str) -> DataFrame:
    """Insert new SILVER stations and return the table, with inserts flagged by ``is_new``."""
    sandbox = _create_sandbox(spark, root, tables.RAW_CAPTURES, tables.SILVER_STATIONS)
    return _with_is_new(silver.load_stations(sandbox, _read_listings(sandbox)))


def silver_station_update(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the latest station attributes into SILVER and return each row with its action."""
    sandbox = _create_sandbox(spark, root, tables.RAW_CAPTURES, tables.SILVER_STATIONS)
    return silver.update_stations(sandbox, _read_listings(sandbox)).table_after()


def silver_price_load(spark: SparkSession, root: str) -> DataFrame:
    """Append new, valid prices from the stored captures to SILVER and return the appended rows."""
    sandbox = _create_sandbox(spark, root, tables.RAW_CAPTURES, tables.SILVER_PRICES)
    return silver.load_prices(
        sandbox, _read_listings(sandbox), sandbox.days(tables.RAW_CAPTURES)
    ).written()


def rejected_prices(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine and return quoted prices that have no station id or cannot be parsed."""
    return silver.quarantine_prices(
        _create_sandbox(spark, root, tables.RAW_CAPTURES)
    ).written()


def gold_station_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge SILVER into the station dimension and return each row with its merge action."""
    sandbox = _create_sandbox(spark, root, tables.SILVER_STATIONS, tables.GOLD_STATIONS)
    return gold.merge_stations(sandbox).table_after()


def gold_datetime_merge(spark: SparkSession, root: str) -> DataFrame:
    """Return the time dimension after inserting new SILVER capture times, flagged by ``is_new``."""
    sandbox = _create_sandbox(spark, root, tables.SILVER_PRICES, tables.GOLD_DATETIMES)
    return _with_is_new(gold.merge_datetimes(sandbox))


def gold_fact_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge SILVER prices using the existing dimensions and return each fact with its action."""
    return gold.merge_facts(
        _create_sandbox(spark, root, tables.SILVER_PRICES, *tables.GOLD)
    ).table_after()


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the four GOLD merges and return the inserted, updated and total row counts per table."""
    load_results = gold.refresh_gold(
        _create_sandbox(spark, root, *tables.SILVER, *tables.GOLD)
    )
    merge_metrics = (
        result.table_after().agg(
            F.lit(result.table.name).alias("table_name"),
            F.count_if(F.col(ACTION) == INSERTED).alias("inserted"),
            F.count_if(F.col(ACTION) == UPDATED).alias("changed"),
            F.count("*").alias("row_count"),
        )
        for result in load_results
    )
    return reduce(DataFrame.unionByName, merge_metrics)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load all stored captures through SILVER into GOLD and return the fact table."""
    return _run_refresh(_create_sandbox(spark, root, *_REFRESHED)).read(
        tables.GOLD_FACTS
    )


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run a refresh, an ingest and the three-hourly task, then return the fact table.

    ``is_new`` flags the rows inserted by the task.
    """
    sandbox = _run_refresh(_create_sandbox(spark, root, *_REFRESHED, tables.TASK_RUNS))
    previous_load_ids = _get_load_ids(sandbox, tables.GOLD_FACTS)
    ingest(sandbox, Warehouse(spark, root).read(tables.FEED_DOCUMENTS))
    _check_success(run_refresh_task(sandbox))
    # Rewriting a day partition marks its existing facts as unchanged or updated, never inserted.
    is_new = F.col(ACTION).eqNullSafe(INSERTED) & ~F.col(LOAD_ID).isin(
        previous_load_ids
    )
    return sandbox.scan(tables.GOLD_FACTS).select(
        *tables.GOLD_FACTS.columns, is_new.alias("is_new")
    )


def scheduled_task_history(spark: SparkSession, root: str) -> DataFrame:
    """Simulate the next two runs, the first with GOLD write-locked, and return the task history."""
    sandbox = _create_sandbox(spark, root, *_REFRESHED, tables.TASK_RUNS)
    is_refresh_task = F.col("name") == REFRESH_TASK
    last_scheduled = get_max_timestamp(
        sandbox.read(tables.TASK_RUNS).filter(is_refresh_task), "scheduled_time"
    )
    last_scheduled = last_scheduled or _SCHEDULE_ORIGIN

    def simulate_run(warehouse: Warehouse, scheduled_time: datetime) -> str:
        clock_times = iter(
            [
                scheduled_time + timedelta(minutes=2),
                scheduled_time + timedelta(minutes=7),
            ]
        )
        return run_refresh_task(
            warehouse, days=None, due=scheduled_time, clock=lambda: next(clock_times)
        )

    simulate_run(sandbox.locking(tables.GOLD), last_scheduled + timedelta(hours=3))
    _check_success(simulate_run(sandbox, last_scheduled + timedelta(hours=6)))
    return sandbox.read(tables.TASK_RUNS).withColumns(
        {
            "delay_seconds": micros_between("scheduled_time", "query_start_time")
            / SECOND,
            "is_new": is_refresh_task
            & (F.col("scheduled_time") > timestamp_literal(last_scheduled)),
        }
    )


def star_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair the star schema and return every fact, marked kept or with its quarantine reason."""
    sandbox = _create_sandbox(spark, root, *tables.GOLD)
    repair_star(sandbox)
    valid_facts = sandbox.read(tables.GOLD_FACTS).withColumn(
        "outcome", F.lit(UNCHANGED)
    )
    return valid_facts.unionByName(
        sandbox.read(tables.QUARANTINED_FACTS).select(*valid_facts.columns)
    )


def warehouse_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Build a new star schema from the RAW captures alone and return the denormalized facts."""
    gold_tables = GoldTables(
        spark,
        _run_refresh(_create_sandbox(spark, root, tables.RAW_CAPTURES).create()).root,
    )
    stations = gold_tables.stations.select(
        "station_key", "rotulo", "municipio", "provincia"
    )
    return (
        gold_tables.facts.join(F.broadcast(gold_tables.products), "product_key")
        .join(gold_tables.datetimes.select("datetime_key", "fecha"), "datetime_key")
        .join(stations, "station_key")
        .select(
            "ideess",
            "product",
            INGESTION_TS,
            *tables.DIMENSIONS,
            "rotulo",
            "municipio",
            "provincia",
            "fecha",
            PRICE,
        )
    )


def refresh_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Run a refresh and return its log entry: the latest capture time and row count per layer."""
    return _get_latest_log_entry(
        _run_refresh(_create_sandbox(spark, root, *_REFRESHED))
    )


def refresh_failure_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Simulate a GOLD write failure, retry the refresh and return both attempts' log entries."""
    sandbox = _create_sandbox(spark, root, *_REFRESHED)
    refresh(sandbox.locking(tables.GOLD))
    failure_entry = _get_latest_log_entry(sandbox).select(
        F.lit(1).alias("attempt"), "*"
    )
    retry_entry = _get_latest_log_entry(_run_refresh(sandbox)).select(
        F.lit(2).alias("attempt"), "*"
    )
    return failure_entry.unionByName(retry_entry)


def feed_to_province_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed documents into a new warehouse and rank provinces by current price."""
    sandbox = _create_sandbox(spark, root)
    ingest(sandbox, Warehouse(spark, root).read(tables.FEED_DOCUMENTS))
    return rank_provinces(GoldTables(spark, _run_refresh(sandbox).root).current())


def layer_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write SILVER prices as Parquet partitioned by day and read them back, preserving types."""
    prices = Warehouse(spark, root).read(tables.SILVER_PRICES)
    return _create_sandbox(spark, root).append(tables.SILVER_PRICES, prices).written()


def _create_sandbox(spark: SparkSession, root: str, *stored: Table) -> Warehouse:
    return Warehouse(spark, root).trial(stored)


def _ingest_documents(spark: SparkSession, root: str) -> IngestResult:
    warehouse = Warehouse(spark, root)
    documents = warehouse.read(tables.FEED_DOCUMENTS)
    return ingest(warehouse.trial([tables.RAW_CAPTURES]), documents)


def _read_listings(warehouse: Warehouse) -> DataFrame:
    return flatten(warehouse.read_for_parsing(tables.RAW_CAPTURES))


def _run_refresh(warehouse: Warehouse) -> Warehouse:
    _check_success(refresh(warehouse))
    return warehouse


def _check_success(status: str) -> None:
    if status != OK:
        raise RuntimeError(status)


def _get_load_ids(warehouse: Warehouse, table: Table) -> list[str]:
    return [
        row[0]
        for row in warehouse.scan(table).select(LOAD_ID).dropna().distinct().collect()
    ]


def _get_latest_log_entry(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(tables.ETL_LOG)
        .orderBy(F.desc("log_id"))
        .limit(1)
        .drop("load_ts")
    )


def _with_is_new(result: LoadResult) -> DataFrame:
    return (
        result.table_after()
        .withColumn("is_new", F.col(ACTION) == INSERTED)
        .drop(ACTION)
    )
