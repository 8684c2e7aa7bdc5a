"""Data quality checks across the warehouse layers."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.columns import INGESTION_TS
from forecourt.operators import audits, trends
from forecourt.operators.dedupe import get_min_prices
from forecourt.operators.star import of_products
from forecourt.plans.inputs import ID_SERIES_KEY, GoldTables
from forecourt.sources import tables
from forecourt.sources.warehouse import Warehouse


def fact_grain_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return the fact table keys that occur more than once."""
    duplicates = audits.find_duplicate_keys(
        GoldTables(spark, root).facts, tables.GOLD_FACTS.key
    )
    return duplicates.withColumnRenamed("count", "num_registros")


def key_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count violations of each declared primary key and not-null constraint in SILVER and GOLD."""
    warehouse = Warehouse(spark, root)
    checks = (
        audits.count_constraint_violations(
            warehouse.read(table), table.key, table.required
        ).select(F.lit(table.name).alias("table_name"), "*")
        for table in (*tables.SILVER, *tables.GOLD)
    )
    return reduce(DataFrame.unionByName, checks)


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Count fact rows with no matching dimension row, per foreign key."""
    warehouse = Warehouse(spark, root)
    facts = warehouse.read(tables.GOLD_FACTS)
    checks = (
        audits.orphans(facts, warehouse.read(dimension), key).select(
            F.lit(key).alias("foreign_key"), "*"
        )
        for key, dimension in tables.DIMENSIONS.items()
    )
    return reduce(DataFrame.unionByName, checks)


def silver_gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile GOLD prices against SILVER by day and product."""
    gold = GoldTables(spark, root)
    silver = Warehouse(spark, root).read(tables.SILVER_PRICES)
    return audits.reconcile(silver, gold.named(gold.facts))


def unloaded_captures(spark: SparkSession, root: str) -> DataFrame:
    """Return RAW capture times that have no prices in SILVER, flagging late arrivals."""
    warehouse = Warehouse(spark, root)
    return audits.find_unloaded_times(
        warehouse.read(tables.RAW_CAPTURES), warehouse.read(tables.SILVER_PRICES)
    )


def capture_schedule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Report coverage for each scheduled three-hour slot, including slots without a capture."""
    return audits.schedule_coverage(Warehouse(spark, root).read(tables.RAW_CAPTURES))


def station_reporting_gaps(
    spark: SparkSession, root: str, longer_than: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return each station's price reporting gaps over ``longer_than``, including ongoing ones."""
    return audits.find_reporting_gaps(
        GoldTables(spark, root).facts, longer_than // timedelta(microseconds=1)
    )


def approx_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct station and snapshot counts per day, and station counts for its week."""
    return audits.compute_daily_coverage(GoldTables(spark, root).facts)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Return outlier prices that the load does not reject, such as zeros and misplaced decimals."""
    gold = GoldTables(spark, root)
    observations = get_min_prices(
        of_products(gold.facts, gold.products), [*ID_SERIES_KEY, INGESTION_TS]
    )
    return gold.named(trends.find_outliers(observations))
