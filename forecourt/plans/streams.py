"""Dry runs of the streaming jobs.

Each streams an entire stored table into a scratch warehouse and returns the final output.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.columns import PRICE, SUCCESS, INGESTION_TS
from forecourt.plans.inputs import GoldTables
from forecourt.sources import tables
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import documents, prices
from forecourt.streaming.runtime import read_table_stream


def stream_capture_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Return the captures that the ingest stream appends to RAW, deduplicated by ingestion id."""
    scratch = _run_stream(
        spark,
        root,
        tables.FEED_DOCUMENTS,
        documents.start_ingest,
        stored=[tables.RAW_CAPTURES],
    )
    join_keys = ["ingestion_id", "delivery_id"]
    accepted_df = scratch.read(tables.INGESTION_LOG).filter(F.col("status") == SUCCESS)
    captures_df = scratch.read(tables.RAW_CAPTURES).select(
        *join_keys, INGESTION_TS, "record_count", "source_url"
    )
    return captures_df.join(accepted_df, join_keys, "left_semi")


def scheduled_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Return the facts that the refresh stream builds via RAW and SILVER in an empty warehouse."""
    gold = GoldTables(
        spark,
        _run_stream(spark, root, tables.FEED_DOCUMENTS, documents.start_refresh).root,
    )
    return gold.named(gold.facts).select("ideess", "product", INGESTION_TS, PRICE)


def stream_current_prices(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest price per station and product, as maintained by the price stream."""
    scratch = _run_stream(
        spark, root, tables.SILVER_PRICES, prices.start_current_prices
    )
    return scratch.read(tables.LIVE_PRICES).select(
        "ideess", "product", INGESTION_TS, PRICE
    )


def stream_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Return the change events emitted when a streamed price differs from the previous one."""
    scratch = _run_stream(spark, root, tables.SILVER_PRICES, prices.start_price_changes)
    return scratch.read(tables.LIVE_CHANGES)


def stream_price_windows(spark: SparkSession, root: str) -> DataFrame:
    """Return statistics per product and three-hour window, as maintained by the price stream."""
    scratch = _run_stream(
        spark, root, tables.SILVER_PRICES, prices.start_slot_statistics
    )
    return scratch.read(tables.LIVE_SLOTS)


def stream_province_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Return the province ranking by current price, as last published by the price stream."""
    seed_tables = [tables.SILVER_STATIONS]
    scratch = _run_stream(
        spark, root, tables.SILVER_PRICES, prices.start_province_ranking, seed_tables
    )
    return scratch.read(tables.LIVE_RANKING)


def _run_stream(
    spark: SparkSession,
    root: str,
    source: Table,
    job: Callable[..., StreamingQuery],
    stored: Collection[Table] = (),
) -> Warehouse:
    """Stream ``source`` through ``job`` into a scratch warehouse seeded with ``stored`` tables."""
    warehouse = Warehouse(spark, root)
    scratch = warehouse.trial(stored)
    query = job(
        scratch,
        read_table_stream(warehouse, source),
        f"{scratch.root}/checkpoint",
        every=None,
    )
    query.awaitTermination()
    return scratch
