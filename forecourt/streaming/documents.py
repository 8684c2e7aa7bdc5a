"""Streaming jobs for landed documents: RAW ingestion only, or the full pipeline through GOLD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.columns import INGESTION_TS
from forecourt.feed import FUEL_FEED, Feed
from forecourt.functions.times import utc_date
from forecourt.jobs.ingest import ingest, find_unlogged_ids
from forecourt.jobs.progress import RefreshCheckpoint
from forecourt.jobs.refresh import RefreshOptions, load_gold, load_silver
from forecourt.jobs.run_log import logged_refresh, logged_task
from forecourt.sources.tables import RAW, RAW_CAPTURES
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runtime import FileSource, start

REFRESH_INTERVAL = "3 hours"


def start_ingest(
    warehouse: Warehouse,
    documents: FileSource,
    checkpoint: str,
    every: str | None = None,
    feed: Feed = FUEL_FEED,
) -> StreamingQuery:
    """Start a stream that stores captures, deduplicated by capture ID, and logs every document."""

    def process_batch(batch: DataFrame) -> None:
        (max_delivery_id,) = batch.agg(F.max("delivery_id")).first()
        _ingest_in_order(warehouse, documents, batch, max_delivery_id, feed)

    warehouse.create(RAW)
    return start(documents, process_batch, checkpoint, every)


def start_refresh(
    warehouse: Warehouse,
    documents: FileSource,
    checkpoint: str,
    every: str | None = REFRESH_INTERVAL,
    feed: Feed = FUEL_FEED,
    zone: str = "UTC",
) -> StreamingQuery:
    """Refresh all layers every three hours by default, or just once if ``every`` is ``None``.

    Stored prices are never overwritten, so the earlier delivery also takes precedence within a
    batch. This makes the prices independent of batch boundaries.
    """

    def process_batch(batch: DataFrame) -> None:
        options = RefreshOptions(feed, zone, precedence="delivery_id")
        with logged_task(warehouse), logged_refresh(warehouse):
            _refresh_batch(warehouse, documents, batch, options)

    warehouse.create()
    return start(documents, process_batch, checkpoint, every)


def _ingest_in_order(
    warehouse: Warehouse,
    documents: FileSource,
    batch: DataFrame,
    max_delivery_id: int | None,
    feed: Feed,
) -> None:
    """Ingest a batch along with any unprocessed landed deliveries up to ``max_delivery_id``.

    Spark processes files by modification time, which may differ from delivery order.
    """
    eligible_df = documents.landed().filter(
        F.isnull("delivery_id") | (F.col("delivery_id") <= max_delivery_id)
    )
    skipped_ids = find_unlogged_ids(warehouse, eligible_df).join(
        batch, "delivery_id", "left_anti"
    )
    ingest(warehouse, batch if skipped_ids.isEmpty() else eligible_df, feed)


def _refresh_batch(
    warehouse: Warehouse,
    documents: FileSource,
    batch: DataFrame,
    options: RefreshOptions,
) -> None:
    """Load one batch through to GOLD, reading only the affected daily partitions.

    Captures are read back from RAW whether this attempt or an interrupted one wrote them, so a
    replay completes any work left by a failure. Earlier deliveries in the same time range are also
    read, because their prices take precedence.
    """
    micros = F.unix_micros(INGESTION_TS)
    day = utc_date(INGESTION_TS).cast("string")
    max_delivery_id, days, min_micros, max_micros = batch.agg(
        F.max("delivery_id"), F.collect_set(day), F.min(micros), F.max(micros)
    ).first()
    _ingest_in_order(warehouse, documents, batch, max_delivery_id, options.feed)
    captures = warehouse.read_for_parsing(RAW_CAPTURES, days)
    captures = captures.filter(
        (F.col("delivery_id") <= max_delivery_id)
        & micros.between(min_micros, max_micros)
    )
    load_silver(warehouse, captures, days, options)
    refresh_checkpoint = RefreshCheckpoint(warehouse)
    load_gold(warehouse, days, options, refresh_checkpoint)
    refresh_checkpoint.save()
