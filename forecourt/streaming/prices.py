"""Live views over a stream of SILVER prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.columns import PRICE, INGESTION_TS
from forecourt.functions.prices import price_summary
from forecourt.functions.times import get_max_timestamp, slot_start, utc_date
from forecourt.jobs.writes import insert_missing
from forecourt.operators import series
from forecourt.operators.dedupe import (
    deduplicate_dimension,
    get_latest_prices,
    drop_null_prices,
)
from forecourt.operators.rankings import rank_provinces
from forecourt.operators.timeline import apply_per_series
from forecourt.sources.tables import (
    LIVE_CHANGE_PRICES,
    LIVE_CHANGES,
    LIVE_OBSERVATIONS,
    LIVE_PRICES,
    LIVE_RANKING,
    LIVE_RANKING_PRICES,
    LIVE_SLOTS,
    SILVER_STATIONS,
    Table,
)
from forecourt.sources.warehouse import Warehouse, collect_partitions
from forecourt.streaming.runtime import FileSource, start

_SERIES_KEY = ["ideess", "product"]


def start_current_prices(
    warehouse: Warehouse, prices: FileSource, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest price for each station and product; prices may arrive out of order."""
    warehouse.create([LIVE_PRICES])
    return start(
        prices, partial(update_last_prices, warehouse, LIVE_PRICES), checkpoint, every
    )


def start_price_changes(
    warehouse: Warehouse, prices: FileSource, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append a change event whenever a price differs from the previous one.

    To process prices in event-time order, each batch also includes earlier rows that have landed
    but that the stream has not read yet.
    """

    def process_batch(batch: DataFrame) -> None:
        high_water_mark = get_max_timestamp(
            warehouse.read(LIVE_CHANGE_PRICES), INGESTION_TS
        )
        eligible_df = prices.landed(high_water_mark).filter(
            F.col(INGESTION_TS) <= F.lit(get_max_timestamp(batch, INGESTION_TS))
        )
        late_df = batch.filter(F.col(INGESTION_TS) < F.lit(high_water_mark)).select(
            *eligible_df.columns
        )
        record_price_changes(warehouse, eligible_df.unionByName(late_df))

    warehouse.create([LIVE_CHANGE_PRICES, LIVE_CHANGES])
    return start(prices, process_batch, checkpoint, every)


def start_slot_statistics(
    warehouse: Warehouse, prices: FileSource, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain statistics per product and three-hour slot, recomputing past slots for late data."""
    warehouse.create([LIVE_OBSERVATIONS, LIVE_SLOTS])
    return start(prices, partial(update_slot_statistics, warehouse), checkpoint, every)


def start_province_ranking(
    warehouse: Warehouse, prices: FileSource, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish the ranking of provinces by current price after every batch."""
    warehouse.create([LIVE_RANKING_PRICES, LIVE_RANKING])
    return start(prices, partial(update_ranking, warehouse), checkpoint, every)


def update_last_prices(warehouse: Warehouse, table: Table, batch: DataFrame) -> None:
    """Upsert a batch, keeping the latest price per series so that replays are idempotent."""
    candidates = warehouse.read(table).unionByName(batch.select(*table.columns))
    warehouse.replace(table, get_latest_prices(candidates, _SERIES_KEY))


def record_price_changes(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append a batch's change events, and only then update the latest stored prices.

    A row that is no newer than its series' latest stored price is either already processed or
    late, and emits no event.
    """
    state_df = warehouse.read(LIVE_CHANGE_PRICES)
    last_seen_df = state_df.select(
        *_SERIES_KEY, F.col(INGESTION_TS).alias("known_until")
    )
    events = (
        apply_per_series(
            state_df.unionByName(batch.select(*state_df.columns)),
            _SERIES_KEY,
            series.changes,
        )
        .join(last_seen_df, _SERIES_KEY, "left")
        .filter(F.isnull("known_until") | (F.col(INGESTION_TS) > F.col("known_until")))
    )
    insert_missing(
        warehouse,
        LIVE_CHANGES,
        events,
        LIVE_CHANGES.key,
        collect_partitions(LIVE_CHANGES, batch),
    )
    update_last_prices(warehouse, LIVE_CHANGE_PRICES, batch)


def update_slot_statistics(warehouse: Warehouse, batch: DataFrame) -> None:
    """Store a batch's distinct prices and recompute slot statistics for the affected days."""
    observations = drop_null_prices(batch).select(INGESTION_TS, *_SERIES_KEY, PRICE)
    days = collect_partitions(LIVE_OBSERVATIONS, observations)
    insert_missing(
        warehouse,
        LIVE_OBSERVATIONS,
        observations.distinct(),
        LIVE_OBSERVATIONS.key,
        days,
    )
    recomputed_df = (
        warehouse.read(LIVE_OBSERVATIONS, days)
        .groupBy("product", slot_start(INGESTION_TS).alias("slot_start"))
        .agg(*price_summary("observations"))
    )
    unchanged_df = warehouse.read(LIVE_SLOTS).filter(
        ~utc_date("slot_start").cast("string").isin(days)
    )
    warehouse.replace(LIVE_SLOTS, unchanged_df.unionByName(recomputed_df))


def update_ranking(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch into the latest prices, join them to SILVER stations and rank provinces."""
    update_last_prices(warehouse, LIVE_RANKING_PRICES, batch)
    stations = deduplicate_dimension(warehouse.read(SILVER_STATIONS), "ideess")
    current_prices = warehouse.read(LIVE_RANKING_PRICES).join(stations, "ideess")
    warehouse.replace(LIVE_RANKING, rank_provinces(current_prices))
