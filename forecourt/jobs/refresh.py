"""Main ETL job: load RAW captures into SILVER, then into the GOLD star schema."""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from forecourt.columns import ERROR
from forecourt.feed import FUEL_FEED, Feed
from forecourt.jobs import silver
from forecourt.jobs.gold import find_backfill_days, refresh_gold
from forecourt.jobs.progress import RefreshCheckpoint
from forecourt.jobs.run_log import (
    Clock,
    format_error,
    logged_refresh,
    logged_task,
    real_clock,
)
from forecourt.jobs.writes import run_concurrent_writes
from forecourt.operators.listings import flatten, drop_null_station_ids
from forecourt.sources.scratch import cached
from forecourt.sources.tables import GOLD, RAW_CAPTURES, SILVER, SILVER_PRICES
from forecourt.sources.warehouse import DAY, Warehouse

OK = "OK"

# Refresh scope: a list of days, NEW_DAYS for days with new captures, or None for all of RAW.
NEW_DAYS = "new"
Days = list[str] | Literal["new"] | None

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOptions:
    """Options for parsing and loading captures."""

    feed: Feed = FUEL_FEED
    # Time zone for the datetime dimension's calendar attributes.
    zone: str = "UTC"
    # Whether to update existing stations to their latest attributes instead of keeping the first.
    update_stations: bool = False
    # Tie-breaker column for captures with the same timestamp, station and product.
    precedence: Literal["ingestion_id", "delivery_id"] = "ingestion_id"


def refresh(
    warehouse: Warehouse, days: Days = None, options: RefreshOptions = RefreshOptions()
) -> str:
    """Load all of RAW or the given ``days``, log the run, and return ``OK`` or ``ERROR: reason``.

    Missing tables are created. Every step is idempotent: a rerun after a failure completes the
    load, and a rerun after a success changes only the log.
    """
    return _run_and_log_refresh(warehouse, days, options, nullcontext())


def run_refresh_task(
    warehouse: Warehouse,
    days: Days = NEW_DAYS,
    options: RefreshOptions = RefreshOptions(),
    due: datetime | None = None,
    clock: Clock = real_clock,
) -> str:
    """Run :func:`refresh`, as scheduled for ``due`` or on demand, and log it in the task history.

    This is the entry point for schedulers. By default it parses only days with new captures since
    the last successful run, including late arrivals, and yields the same tables as a full refresh.
    """
    return _run_and_log_refresh(
        warehouse, days, options, logged_task(warehouse, due, clock)
    )


def load_silver(
    warehouse: Warehouse,
    captures_df: DataFrame,
    days: list[str],
    options: RefreshOptions,
) -> None:
    """Parse captures once and load their stations and prices. All must fall within ``days``."""
    load_stations = (
        silver.update_stations if options.update_stations else silver.load_stations
    )
    with cached(
        drop_null_station_ids(flatten(captures_df, options.feed))
    ) as listings_df:
        run_concurrent_writes(
            warehouse,
            lambda: load_stations(warehouse, listings_df),
            lambda: silver.load_prices(
                warehouse, listings_df, days, options.feed, options.precedence
            ),
        )


def load_gold(
    warehouse: Warehouse,
    days: list[str] | None,
    options: RefreshOptions,
    checkpoint: RefreshCheckpoint,
) -> None:
    """Merge ``days`` into GOLD and backfill earlier prices for late-arriving stations.

    A station can no longer be detected as new once it is in the dimension, so the days pending
    backfill are checkpointed before GOLD is modified.
    """
    if days is not None:
        checkpoint.owed.update(find_backfill_days(warehouse))
        days = sorted(checkpoint.owed.union(days))
    elif checkpoint.loaded:
        checkpoint.owed.update(warehouse.days(SILVER_PRICES))
    checkpoint.save()
    refresh_gold(warehouse, days, options.feed, options.zone)
    checkpoint.owed.clear()


def _run_and_log_refresh(
    warehouse: Warehouse,
    days: Days,
    options: RefreshOptions,
    task_context: AbstractContextManager,
) -> str:
    try:
        with task_context, logged_refresh(warehouse):
            _load_layers(warehouse, days, options)
    except Exception as error:
        logger.exception("the refresh of %s failed", warehouse.root)
        return f"{ERROR}: {format_error(error)}"
    return OK


def _load_layers(warehouse: Warehouse, days: Days, options: RefreshOptions) -> None:
    checkpoint = RefreshCheckpoint(warehouse.create((*SILVER, *GOLD)))
    daily_counts_df = warehouse.scan(RAW_CAPTURES).groupBy(DAY).count()
    raw_counts = {day.isoformat(): count for day, count in daily_counts_df.collect()}
    if days == NEW_DAYS:
        processed_counts = (
            checkpoint.described if options.update_stations else checkpoint.loaded
        )
        changed_days = [
            day
            for day, count in raw_counts.items()
            if count != processed_counts.get(day)
        ]
        days = changed_days if checkpoint.loaded else None
    if days and options.update_stations:
        # Include all later days so that stale station attributes are not treated as the latest.
        days = [day for day in raw_counts if day >= min(days)]
    selected_counts = {
        day: count for day, count in raw_counts.items() if days is None or day in days
    }

    if selected_counts:
        load_silver(
            warehouse,
            warehouse.read_for_parsing(RAW_CAPTURES, days),
            [*selected_counts],
            options,
        )
    if days != [] or checkpoint.owed:
        load_gold(warehouse, days, options, checkpoint)
    # Only a full refresh initializes the checkpoint, since only it also merges SILVER days that
    # have no RAW captures.
    if days is None or checkpoint.loaded:
        checkpoint.loaded |= selected_counts
        checkpoint.described |= selected_counts if options.update_stations else {}
    checkpoint.save()
