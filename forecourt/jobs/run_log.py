"""Records every refresh in the run log, and every scheduled run in the task history."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.columns import ERROR, SUCCESS, INGESTION_TS
from forecourt.functions.times import timestamp_literal, get_max_timestamp
from forecourt.sources.tables import (
    ETL_LOG,
    GOLD_FACTS,
    RAW_CAPTURES,
    SILVER_PRICES,
    TASK_RUNS,
    Table,
)
from forecourt.sources.warehouse import Warehouse

# The task name, success message and maximum message length that monitoring expects.
REFRESH_TASK = "TASK_REFRESH_FUEL_DATA"
SUCCESS_MESSAGE = "Actualización SILVER y GOLD completada"
MAX_MESSAGE_LENGTH = 500

# Maps each row count column of the run log to the table it counts.
COUNTED_TABLES = {
    "raw_count": RAW_CAPTURES,
    "silver_count": SILVER_PRICES,
    "gold_count": GOLD_FACTS,
}

Clock = Callable[[], datetime]

logger = logging.getLogger(__name__)


@contextmanager
def logged_refresh(warehouse: Warehouse) -> Iterator[None]:
    """Log each layer's row count if the block succeeds; otherwise log the error and re-raise it."""
    warehouse.create([ETL_LOG])
    try:
        yield
        _log_refresh(warehouse, SUCCESS, SUCCESS_MESSAGE, **layer_counts(warehouse))
    except Exception as error:
        _log_refresh(warehouse, ERROR, format_error(error))
        raise


def real_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


@contextmanager
def logged_task(
    warehouse: Warehouse,
    due: datetime | None = None,
    clock: Clock = real_clock,
    name: str = REFRESH_TASK,
) -> Iterator[None]:
    """Record the block's state, timestamps and any error in the task history.

    ``due`` is the scheduled time. On-demand runs omit it and use their start time instead.
    """
    start_time = clock()

    def record_run(state: str, error_message: str | None = None) -> None:
        _append_row(
            warehouse,
            TASK_RUNS,
            name=F.lit(name),
            state=F.lit(state),
            scheduled_time=timestamp_literal(due or start_time),
            query_start_time=timestamp_literal(start_time),
            completed_time=timestamp_literal(clock()),
            error_message=F.lit(error_message),
        )

    try:
        yield
    except Exception as error:
        record_run("FAILED", format_error(error))
        raise
    record_run("SUCCEEDED")


def layer_counts(warehouse: Warehouse) -> dict[str, Column]:
    """Return scalar subqueries that count RAW captures, SILVER prices and GOLD facts."""
    return {
        name: warehouse.read(table).agg(F.count("*")).scalar()
        for name, table in COUNTED_TABLES.items()
    }


def format_error(error: Exception) -> str:
    """Format the error's type and message, truncated to ``MAX_MESSAGE_LENGTH``."""
    return f"{type(error).__name__}: {error}"[:MAX_MESSAGE_LENGTH]


def _log_refresh(
    warehouse: Warehouse, status: str, message: str, **counts: Column
) -> None:
    max_log_id = warehouse.read(ETL_LOG).agg(F.max("log_id")).scalar()
    _append_row(
        warehouse,
        ETL_LOG,
        log_id=F.coalesce(max_log_id, F.lit(0)) + 1,
        load_ts=F.current_timestamp(),
        ingestion_ts=_latest_capture_time(warehouse),
        status=F.lit(status),
        message=F.lit(message),
        **counts,
    )


def _latest_capture_time(warehouse: Warehouse) -> Column:
    """Return the latest ingestion timestamp, or null if RAW is empty or unreadable.

    Read errors are not raised, because they may be the very failure being logged.
    """
    try:
        days = warehouse.written_days(RAW_CAPTURES)
        latest_day = datetime.fromisoformat(days[-1]) if days else None
        return F.lit(
            get_max_timestamp(
                warehouse.read_period(RAW_CAPTURES, latest_day, None), INGESTION_TS
            )
        )
    except Exception:
        logger.warning("could not read the newest capture time", exc_info=True)
        return F.lit(None)


def _append_row(warehouse: Warehouse, table: Table, **values: Column) -> None:
    columns = (values.get(name, F.lit(None)).alias(name) for name in table.columns)
    warehouse.append(table, warehouse.spark.range(1, numPartitions=1).select(*columns))
