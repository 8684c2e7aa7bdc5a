"""Date and time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
SLOT = 3 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC timestamp literal."""
    return F.lit(as_utc(dt))


def get_max_timestamp(df: DataFrame, ts_col: str) -> datetime | None:
    """Collect the maximum of ``ts_col`` as a UTC datetime, or ``None`` if there are no values."""
    (micros,) = df.agg(F.unix_micros(F.max(ts_col))).first()
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def in_period(ts_col: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``ts_col`` is in ``[start, end)``. A bound of ``None`` means unbounded."""
    at_or_after_start = (
        F.col(ts_col) >= timestamp_literal(start) if start else F.lit(True)
    )
    before_end = F.col(ts_col) < timestamp_literal(end) if end else F.lit(True)
    return at_or_after_start & before_end


def period_index(ts_col: Column | str, period_micros: int) -> Column:
    """Return the index, from the epoch, of the ``period_micros`` bucket containing ``ts_col``."""
    micros = F.unix_micros(ts_col)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(ts_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts_col, DAY).cast("int"))


def utc_hour(ts_col: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_index(ts_col, HOUR), F.lit(24)).cast("int")


def slot_start(ts_col: Column | str) -> Column:
    """Truncate ``ts_col`` to its three-hour capture slot. Slots are aligned to UTC midnight."""
    return F.timestamp_micros(period_index(ts_col, SLOT) * SLOT)


def slot_floor(dt: datetime) -> datetime:
    """Truncate a Python datetime to the start of its capture slot."""
    dt = as_utc(dt)
    return dt - (dt - EPOCH) % timedelta(microseconds=SLOT)


def calendar_parts(ts_col: Column | str, zone: str = "UTC") -> dict[str, Column]:
    """Extract the date, time of day, day of month, month and year in time zone ``zone``."""
    local_ts = F.from_utc_timestamp(ts_col, zone)
    local_date = utc_date(local_ts)
    time_of_day = F.format_string(
        "%02d:%02d:%02d.%06d",
        utc_hour(local_ts),
        F.pmod(period_index(local_ts, MINUTE), F.lit(60)),
        F.pmod(period_index(local_ts, SECOND), F.lit(60)),
        F.pmod(F.unix_micros(local_ts), F.lit(SECOND)),
    )
    return {
        "fecha": local_date,
        "hora": time_of_day,
        "dia": F.dayofmonth(local_date),
        "mes": F.month(local_date),
        "ano": F.year(local_date),
    }
