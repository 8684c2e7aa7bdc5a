"""Deterministic surrogate keys that any task can derive from the natural key alone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.times import DAY, timestamp_literal

_NUMERIC_ID_PATTERN = r"\A[1-9][0-9]{0,17}\z"
_FIRST_SEQUENTIAL_KEY = 2 * 10**18


def station_key(station_id: Column) -> Column:
    """Derive the surrogate key for a new station.

    Plain numeric ids, the common case, map one-to-one into a reserved range and never collide.
    Any other id uses 60 bits of its MD5 hash, which falls below that range.
    """
    numeric_key = station_id.try_cast("long") + _FIRST_SEQUENTIAL_KEY
    hash_key = F.conv(F.substring(F.md5(station_id), 1, 15), 16, 10).cast("long")
    return F.when(station_id.rlike(_NUMERIC_ID_PATTERN), numeric_key).otherwise(
        hash_key
    )


def datetime_key(ts_col: Column | str) -> Column:
    """Derive a sortable, collision-free key (epoch microseconds) for a new capture timestamp."""
    return F.unix_micros(ts_col)


def datetime_key_range(days: Collection[str]) -> tuple[Column, Column]:
    """Return lower and upper bounds on the keys of new capture timestamps on these UTC dates."""
    first_day, last_day = (
        timestamp_literal(datetime.fromisoformat(day)) for day in (min(days), max(days))
    )
    return datetime_key(first_day), datetime_key(last_day) + DAY
