"""Incremental refresh checkpoint, stored in a table with one row per capture day."""

from __future__ import annotations

import pyarrow as pa

from forecourt.sources.tables import REFRESH_PROGRESS
from forecourt.sources.warehouse import Warehouse


class RefreshCheckpoint:
    """Tracks the data processed by successful refreshes.

    RAW is append-only, so a day has new captures if and only if its capture count has changed.
    ``loaded`` holds the count per day as of the last refresh, and ``described`` as of the last
    refresh that also updated stations. ``owed`` holds additional days whose SILVER prices are
    pending backfill into the fact table.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse.create([REFRESH_PROGRESS])
        rows = warehouse.read(REFRESH_PROGRESS).collect()
        self.loaded = {row.capture_day: row.loaded for row in rows if row.loaded}
        self.described = {
            row.capture_day: row.described for row in rows if row.described
        }
        self.owed = {row.capture_day for row in rows if row.owed}
        self._stored = self._rows()

    def save(self) -> None:
        """Persist the checkpoint if it has changed."""
        state = self._rows()
        if state != self._stored:
            state_df = self._warehouse.spark.createDataFrame(
                pa.table(state), REFRESH_PROGRESS.ddl
            )
            self._warehouse.replace(REFRESH_PROGRESS, state_df.coalesce(1))
            self._stored = state

    def _rows(self) -> dict[str, list]:
        days = sorted({*self.loaded, *self.owed})
        return {
            "capture_day": days,
            "loaded": [self.loaded.get(day, 0) for day in days],
            "described": [self.described.get(day, 0) for day in days],
            "owed": [day in self.owed for day in days],
        }
