"""Table definitions: schemas, logical keys and physical layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from forecourt.columns import COORDINATE_TYPE, PRICE, PRICE_TYPE, INGESTION_TS


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Parquet enforces neither ``key`` nor ``required``; the audits count violations instead.
    A ``daily`` table is partitioned by UTC capture date. Only ``revisable`` tables support
    updates and deletes. ``sort_by`` sorts the rows within each file, which improves
    compression and lets lookups skip row groups.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    daily: bool = False
    revisable: bool = False
    sort_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_DELIVERY_COLUMNS = {
    "delivery_id": "bigint",
    "ingestion_id": "string",
    INGESTION_TS: "timestamp",
}
_PRICE_COLUMNS = {
    INGESTION_TS: "timestamp",
    "ideess": "string",
    "product": "string",
    PRICE: PRICE_TYPE,
}
_SERIES_KEY = ("ideess", "product")
_STATION_COLUMNS = {
    "ideess": "string",
    "rotulo": "string",
    "direccion": "string",
    "municipio": "string",
    "provincia": "string",
    "ccaa": "string",
    "lat": COORDINATE_TYPE,
    "lon": COORDINATE_TYPE,
}

FEED_DOCUMENTS = Table(
    "feed_documents",
    {**_DELIVERY_COLUMNS, "source_url": "string", "body": "string"},
    key=("delivery_id",),
)

# ``delivery_id`` identifies the capture's source document; it is null for imported history.
RAW_CAPTURES = Table(
    "raw_captures",
    {
        "ingestion_id": "string",
        INGESTION_TS: "timestamp",
        "record_count": "bigint",
        "payload": "string",
        "source_url": "string",
        "delivery_id": "bigint",
    },
    daily=True,
)
INGESTION_LOG = Table(
    "ingestion_log",
    {
        **_DELIVERY_COLUMNS,
        "status": "string",
        "record_count": "bigint",
        "error_message": "string",
    },
    key=("delivery_id",),
    sort_by=("delivery_id",),
)

SILVER_STATIONS = Table(
    "silver_stations",
    _STATION_COLUMNS,
    key=("ideess",),
    revisable=True,
    sort_by=("ideess",),
)
SILVER_PRICES = Table(
    "silver_prices",
    _PRICE_COLUMNS,
    key=(INGESTION_TS, "ideess", "product"),
    daily=True,
    sort_by=("ideess", "product", INGESTION_TS),
)
REJECTED_PRICES = Table(
    "rejected_prices",
    {
        "ingestion_id": "string",
        INGESTION_TS: "timestamp",
        "pos": "int",
        "ideess": "string",
        "product": "string",
        "price_text": "string",
        "reason": "string",
    },
    daily=True,
    sort_by=(INGESTION_TS,),
    revisable=True,
)

GOLD_STATIONS = Table(
    "gold_stations",
    {"station_key": "bigint", **_STATION_COLUMNS},
    key=("station_key",),
    required=("ideess",),
    sort_by=("station_key",),
    revisable=True,
)
GOLD_PRODUCTS = Table(
    "gold_products",
    {"product_key": "bigint", "product": "string"},
    key=("product_key",),
    required=("product",),
    revisable=True,
)
GOLD_DATETIMES = Table(
    "gold_datetimes",
    {
        "datetime_key": "bigint",
        INGESTION_TS: "timestamp",
        "fecha": "date",
        "hora": "string",
        "dia": "int",
        "mes": "int",
        "ano": "int",
    },
    key=("datetime_key",),
    required=(INGESTION_TS,),
    daily=True,
    sort_by=(INGESTION_TS,),
)
GOLD_FACTS = Table(
    "gold_facts",
    {
        "station_key": "bigint",
        "product_key": "bigint",
        "datetime_key": "bigint",
        "ideess": "string",
        INGESTION_TS: "timestamp",
        PRICE: PRICE_TYPE,
    },
    key=("ideess", "product_key", INGESTION_TS),
    required=("station_key", "datetime_key"),
    daily=True,
    sort_by=("station_key", "product_key", INGESTION_TS),
    revisable=True,
)

# Rows that a repair removes from the star schema, with the reason and their source revision.
_QUARANTINE_COLUMNS = {"outcome": "string", "from_revision": "int"}
QUARANTINED_STATIONS = Table(
    "quarantined_stations", {**GOLD_STATIONS.columns, **_QUARANTINE_COLUMNS}
)
QUARANTINED_FACTS = Table(
    "quarantined_facts",
    {**GOLD_FACTS.columns, **_QUARANTINE_COLUMNS},
    daily=True,
    sort_by=(INGESTION_TS,),
)

REFRESH_PROGRESS = Table(
    "refresh_progress",
    {
        "capture_day": "string",
        "loaded": "bigint",
        "described": "bigint",
        "owed": "boolean",
    },
    key=("capture_day",),
    revisable=True,
)
ETL_LOG = Table(
    "etl_log",
    {
        "log_id": "bigint",
        "load_ts": "timestamp",
        INGESTION_TS: "timestamp",
        "raw_count": "bigint",
        "silver_count": "bigint",
        "gold_count": "bigint",
        "status": "string",
        "message": "string",
    },
    key=("log_id",),
)
TASK_RUNS = Table(
    "task_runs",
    {
        "name": "string",
        "state": "string",
        "scheduled_time": "timestamp",
        "query_start_time": "timestamp",
        "completed_time": "timestamp",
        "error_message": "string",
    },
)

# Output tables of the price models.
PRICE_EFFECTS = Table(
    "price_effects",
    {"product": "string", "factor": "string", "name": "string", "effect": "double"},
    key=("product", "factor", "name"),
    revisable=True,
)
FORECAST_SCORES = Table(
    "forecast_scores",
    {
        "product": "string",
        "forecasts": "bigint",
        "model_mae": "double",
        "naive_mae": "double",
    },
    key=("product",),
    revisable=True,
)

# Output tables of the live price streams. Each stream keeps its own latest-price state because
# the streams progress independently.
LIVE_PRICES = Table("live_prices", _PRICE_COLUMNS, key=_SERIES_KEY, revisable=True)
LIVE_CHANGE_PRICES = Table(
    "live_change_prices", _PRICE_COLUMNS, key=_SERIES_KEY, revisable=True
)
LIVE_RANKING_PRICES = Table(
    "live_ranking_prices", _PRICE_COLUMNS, key=_SERIES_KEY, revisable=True
)
LIVE_CHANGES = Table(
    "live_changes",
    {
        "ideess": "string",
        "product": "string",
        INGESTION_TS: "timestamp",
        "previous_price": PRICE_TYPE,
        PRICE: PRICE_TYPE,
        "delta": "decimal(11,3)",
        "direction": "string",
    },
    key=("ideess", "product", INGESTION_TS),
    daily=True,
    sort_by=("ideess", "product", INGESTION_TS),
)
LIVE_OBSERVATIONS = Table(
    "live_observations",
    _PRICE_COLUMNS,
    key=tuple(_PRICE_COLUMNS),
    daily=True,
    sort_by=(INGESTION_TS,),
)
LIVE_SLOTS = Table(
    "live_slots",
    {
        "product": "string",
        "slot_start": "timestamp",
        "observations": "bigint",
        "avg_price": "double",
        "min_price": PRICE_TYPE,
        "max_price": PRICE_TYPE,
    },
    key=("product", "slot_start"),
    revisable=True,
)
LIVE_RANKING = Table(
    "live_ranking",
    {
        "product": "string",
        "provincia": "string",
        "stations": "bigint",
        "avg_price": "double",
        "price_rank": "int",
    },
    key=("product", "provincia"),
    revisable=True,
)

RAW = (RAW_CAPTURES, INGESTION_LOG)
SILVER = (SILVER_STATIONS, SILVER_PRICES)
GOLD = (GOLD_STATIONS, GOLD_PRODUCTS, GOLD_DATETIMES, GOLD_FACTS)
LAYER_TABLES = (*RAW, *SILVER, *GOLD, ETL_LOG, TASK_RUNS)

# Maps each foreign key of the fact table to its dimension table.
DIMENSIONS = {
    "station_key": GOLD_STATIONS,
    "product_key": GOLD_PRODUCTS,
    "datetime_key": GOLD_DATETIMES,
}
