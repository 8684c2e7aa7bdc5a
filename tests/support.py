"""Helpers for building small test tables and comparing results. All data is synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources import tables

START = datetime(2025, 1, 10, tzinfo=UTC)

PRODUCTS = [(1, "Gasoleo A"), (2, "Gasolina 95"), (3, "AdBlue")]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(10,6)": pa.decimal128(10, 6),
}


def at(hours=0, **more):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **more)


def to_price_decimal(price):
    return None if price is None else Decimal(f"{float(price):.3f}")


def to_coordinate_decimal(degrees):
    return None if degrees is None else Decimal(f"{float(degrees):.6f}")


def make_station(key, lat=None, lon=None, **attributes):
    coordinates = {"lat": to_coordinate_decimal(lat), "lon": to_coordinate_decimal(lon)}
    return {"station_key": key, "ideess": str(key), **coordinates, **attributes}


def make_fact(key, ingestion_ts, price, product=1):
    return {
        "station_key": key,
        "product_key": product,
        "datetime_key": (ingestion_ts - START) // timedelta(microseconds=1),
        "ideess": str(key),
        "ingestion_ts": ingestion_ts,
        "price_eur_l": to_price_decimal(price),
    }


def body(*elements):
    """Return a JSON feed document containing the given elements."""
    return json.dumps({"ListaEESSPrecio": list(elements)}, ensure_ascii=False)


def create_arrow_table(table, rows):
    """Build a typed Arrow table from dicts or tuples in column order; omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_tables(folder, **rows_by_table):
    """Write each input table as a Parquet file. Omitted tables are empty, except gold_products."""
    rows_by_table.setdefault("gold_products", PRODUCTS)
    Path(folder).mkdir(exist_ok=True)
    for table in (tables.FEED_DOCUMENTS, *tables.LAYER_TABLES):
        arrow_table = create_arrow_table(table, rows_by_table.pop(table.name, []))
        pq.write_table(arrow_table, f"{folder}/{table.name}.parquet")
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query with each Parquet file in the folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_dicts(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    return _to_arrow(result).to_pylist()


def to_sorted_tuples(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    return sorted((tuple(row.values()) for row in to_dicts(result)), key=_row_sort_key)


def assert_results_equal(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _row_sort_key(row):
    non_float_key = [
        (value is not None, None if isinstance(value, float) else value)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
