"""A small synthetic warehouse with many ties, nulls, duplicates, orphans and boundary values."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import to_coordinate_decimal, to_price_decimal, write_tables

STATION_IDS = [
    "514",
    "514",
    "514",
    "514 ",
    "0514",
    "",
    "7",
    "20",
    "31",
    "100",
    "ñ",
    "9" * 19,
]
STATION_ATTRIBUTES = {
    "rotulo": [
        "ZURVANA",
        "ZURVANA",
        "OLMEXIA",
        "zurvana",
        "",
        None,
        "\U0001f600",
        "\uffee",
    ],
    "direccion": ['CALLE "A", 1', "CALLE B\n2", None],
    "municipio": ["Outes", "Outes", "Outes\t", "Miño", "Min\u0303o", None],
    "provincia": ["VALDRAMIRA", "VALDRAMIRA", "VALDRAMIRA", "OTRA", None],
    "ccaa": ["Norte", "", None],
}
COORDINATES = [
    (40, -3),
    (40, -3),
    (40.01, -3.01),
    (40.025, -3.02),
    (40.05, -3),
    (-0.000001, 179.995),
    (0, -180),
    (90, 12),
    (89.99, -168),
    (90.000001, 0),
    (None, 5),
]
PRICES = [1.4, 1.4, 1.4, 1.4, 1.401, 1.402, 1.403, 1.5, 0, -1.4, 14, None, None]
PRICE_TEXTS = [
    *["1,459", "1,459", "1,4585", "-1,4585", "1.5", " 1,6 ", "0,000", ",5", 1.25, 2],
    *["", "  ", None, "N/D", "1.234,5", "12345678,9", "9999999,9995", "1,4 €"],
]

# Day boundaries, report boundaries and a daylight saving time transition.
BASE_TIMESTAMPS = [
    datetime(2024, 12, 31, 23, 30, tzinfo=UTC),
    datetime(2025, 1, 6, tzinfo=UTC),
    datetime(2025, 1, 15, 12, tzinfo=UTC),
    datetime(2025, 1, 27, tzinfo=UTC),
    datetime(2025, 3, 23, 1, tzinfo=UTC),
    datetime(2025, 3, 30, 1, tzinfo=UTC),
]
OFFSETS = [
    *(timedelta(microseconds=count) for count in (-1, 0, 1)),
    *(timedelta(minutes=count) for count in (1, 2, 5, 14, 15, 16, 180)),
    timedelta(days=1, minutes=180),
]
TIMESTAMPS = [base + offset for base in BASE_TIMESTAMPS for offset in OFFSETS]

BOM = "\N{BYTE ORDER MARK}"

# Synthetic documents that are deliberately malformed.
MALFORMED_BODIES = [
    None,
    "",
    "<html>503</html>",
    "null",
    '"ListaEESSPrecio"',
    '{"ListaEESSPrecio": [{"IDEESS": "7"}], "Esta',
    '{"ListaEESSPrecio": []} and more',
    '{"ListaEESSPrecio": []}}',
    '{"ListaEESSPrecio": []}}]',
    '{"ListaEESSPrecio": []}]<html>',
    '{"ListaEESSPrecio": []},"Estado":"OK"',
    '{"ListaEESSPrecio": null}',
    '{"ListaEESSPrecio": {"IDEESS": "7"}}',
    '{"ListaEESSPrecio": "[1]"}',
    '{"listaeessprecio": []}',
    '[{"ListaEESSPrecio": []}]',
    "{'ListaEESSPrecio': []}",
    BOM * 2 + '{"ListaEESSPrecio": []}',
]


def write_edge_case_warehouse(folder, seed):
    """Generate all input tables from ``seed``, write them to ``folder`` and return its path."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_station():
        lat, lon = pick(COORDINATES)
        attributes = {
            column: pick(values) for column, values in STATION_ATTRIBUTES.items()
        }
        return {
            "ideess": pick(STATION_IDS),
            **attributes,
            "lat": to_coordinate_decimal(lat),
            "lon": to_coordinate_decimal(lon),
        }

    def make_feed_entry():
        if rng.random() < 0.1:
            return pick([None, 0, "fin", [], '{"IDEESS": "7"}'])
        fields = {
            "IDEESS": pick([*STATION_IDS, None, 514, "new"]),
            "Rótulo": pick(["ZURVANA", " ZURVANA ", "ZURVANA", "OTRA\t", None]),
            "Municipio": "Outes",
            "Provincia": pick(["VALDRAMIRA"] * 6 + ["OTRA", "  "]),
            "Latitud": pick(["40,5"] * 8 + ["40,5000005", "sin dato", "12345,6"]),
            "Longitud (WGS84)": "-3,25",
            "Precio Gasoleo A": pick(PRICE_TEXTS),
            "Precio Gasóleo A": "9,999",
            "Precio Gasolina 95 E5": pick(PRICE_TEXTS),
            "Precio AdBlue": pick(PRICE_TEXTS),
            "Servicios": {"IDEESS": "nested"},
        }
        return {key: value for key, value in fields.items() if rng.random() < 0.97}

    def make_document():
        if rng.random() < 0.25:
            return pick(MALFORMED_BODIES)
        stations = [make_feed_entry() for _ in range(pick([0, 1, 3, 8]))]
        payload = {"Fecha": pick([" hoy ", None, 7]), "ListaEESSPrecio": stations}
        return json.dumps(
            payload, ensure_ascii=pick([True, False]), indent=pick([None, 1])
        )

    def make_delivery(delivery_id):
        capture_id = f"c{rng.randrange(25, 90)}"
        ts = pick(TIMESTAMPS[40:])
        url = pick(["u", None])
        body = make_document()
        return delivery_id, capture_id, ts, url, body and pick(["", "", BOM]) + body

    def make_datetime_row(key, ts):
        return key, ts, ts.date(), f"{ts:%H:%M:%S.%f}", ts.day, ts.month, ts.year

    def make_fact():
        station_key = pick([0, 0, 0, 1, rng.randrange(45), rng.randrange(45)])
        datetime_key = rng.randrange(66)
        station_id = (
            STATION_IDS[station_key % len(STATION_IDS)]
            if rng.random() < 0.9
            else pick(STATION_IDS)
        )
        ts = TIMESTAMPS[datetime_key] if rng.random() < 0.9 else pick(TIMESTAMPS)
        return (
            station_key,
            pick([1, 1, 2, 2, 3, 7]),
            datetime_key,
            station_id,
            ts,
            to_price_decimal(pick(PRICES)),
        )

    def make_price():
        product = pick(["Gasoleo A", "Gasoleo A", "Gasolina 95", "AdBlue", "gasoleo a"])
        return (
            pick(TIMESTAMPS[11:50]),
            pick([*STATION_IDS, "unknown"]),
            product,
            to_price_decimal(pick(PRICES)),
        )

    def make_capture():
        capture_id = pick([None, f"c{rng.randrange(40)}", f"c{rng.randrange(40)}"])
        return (
            capture_id,
            pick(TIMESTAMPS[33:60]),
            pick([None, 0, 1, 3]),
            make_document(),
            pick(["u", None]),
        )

    def make_log_entry(log_id):
        counts = [pick([None, 1, 5, 9]) for _ in range(3)]
        status = pick(["SUCCESS", "SUCCESS", "ERROR", "success"])
        return (
            log_id,
            pick(TIMESTAMPS),
            pick([None, *TIMESTAMPS[:3]]),
            *counts,
            status,
            pick(["ok", None]),
        )

    def make_task_run():
        name = pick(["TASK_REFRESH_FUEL_DATA", "task_refresh_fuel_data"])
        started = pick([None, *TIMESTAMPS[:2]])
        ended = pick([None, *TIMESTAMPS[:2]])
        return (
            name,
            pick(["FAILED", "SKIPPED"]),
            pick(TIMESTAMPS[:2]),
            started,
            ended,
            pick(["x", None]),
        )

    def generate_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    return write_tables(
        folder,
        feed_documents=[
            make_delivery(delivery_id) for delivery_id in rng.sample(range(1000), 120)
        ],
        raw_captures=generate_with_duplicates(make_capture, 120),
        silver_stations=generate_with_duplicates(make_station, 12),
        silver_prices=generate_with_duplicates(make_price, 500),
        gold_stations=generate_with_duplicates(
            lambda: {"station_key": rng.randrange(40), **make_station()}, 50
        )
        + [{"station_key": 0, "ideess": "514"}],
        gold_products=[(2, "Gasolina 95"), (1, "Gasoleo A"), (9, "Gas")],
        gold_datetimes=[
            make_datetime_row(key, ts)
            for key, ts in enumerate(TIMESTAMPS)
            if rng.random() < 0.85
        ],
        gold_facts=generate_with_duplicates(make_fact, 2500),
        etl_log=[make_log_entry(log_id) for log_id in rng.sample(range(100), 30)],
        task_runs=generate_with_duplicates(make_task_run, 40),
    )
