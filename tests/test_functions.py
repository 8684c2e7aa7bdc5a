"""Tests for column expressions on synthetic edge cases."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.columns import PRICE_TYPE
from forecourt.functions.documents import (
    is_json,
    extract_json_text,
    json_list_length,
    strip_byte_order_mark,
)
from forecourt.functions.keys import station_key
from forecourt.functions.prices import parse_decimal_comma, exact_mean, to_thousandths
from forecourt.functions.times import calendar_parts, timestamp_literal, slot_start
from tests.support import to_price_decimal, to_dicts, settings


def evaluate(spark, expression, values):
    """Apply an expression to a column named ``value`` and return the results in order."""
    df = spark.tvf.explode(F.array(*map(F.lit, values))).toDF("value")
    return [row["result"] for row in to_dicts(df.select(expression.alias("result")))]


def test_decimal_comma_parses_numbers_and_returns_null_for_invalid_input(spark):
    cases = {
        "1,459": 1.459,
        "1.459": 1.459,
        " 1,459 ": 1.459,
        "1,4595": 1.46,
        "1,4585": 1.459,
        "-1,4585": -1.459,
        "0,000": 0,
        ",5": 0.5,
        "1e2": 100,
        **dict.fromkeys(["", " ", "N/D", "NaN", "1.234,5", "12345678,9", "1_0", None]),
    }
    parsed = evaluate(spark, parse_decimal_comma("value", PRICE_TYPE), cases)
    assert parsed == [to_price_decimal(price) for price in cases.values()]


def test_thousandths_are_exact_over_full_range(spark):
    thousandths_df = spark.range(-9_999_999_999, 10_000_000_000, 99_991).union(
        spark.range(-3000, 3000)
    )
    prices_df = thousandths_df.withColumn(
        "price", (F.col("id").cast("decimal(10,0)") / 1000).cast(PRICE_TYPE)
    )
    assert prices_df.filter(to_thousandths("price") != F.col("id")).isEmpty()


def test_exact_mean_is_equal_for_equivalent_fractions(spark):
    groups = {
        "a": [1.001, 1.0, 1.0],
        "b": [1.002] + [1.0] * 5,
        "c": [1.001, 1.0, 1.0, 1.0],
    }
    rows = [
        (name, to_price_decimal(price))
        for name, prices in groups.items()
        for price in prices
    ]
    prices_df = spark.createDataFrame(rows, f"name string, price {PRICE_TYPE}")
    means = dict(prices_df.groupBy("name").agg(exact_mean("price")).collect())
    assert means["a"] == means["b"] == Decimal("1000." + "3" * 19)
    assert means["c"] == Decimal("1000.25")


def test_json_list_length_requires_single_valid_object_with_array(spark):
    cases = {
        '{"L": []}': 0,
        ' {"L": [1, null, {"a": [2, 3]}, "x", []]}\n': 5,
        '{"\\u004c": [1]}': 1,
        '{"L": [{"a": 1, "a": 2}]}': 1,
        **dict.fromkeys(
            ['{"l": [1]}', '{"L": {}}', '{"L": "[1]"}', '[{"L": [1]}]', '{"L": [1]']
        ),
        **dict.fromkeys(
            ['{"L": [1]}}', '{"L": [1]} {"L": [1]}', '{"L": [1]},', "", None]
        ),
        **dict.fromkeys(
            '{"L": [1]}' + suffix for suffix in '] }] }]<html> ,"a":"b" ,"a"]'.split()
        ),
        '1,"document":{"L": [1]}': None,
    }
    assert evaluate(spark, json_list_length(F.col("value"), "L"), cases) == list(
        cases.values()
    )


def test_extract_json_text_preserves_number_formatting(spark):
    numbers = ["514.0", "1.50", "1e12", "1E+2", "-0", "0", "-7", "0.000", "9" * 50]
    cases = {
        **{f'{{"a": 1.0, "V" : {number}\n}}': number for number in numbers},
        '{"V":": 1.50, "}': ": 1.50, ",
        '{"V": ": 1.50, "}': ": 1.50, ",
        r'{"V": "{\"a\": 1.50}"}': '{"a": 1.50}',
        **dict.fromkeys(
            ['{"V": 01.5}', '{"V": 1.}', '{"V": 1.5x}', '{"V": null}', None]
        ),
    }
    assert evaluate(spark, extract_json_text(F.col("value"), ["V"]), cases) == list(
        cases.values()
    )


def test_only_one_byte_order_mark_is_stripped(spark):
    bom = "\N{BYTE ORDER MARK}"
    is_valid_json = is_json(strip_byte_order_mark(F.col("value")))
    assert evaluate(spark, is_valid_json, ["{}", bom + "{}", bom * 2 + "{}"]) == [
        True,
        True,
        False,
    ]


def test_similar_station_ids_get_distinct_keys(spark):
    ids = [
        "514",
        "514 ",
        " 514",
        "0514",
        "514\n",
        "+514",
        "514.0",
        "",
        "0",
        "9" * 18,
        "9" * 19,
    ]
    keys = evaluate(spark, station_key(F.col("value")), ids)
    assert None not in keys
    assert len(set(keys)) == len(ids)


@pytest.mark.parametrize("session_zone", ["UTC", "America/St_Johns"])
@pytest.mark.parametrize(
    ("moment", "zone", "expected"),
    [
        ("2024-12-31 23:30:00.000007", "UTC", "2024-12-31 23:30:00.000007"),
        ("2024-12-31 23:30:00", "Europe/Madrid", "2025-01-01 00:30:00.000000"),
        ("2025-10-26 00:30:00", "Europe/Madrid", "2025-10-26 02:30:00.000000"),
        ("2025-10-26 01:30:00", "Europe/Madrid", "2025-10-26 02:30:00.000000"),
        ("1969-12-31 23:59:59.999999", "UTC", "1969-12-31 23:59:59.999999"),
    ],
)
def test_calendar_parts_ignore_session_time_zone(
    spark, session_zone, moment, zone, expected
):
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        parts = calendar_parts(timestamp_literal(datetime.fromisoformat(moment)), zone)
        row = spark.range(1).withColumns(parts).first()
    assert f"{row.fecha} {row.hora}" == expected
    assert date(row.ano, row.mes, row.dia) == row.fecha


def test_slot_start_is_inclusive(spark):
    boundary = datetime(2025, 1, 1, 3, tzinfo=UTC)
    before_boundary = datetime(2025, 1, 1, 2, 59, 59, 999_999, tzinfo=UTC)
    starts = evaluate(spark, slot_start("value"), [before_boundary, boundary])
    assert starts == [boundary.replace(hour=0), boundary]
