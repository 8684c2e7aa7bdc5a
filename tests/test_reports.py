"""Test what the reference SQL checks do not cover: row order, parameters, filters and estimates."""

import json
from datetime import timedelta

import numpy as np
import pytest

from forecourt.functions.documents import TOO_LARGE_MESSAGE
from forecourt.operators import star
from forecourt.operators.captures import validate_documents
from forecourt.operators.listings import flatten
from forecourt.operators.star import Selection
from forecourt.plans import (
    audits,
    examples,
    examples_sql,
    history,
    loads,
    loads_sql,
    maps,
    raw,
    reports,
)
from forecourt.plans.catalog import get_runnable_queries, get_reference_sql
from forecourt.plans.shared_sql import UTC_DATE
from tests.support import (
    assert_results_equal,
    at,
    body,
    to_price_decimal,
    make_fact,
    to_dicts,
    run_sql,
    make_station,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write four stations with diesel prices of 1.0, 1.1, 1.2 and 1.3, rising by 0.01 per slot."""
    stations = [
        make_station(0, 40, -3, provincia="N", municipio="A", rotulo="X"),
        make_station(1, 40, -3, provincia="N", municipio="B", rotulo="Y"),
        make_station(2, 40, -3, provincia="S", municipio="A", rotulo="X"),
        make_station(3, 40, -3),
    ]
    facts = [
        make_fact(key, at(3 * slot), 1 + key / 10 + slot / 100)
        for key in range(4)
        for slot in range(3)
    ]
    facts.append(make_fact(0, at(), 0.8, product=3))
    return write_tables(
        tmp_path_factory.mktemp("town"), gold_stations=stations, gold_facts=facts
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("capture_count_check", ["ingestion_ts"]),
        ("payload_field_recent", ["ingestion_ts", "ingestion_id"]),
        ("station_price_history", ["product", "ingestion_ts"]),
        ("rows_per_product", ["product"]),
        ("etl_log_history", ["log_id"]),
        ("recent_task_runs", ["scheduled_time", "state"]),
    ],
)
def test_sort_order_matches_reference_sql(spark, sample, name, order):
    actual = get_runnable_queries()[name](spark, sample).toArrow()
    expected = run_sql(sample, get_reference_sql()[name])
    assert to_dicts(actual.select(order)) == to_dicts(expected.select(order))


def test_boundary_price_is_assigned_to_higher_band(spark, town):
    bands_df = maps.report_map_page(spark, town).select(
        "product", "station_key", "band"
    )
    assert [row[2] for row in to_sorted_tuples(bands_df)] == [
        "middle",
        "cheap",
        "middle",
        *["expensive"] * 2,
    ]


def test_map_bands_are_computed_after_filtering(spark, town):
    bands_df = maps.report_map_page(
        spark, town, Selection(products=["Gasoleo A"], provinces=["N"])
    )
    assert to_sorted_tuples(bands_df.select("station_key", "range_position")) == [
        (0, 0.0),
        (1, 1.0),
    ]


@pytest.mark.parametrize(
    ("selection", "keys"),
    [
        (Selection(municipalities=["A"]), [0, 2]),
        (Selection(municipalities=["A", "B"], brands=["X"], provinces=["S"]), [2]),
        (Selection(products="AdBlue"), [0]),
        (Selection(brands=[]), []),
    ],
)
def test_rows_must_match_all_filters(spark, town, selection, keys):
    filtered_df = reports.current_prices(spark, town, selection)
    assert sorted({row.station_key for row in filtered_df.collect()}) == keys


def test_first_slot_in_time_range_retains_delta(spark, town):
    report_filter = Selection(brands=["Y"], start=at(3), end=at(6))
    page_df = history.report_evolution_page(spark, town, report_filter)
    assert to_sorted_tuples(page_df.select("slot_start", "delta", "direction")) == [
        (at(3), 0.01, "up")
    ]


def test_mid_slot_start_includes_only_later_observations(spark, tmp_path):
    facts = [
        make_fact(1, at(-30), 1.0),
        make_fact(2, at(-30), 1.2),
        make_fact(2, at(0), 9),
        make_fact(1, at(2), 1.5),
    ]
    root = write_tables(
        tmp_path, gold_stations=[make_station(1), make_station(2)], gold_facts=facts
    )
    page_df = history.report_evolution_page(spark, root, Selection(start=at(1)))
    assert to_sorted_tuples(page_df.select("slot_start", "stations", "delta")) == [
        (at(0), 1, 0.4)
    ]


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (history.price_trend, "avg_price", 1.11),
        (history.price_variation, "delta", to_price_decimal(0.01)),
        (history.price_change_events, "previous_since", at(0)),
        (history.price_runs, "start_ts", at(0)),
        (history.recent_price_summary, "observations", 1),
        (history.report_selection_history, "rises", 1),
    ],
)
def test_history_queries_apply_report_filter(spark, town, query, column, expected):
    report_filter = Selection(
        provinces=["N"], stations=["1", "2"], start=at(1), end=at(6)
    )
    assert to_sorted_tuples(query(spark, town, report_filter).select(column)) == [
        (expected,)
    ]


def test_no_filter_is_applied_by_default(spark, town):
    assert history.station_drillthrough(spark, town, "0").count() == 4
    assert history.report_selection_history(spark, town).count() == 4


def test_rival_response_spans_midnight_and_skips_same_brand_changes(spark, tmp_path):
    increases = {
        0: ("A", [20, 21]),
        1: ("A", [22]),
        2: ("B", [45]),
        3: ("C", [45, 69, 94]),
    }
    stations = [
        make_station(key, rotulo=increases[key][0], provincia="P", municipio="M")
        for key in increases
    ]
    facts = [
        make_fact(key, at(hour), hour)
        for key in increases
        for hour in [0, *increases[key][1]]
    ]
    root = write_tables(tmp_path, gold_stations=stations, gold_facts=facts)
    assert to_sorted_tuples(
        history.rival_price_response(spark, root).drop("product", "direction")
    ) == [
        ("A", 3, 3, 2, 23.5),
        ("B", 1, 0, 1, 24.0),
        ("C", 3, 1, 0, None),
    ]


def test_oversized_document_reports_size_error(spark):
    elements_expr = """repeat(concat('"', space(999999), '",'), int(id))"""
    documents_df = spark.range(140, 141, numPartitions=1).selectExpr(
        "id AS delivery_id",
        "now() AS ingestion_ts",
        f"""concat('{{"ListaEESSPrecio": [', {elements_expr}, '1]}}') AS body""",
    )
    assert (
        validate_documents(documents_df).select("error_message").first()[0]
        == TOO_LARGE_MESSAGE
    )
    with pytest.raises(Exception, match=TOO_LARGE_MESSAGE):
        flatten(documents_df.withColumnRenamed("body", "payload")).count()


def test_prices_as_of_cutoff_is_inclusive(spark, town):
    def get_price_as_of(timestamp):
        return (
            reports.prices_as_of(spark, town, timestamp)
            .filter("ideess = '1'")
            .first()
            .price_eur_l
        )

    assert get_price_as_of(at(3)) == to_price_decimal(1.11)
    assert get_price_as_of(at(3, microseconds=-1)) == to_price_decimal(1.1)


def test_reporting_gap_must_exceed_threshold(spark, town):
    assert audits.station_reporting_gaps(spark, town, timedelta(hours=3)).isEmpty()
    assert audits.station_reporting_gaps(spark, town, timedelta(hours=2)).count() == 8


def test_drillthrough_falls_back_to_join_above_key_limit(spark, sample, monkeypatch):
    monkeypatch.setattr(star, "MAX_LISTED_KEYS", 0)
    expected = run_sql(sample, examples_sql.STATION_DRILLTHROUGH)
    assert_results_equal(examples.station_drillthrough(spark, sample), expected)


@pytest.mark.parametrize(
    ("payload", "ideess", "element"),
    [
        (
            body({"IDEESS": 514, "Rótulo": [" ñ"]}, 2),
            "514",
            {"IDEESS": 514, "Rótulo": [" ñ"]},
        ),
        (body("null"), None, "null"),
        (body(None), None, None),
        (body(), None, None),
        ('{"ListaEESSPrecio": {"0": 1}}', None, None),
        (None, None, None),
    ],
)
def test_returns_first_station_of_latest_capture(
    spark, tmp_path, payload, ideess, element
):
    other_payload = body({"IDEESS": "other"})
    captures = [
        ("a", at(0), 1, other_payload),
        ("b", at(1), 1, payload),
        (None, at(1), 1, other_payload),
    ]
    root = write_tables(tmp_path, raw_captures=captures)
    (row,) = raw.latest_first_station(spark, root).collect()
    assert (row.ingestion_id, row.ideess) == ("b", ideess)
    assert (row.station_json is None) == (element is None)
    assert json.loads(row.station_json or "null") == element


def test_duplicate_json_key_does_not_drop_capture_in_new_session(spark, tmp_path):
    payload = '{"ListaEESSPrecio": [{"IDEESS": "1", "IDEESS": "2"}, {"IDEESS": "3"}]}'
    root = write_tables(tmp_path, raw_captures=[("a", at(), 2, payload)])
    listings_df = raw.station_flatten(spark.newSession(), root)
    assert to_sorted_tuples(listings_df.select("ideess")) == [("2",), ("3",)]


def test_constraint_audit_counts_nulls(spark, tmp_path):
    root = write_tables(tmp_path, gold_stations=[(None, "1"), (None, None), (3, "")])
    assert to_sorted_tuples(
        audits.key_constraint_audit(spark, root).filter("violations > 0")
    ) == [
        ("gold_stations", "not_null:ideess", 1),
        ("gold_stations", "not_null:station_key", 2),
        ("gold_stations", "primary_key", 1),
    ]


def test_failure_recovery_matches_uninterrupted_run(spark, samples):
    root = str(samples / "sf0.001")
    failed_run, retry_run = to_sorted_tuples(
        loads.refresh_failure_recovery(spark, root)
    )
    ((log_id, latest_capture, *outcome),) = to_sorted_tuples(
        run_sql(root, loads_sql.REFRESH_RUN_LOG)
    )
    assert failed_run[:-1] == (1, log_id, latest_capture, None, None, None, "ERROR")
    assert "locked" in failed_run[-1]
    assert retry_run == (2, log_id + 1, latest_capture, *outcome)


def test_approx_quantile_rank_error_is_within_one_percent(spark, sample):
    sorted_prices_sql = f"""
        SELECT product, {UTC_DATE} AS fecha, list(price_eur_l ORDER BY price_eur_l) AS prices
        FROM gold_facts JOIN gold_products USING (product_key)
        WHERE price_eur_l IS NOT NULL GROUP BY ALL
    """
    groups = to_sorted_tuples(run_sql(sample, sorted_prices_sql))
    estimates = to_sorted_tuples(history.approx_price_quantiles(spark, sample))
    assert [row[:3] for row in estimates] == [
        (*key, len(prices)) for *key, prices in groups
    ]
    for (*_, prices), row in zip(groups, estimates):
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip(
            [0.05, 0.25, 0.5, 0.75, 0.95], row[3:], strict=True
        ):
            rank = prices.index(estimate)
            assert rank <= (quantile + 0.01) * len(prices)
            assert rank + prices.count(estimate) >= (quantile - 0.01) * len(prices)


def test_approx_coverage_is_within_three_percent(spark, tmp_path):
    stations_per_day = {0: 30_000, 1: 5, 6: 20_000, 7: 1, 20: 2}
    facts = [
        make_fact(key + day * 2500, at(days=day, seconds=key % 9000), None)
        for day, num_stations in stations_per_day.items()
        for key in range(num_stations)
    ]
    root = write_tables(
        tmp_path, gold_facts=[*facts, {**make_fact(1, at(days=40), 1), "ideess": ""}]
    )
    exact_counts_sql = f"""
        WITH dated AS (SELECT {UTC_DATE} AS fecha, * FROM gold_facts)
        SELECT fecha, count(*) AS row_count, count(DISTINCT ideess) AS stations,
               count(DISTINCT ingestion_ts) AS snapshots,
               (SELECT count(DISTINCT ideess) FROM dated w WHERE d.fecha - w.fecha BETWEEN 0 AND 6)
        FROM dated d GROUP BY fecha
    """
    exact = to_sorted_tuples(run_sql(root, exact_counts_sql))
    estimated = to_sorted_tuples(audits.approx_daily_coverage(spark, root))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert np.allclose(
        [row[2:] for row in estimated], [row[2:] for row in exact], rtol=0.03
    )
