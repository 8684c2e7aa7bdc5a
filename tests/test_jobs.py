"""Tests for the batch jobs, using a synthetic feed small enough to verify by hand."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from forecourt.feed import FUEL_FEED, Product
from forecourt.functions.times import EPOCH
from forecourt.jobs import gold
from forecourt.jobs.ingest import ingest
from forecourt.jobs.refresh import RefreshOptions, refresh, run_refresh_task
from forecourt.plans import audits, history, reports
from forecourt.sources import tables
from forecourt.sources.warehouse import Warehouse
from tests.support import (
    body,
    to_price_decimal,
    create_df,
    to_dicts,
    settings,
    to_sorted_tuples,
    write_tables,
)

DIESEL = "Precio Gasoleo A"
PETROL = "Precio Gasolina 95 E5"
ADBLUE = "Precio AdBlue"
CORUNA = {"Provincia": "CORUÑA"}
MADRID = {"Provincia": "MADRID"}
RUN_TIMESTAMPS = [
    datetime(2024, 12, 31, 17, 30, tzinfo=UTC) + timedelta(hours=3 * run)
    for run in range(6)
]
BODIES = [
    body(
        {
            "IDEESS": "514",
            "Rótulo": " ALFA ",
            **CORUNA,
            DIESEL: "1,459",
            PETROL: "1,579",
        },
        {"IDEESS": "20", "Rótulo": "BETA", **MADRID, DIESEL: "1,3995", ADBLUE: "0,899"},
        {"IDEESS": None, DIESEL: "1,111"},
    ),
    body(
        {
            "IDEESS": "514",
            "Rótulo": "GAMMA",
            DIESEL: "1,459",
            PETROL: "1,599",
            ADBLUE: "",
        },
        {"IDEESS": "31", "Rótulo": "BETA", **CORUNA, DIESEL: "1,420"},
        {"IDEESS": "31", "Rótulo": "OTRA", DIESEL: "1,999"},
    ),
    body(
        {"IDEESS": 514, "Rótulo": "GAMMA", DIESEL: "1,439", PETROL: "1.234,5"},
        7,
        {"IDEESS": "20", DIESEL: "1,410", ADBLUE: "0,000"},
    ),
    "\N{BYTE ORDER MARK}" + body(),
    body({"IDEESS": "99", DIESEL: "9,999"}),
    '{"test": true}',
]
DOCUMENTS = [
    (index, ingestion_id, RUN_TIMESTAMPS[index], "https://feed.example", BODIES[index])
    for index, ingestion_id in enumerate(["c1", "c2", "c3", "c4", "c2", "c5"])
]
OUTPUT_TABLES = (*tables.SILVER, *tables.GOLD)


def ingest_documents(warehouse, documents, feed=FUEL_FEED):
    return ingest(
        warehouse, create_df(warehouse.spark, tables.FEED_DOCUMENTS, documents), feed
    )


def read_table_contents(warehouse, selected_tables=OUTPUT_TABLES):
    return {
        table.name: to_sorted_tuples(warehouse.read(table)) for table in selected_tables
    }


def read_etl_log(warehouse):
    return to_sorted_tuples(warehouse.read(tables.ETL_LOG).drop("load_ts", "message"))


def brands(warehouse):
    return dict(
        to_sorted_tuples(
            warehouse.read(tables.GOLD_STATIONS).select("ideess", "rotulo")
        )
    )


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("ingested"))).create()
    ingest_documents(warehouse, DOCUMENTS)
    return warehouse


@pytest.fixture(scope="module")
def refreshed(ingested):
    warehouse = ingested.trial(tables.LAYER_TABLES)
    assert refresh(warehouse) == "OK"
    return warehouse


def test_ingest_stores_full_payloads_and_logs_every_document(ingested):
    captures = to_dicts(ingested.read(tables.RAW_CAPTURES).orderBy("delivery_id"))
    assert [row["record_count"] for row in captures] == [3, 3, 3, 0]
    assert [row["payload"] for row in captures] == [*BODIES[:3], body()]
    statuses = [row[3] for row in to_sorted_tuples(ingested.read(tables.INGESTION_LOG))]
    assert statuses == ["SUCCESS"] * 4 + ["DUPLICATE", "ERROR"]


def test_ingest_is_idempotent(ingested):
    warehouse = ingested.trial(tables.RAW)
    ingest_documents(warehouse, DOCUMENTS)
    assert read_table_contents(warehouse, tables.RAW) == read_table_contents(
        ingested, tables.RAW
    )


@pytest.mark.parametrize("broken", tables.RAW, ids=lambda table: table.name)
def test_interrupted_ingest_recovers_on_retry(spark, ingested, tmp_path, broken):
    with pytest.raises(PermissionError):
        ingest_documents(Warehouse(spark, str(tmp_path), locked=[broken]), DOCUMENTS)
    warehouse = Warehouse(spark, str(tmp_path))
    ingest_documents(warehouse, DOCUMENTS)
    assert read_table_contents(warehouse, tables.RAW) == read_table_contents(
        ingested, tables.RAW
    )


def test_ingestion_id_of_invalid_document_can_be_reused(ingested):
    retry_result = ingest_documents(
        ingested.trial(tables.RAW), [(9, "c5", RUN_TIMESTAMPS[5], None, body())]
    )
    assert to_sorted_tuples(retry_result.captures.written().select("ingestion_id")) == [
        ("c5",)
    ]


def test_small_batches_write_same_rows_without_shuffling_payloads(
    spark, ingested, tmp_path, monkeypatch
):
    def append_spy(self, table, df, *args):
        plans.append((table, df._jdf.queryExecution().executedPlan().toString()))
        return original_append(self, table, df, *args)

    plans = []
    original_append = Warehouse.append
    warehouse = Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(Warehouse, "append", append_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = ingest(
            warehouse,
            create_df(spark, tables.FEED_DOCUMENTS, DOCUMENTS[::-1]),
            batch_size=3,
        )
    assert read_table_contents(warehouse, tables.RAW) == read_table_contents(
        ingested, tables.RAW
    )
    assert result.log.written().count() == len(DOCUMENTS)
    capture_plans = [plan for table, plan in plans if table is tables.RAW_CAPTURES]
    assert len(capture_plans) == 2 and not any(
        "- Exchange" in plan for plan in capture_plans
    )


def test_refresh_builds_star_schema(spark, refreshed):
    assert brands(refreshed) == {"514": "ALFA", "20": "BETA", "31": "BETA"}
    assert [
        row[1] for row in to_sorted_tuples(refreshed.read(tables.GOLD_DATETIMES))
    ] == RUN_TIMESTAMPS[:3]
    assert read_etl_log(refreshed) == [(1, RUN_TIMESTAMPS[3], 4, 10, 10, "SUCCESS")]
    assert (
        audits.key_constraint_audit(spark, refreshed.root)
        .filter("violations > 0")
        .isEmpty()
    )
    assert (
        audits.foreign_key_orphans(spark, refreshed.root)
        .filter("orphans > 0")
        .isEmpty()
    )


def test_reports_read_refreshed_star_schema(spark, refreshed):
    def filter_diesel(df):
        return df.filter("product = 'Gasoleo A'").drop("product")

    assert to_sorted_tuples(
        filter_diesel(reports.rank_provinces(spark, refreshed.root))
    ) == [
        ("CORUÑA", 2, 1.4295, 2),
        ("MADRID", 1, 1.41, 1),
    ]
    deltas_df = filter_diesel(history.price_variation(spark, refreshed.root)).dropna()
    assert to_sorted_tuples(deltas_df.select("ideess", "ingestion_ts", "delta")) == [
        ("20", RUN_TIMESTAMPS[2], to_price_decimal(0.01)),
        ("514", RUN_TIMESTAMPS[1], to_price_decimal(0)),
        ("514", RUN_TIMESTAMPS[2], to_price_decimal(-0.02)),
    ]
    current_df = filter_diesel(
        reports.current_prices(spark, refreshed.root, max_age=timedelta(0))
    )
    assert to_sorted_tuples(current_df.filter("is_stale").select("ideess")) == [("31",)]


def test_repeated_refresh_changes_only_etl_log(refreshed):
    warehouse = refreshed.trial(tables.LAYER_TABLES)
    assert refresh(warehouse) == "OK"
    for table in OUTPUT_TABLES:
        assert set(warehouse.read(table).inputFiles()) == set(
            refreshed.read(table).inputFiles()
        )
    assert read_etl_log(warehouse) == [
        (log_id, RUN_TIMESTAMPS[3], 4, 10, 10, "SUCCESS") for log_id in (1, 2)
    ]


@pytest.mark.parametrize("broken", OUTPUT_TABLES, ids=lambda table: table.name)
def test_refresh_logs_write_failure_and_recovers_on_retry(
    spark, ingested, refreshed, broken
):
    warehouse = ingested.trial(tables.LAYER_TABLES)
    status = refresh(warehouse.locking([broken]))
    assert status == f"ERROR: PermissionError: {broken.name} is locked against writes"
    assert warehouse.read(tables.GOLD_FACTS).isEmpty()

    assert refresh(warehouse) == "OK"
    assert read_table_contents(warehouse) == read_table_contents(refreshed)
    assert read_etl_log(warehouse) == [
        (1, RUN_TIMESTAMPS[3], None, None, None, "ERROR"),
        (2, RUN_TIMESTAMPS[3], 4, 10, 10, "SUCCESS"),
    ]


def test_unreadable_captures_are_logged_as_an_error(spark, tmp_path):
    (tmp_path / "raw_captures.parquet").write_text("made-up damage")
    warehouse = Warehouse(spark, str(tmp_path))
    assert refresh(warehouse).startswith("ERROR: ")
    (log_entry,) = to_dicts(warehouse.read(tables.ETL_LOG))
    assert (log_entry["status"], log_entry["ingestion_ts"]) == ("ERROR", None)
    assert 0 < len(log_entry["message"]) <= 500


def test_late_arriving_capture_is_backfilled_by_refreshing_its_day(refreshed):
    warehouse = refreshed.trial(tables.LAYER_TABLES)
    late_ts = RUN_TIMESTAMPS[0] - timedelta(days=30)
    document = body({"IDEESS": "514", "Rótulo": "OLD", DIESEL: "1"})
    ingest_documents(warehouse, [(9, "late", late_ts, None, document)])
    assert (
        refresh(warehouse, ["2024-12-01"], RefreshOptions(update_stations=True)) == "OK"
    )
    assert read_etl_log(warehouse)[-1] == (2, RUN_TIMESTAMPS[3], 5, 11, 11, "SUCCESS")
    assert brands(warehouse) == {"514": "GAMMA", "20": None, "31": "BETA"}


def test_refresh_task_parses_only_new_days_until_it_succeeds(
    spark, refreshed, monkeypatch
):
    def read_for_parsing_spy(self, table, days):
        parsed_days.append(days)
        return self.read(table, days)

    parsed_days = []
    warehouse = refreshed.trial([*tables.LAYER_TABLES, tables.REFRESH_PROGRESS])
    monkeypatch.setattr(Warehouse, "read_for_parsing", read_for_parsing_spy)
    late_ts, pending_ts = (
        RUN_TIMESTAMPS[0] - timedelta(days=days) for days in (30, 90)
    )
    pending_prices = [(pending_ts, "new", "AdBlue", to_price_decimal(1))]
    warehouse.append(
        tables.SILVER_PRICES, create_df(spark, tables.SILVER_PRICES, pending_prices)
    )
    ingest_documents(
        warehouse, [(9, "late", late_ts, None, body({"IDEESS": "new", DIESEL: "1"}))]
    )

    assert run_refresh_task(
        warehouse.locking([tables.GOLD_FACTS]), due=RUN_TIMESTAMPS[0]
    ).startswith("ERROR")
    assert [
        run_refresh_task(warehouse),
        run_refresh_task(warehouse.locking(OUTPUT_TABLES)),
    ] == ["OK", "OK"]
    assert parsed_days == [["2024-12-01"]] * 2
    assert [row[4] for row in read_etl_log(warehouse)] == [10, None, 12, 12]
    failed_run, *later_runs = to_dicts(
        warehouse.read(tables.TASK_RUNS).orderBy("query_start_time")
    )
    assert (failed_run["state"], failed_run["scheduled_time"]) == (
        "FAILED",
        RUN_TIMESTAMPS[0],
    )
    assert [run["state"] for run in later_runs] == ["SUCCEEDED"] * 2


def test_stations_can_be_updated_after_default_refresh(refreshed):
    warehouse = refreshed.trial([*tables.LAYER_TABLES, tables.REFRESH_PROGRESS])
    assert (
        run_refresh_task(warehouse, options=RefreshOptions(update_stations=True))
        == "OK"
    )
    assert brands(warehouse)["514"] == "GAMMA"


def test_surrogate_key_collision_aborts_merge(spark, tmp_path):
    root = write_tables(
        tmp_path,
        silver_stations=[("7",)],
        silver_prices=[(RUN_TIMESTAMPS[0], "7", "AdBlue", None)],
        gold_stations=[(2 * 10**18 + 7, "another")],
        gold_datetimes=[
            (
                (RUN_TIMESTAMPS[0] - EPOCH) // timedelta(microseconds=1),
                RUN_TIMESTAMPS[5],
            )
        ],
    )
    warehouse = Warehouse(spark, root)
    original_contents = read_table_contents(warehouse)
    with pytest.raises(Exception, match="station_key is already in use"):
        gold.merge_stations(warehouse)
    with pytest.raises(Exception, match="datetime_key is already in use"):
        gold.merge_datetimes(warehouse, ["2024-12-31"])
    assert read_table_contents(warehouse) == original_contents


def test_pipeline_supports_custom_feed_and_time_zone(spark, tmp_path):
    gas = Product(4, "Gas 2.0", "price.lpg", "gas")
    feed = replace(FUEL_FEED, list_key="stations", id_field="id", products=(gas,))
    warehouse = Warehouse(spark, str(tmp_path))
    document = json.dumps({"stations": [{"id": "a", "price.lpg": "0,95"}]})
    ingest_documents(warehouse, [(1, "c", RUN_TIMESTAMPS[2], None, document)], feed)
    assert refresh(warehouse, options=RefreshOptions(feed, "Europe/Madrid")) == "OK"
    star_df = reports.star_view(spark, warehouse.root)
    assert to_sorted_tuples(star_df.select("product", "price_eur_l", "ano")) == [
        ("Gas 2.0", to_price_decimal(0.95), 2025)
    ]
