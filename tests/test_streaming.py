"""Test that streaming output is unaffected by batching, restarts, failures and replays."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plans import loads_sql, streams_sql
from forecourt.plans.layers import recent_task_runs
from forecourt.plans.reports import star_view
from forecourt.sources import tables
from forecourt.sources.landing import file_name
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import documents, prices
from forecourt.streaming.runtime import read_landing_stream, read_table_stream
from tests.awkward import TIMESTAMPS, write_edge_case_warehouse
from tests.support import (
    create_arrow_table,
    assert_results_equal,
    at,
    body,
    to_price_decimal,
    create_df,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


class StreamingHarness:
    """Run a streaming job on a source directory that the test populates one file at a time."""

    def __init__(self, spark, base_dir, source, job):
        self.spark = spark
        self.source = source
        self.job = job
        self.inbox = base_dir / f"{source.name}.parquet"
        self.checkpoint = str(base_dir / "checkpoint")
        self.warehouse = Warehouse(spark, str(base_dir))
        self.inbox.mkdir()

    def deliver(self, batch):
        pq.write_table(batch, self.inbox / f"{len(os.listdir(self.inbox))}.parquet")

    def run(self, locked=()):
        warehouse = Warehouse(self.spark, self.warehouse.root, locked)
        stream_df = read_table_stream(warehouse, self.source, max_files=1)
        self.job(warehouse, stream_df, self.checkpoint, every=None).awaitTermination()

    def play(self, batches, failing):
        """Restart the job for each batch, then replay the first batch.

        On the second batch, inject a write failure for each table in `failing` before retrying.
        """
        for batch_index, batch in enumerate([*batches, batches[0]]):
            self.deliver(batch)
            for table in failing if batch_index == 1 else ():
                with pytest.raises(
                    StreamingQueryException, match=f"{table.name} is locked"
                ):
                    self.run(locked=[table])
            self.run()
        return self.warehouse


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    return write_edge_case_warehouse(tmp_path_factory.mktemp("stored"), seed=2)


def split_into_thirds(arrow_table):
    batch_size = arrow_table.num_rows // 3 + 1
    return [
        arrow_table.slice(start, batch_size)
        for start in range(0, arrow_table.num_rows, batch_size)
    ]


def read_document_batches(root):
    return split_into_thirds(
        pq.read_table(f"{root}/feed_documents.parquet").sort_by("delivery_id")
    )


def read_unordered_price_batches(root):
    return split_into_thirds(pq.read_table(f"{root}/silver_prices.parquet"))


def assert_matches_sql(df, root, sql):
    expected = run_sql(root, sql)
    assert_results_equal(df.select(*expected.column_names), expected)


def test_ingest_deduplicates_by_id(spark, stored, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, tables.FEED_DOCUMENTS, documents.start_ingest
    )
    shutil.copy(f"{stored}/raw_captures.parquet", tmp_path)
    warehouse = harness.play(read_document_batches(stored), failing=tables.RAW)
    appended_df = warehouse.read(tables.RAW_CAPTURES).filter("delivery_id IS NOT NULL")
    assert_matches_sql(appended_df, stored, streams_sql.STREAM_CAPTURE_INGEST)
    assert_matches_sql(
        warehouse.read(tables.INGESTION_LOG), stored, loads_sql.INGESTION_STATUS_LOG
    )


def test_refresh_logs_and_retries_failed_batch(spark, stored, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, tables.FEED_DOCUMENTS, documents.start_refresh
    )
    warehouse = harness.play(
        read_document_batches(stored), failing=[tables.SILVER_PRICES, tables.GOLD_FACTS]
    )
    assert_matches_sql(
        star_view(spark, warehouse.root), stored, streams_sql.SCHEDULED_REFRESH_STREAM
    )
    statuses = [row[6] for row in to_sorted_tuples(warehouse.read(tables.ETL_LOG))]
    assert statuses == ["SUCCESS", "ERROR", "ERROR", "SUCCESS", "SUCCESS", "SUCCESS"]
    states = [run.state for run in recent_task_runs(spark, warehouse.root).collect()]
    assert states == ["SUCCEEDED"] * 3 + ["FAILED"] * 2


def test_current_prices_handle_out_of_order_rows(spark, stored, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, tables.SILVER_PRICES, prices.start_current_prices
    )
    warehouse = harness.play(
        read_unordered_price_batches(stored), failing=[tables.LIVE_PRICES]
    )
    assert_matches_sql(
        warehouse.read(tables.LIVE_PRICES), stored, streams_sql.STREAM_CURRENT_PRICES
    )


def test_price_changes_are_detected_across_batches_and_emitted_once(
    spark, stored, tmp_path
):
    silver_prices = pq.read_table(f"{stored}/silver_prices.parquet")
    ts = pc.field("ingestion_ts")
    bounds = [TIMESTAMPS[0], TIMESTAMPS[23], TIMESTAMPS[36], TIMESTAMPS[-1]]
    batches = [
        silver_prices.filter((ts >= start) & (ts < end))
        for start, end in zip(bounds, bounds[1:])
    ]
    harness = StreamingHarness(
        spark, tmp_path, tables.SILVER_PRICES, prices.start_price_changes
    )
    warehouse = harness.play(
        batches, failing=[tables.LIVE_CHANGES, tables.LIVE_CHANGE_PRICES]
    )
    assert_matches_sql(
        warehouse.read(tables.LIVE_CHANGES), stored, streams_sql.STREAM_PRICE_CHANGES
    )


def test_late_row_emits_no_price_change(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create([tables.LIVE_CHANGE_PRICES, tables.LIVE_CHANGES])
    for hour, price in [(5, 1.4), (2, 1.9), (6, 1.5)]:
        batch_df = create_df(
            spark,
            tables.SILVER_PRICES,
            [(at(hour), "1", "AdBlue", to_price_decimal(price))],
        )
        prices.record_price_changes(warehouse, batch_df)
    assert to_sorted_tuples(warehouse.read(tables.LIVE_CHANGES)) == [
        (
            "1",
            "AdBlue",
            at(6),
            to_price_decimal(1.4),
            to_price_decimal(1.5),
            to_price_decimal(0.1),
            "up",
        )
    ]


def test_late_rows_update_earlier_slot_statistics(spark, stored, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, tables.SILVER_PRICES, prices.start_slot_statistics
    )
    batches = read_unordered_price_batches(stored)
    batches.append(batches[0].filter(pc.field("price_eur_l").is_null()))
    warehouse = harness.play(
        batches, failing=[tables.LIVE_OBSERVATIONS, tables.LIVE_SLOTS]
    )
    assert_matches_sql(
        warehouse.read(tables.LIVE_SLOTS), stored, streams_sql.STREAM_PRICE_WINDOWS
    )


def test_province_ranking_reflects_current_prices(spark, stored, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, tables.SILVER_PRICES, prices.start_province_ranking
    )
    shutil.copy(f"{stored}/silver_stations.parquet", tmp_path)
    warehouse = harness.play(
        read_unordered_price_batches(stored), failing=[tables.LIVE_RANKING]
    )
    assert_matches_sql(
        warehouse.read(tables.LIVE_RANKING), stored, streams_sql.STREAM_PROVINCE_RANKING
    )


def test_live_views_independently_consume_committed_silver_rows(spark, tmp_path):
    rows = [
        (at(days=day), "1", "AdBlue", to_price_decimal(1 + day / 10))
        for day in range(4)
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, silver_prices=rows[:1]))
    for new_rows in (rows[1:3], rows[3:]):
        warehouse.append(
            tables.SILVER_PRICES, create_df(spark, tables.SILVER_PRICES, new_rows)
        )
        uncommitted_dir = tmp_path / "silver_prices/_temporary/7/task_1/day=2025-02-01"
        uncommitted_dir.mkdir(parents=True)
        uncommitted_rows = create_arrow_table(
            tables.SILVER_PRICES, [(at(days=22), "1", "AdBlue", to_price_decimal(9))]
        )
        pq.write_table(uncommitted_rows, uncommitted_dir / "part.parquet")
        for job in (prices.start_current_prices, prices.start_price_changes):
            stream_df = read_table_stream(warehouse, tables.SILVER_PRICES)
            job(warehouse, stream_df, str(tmp_path / job.__name__)).awaitTermination()
    assert to_sorted_tuples(warehouse.read(tables.LIVE_PRICES)) == rows[3:]
    assert (
        to_sorted_tuples(warehouse.read(tables.LIVE_CHANGES).select("delta"))
        == [(to_price_decimal(0.1),)] * 3
    )


@pytest.mark.parametrize("max_files", [1, 3, None])
def test_deduplication_keeps_first_delivery_regardless_of_file_mtime(
    spark, tmp_path, max_files
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    deliveries_by_mtime = [(2, "b", 0), (4, "c", 1), (1, "z", 0), (3, "c", 2)]
    for mtime_offset, (delivery_id, ingestion_id, hour) in enumerate(
        deliveries_by_mtime
    ):
        path = landing_dir / file_name(delivery_id, ingestion_id, at(hour))
        path.write_text(body({"IDEESS": "7", "Precio AdBlue": str(delivery_id)}))
        os.utime(path, (1_000_000_000 + mtime_offset,) * 2)
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    stream_df = read_landing_stream(spark, str(landing_dir), max_files)
    documents.start_refresh(
        warehouse, stream_df, str(tmp_path / "progress"), None
    ).awaitTermination()
    assert to_sorted_tuples(
        warehouse.read(tables.RAW_CAPTURES).select("delivery_id")
    ) == [(1,), (2,), (3,)]
    facts_df = warehouse.read(tables.GOLD_FACTS).select("ingestion_ts", "price_eur_l")
    assert to_sorted_tuples(facts_df) == [
        (at(0), to_price_decimal(1)),
        (at(2), to_price_decimal(3)),
    ]


def test_price_changes_are_independent_of_file_arrival_order(spark, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, tables.SILVER_PRICES, prices.start_price_changes
    )
    for hour in (1, 0, 2):
        harness.deliver(
            create_arrow_table(
                tables.SILVER_PRICES,
                [(at(hour), "1", "AdBlue", to_price_decimal(hour))],
            )
        )
    harness.run()
    assert (
        to_sorted_tuples(harness.warehouse.read(tables.LIVE_CHANGES).select("delta"))
        == [(to_price_decimal(1),)] * 2
    )


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    stream_df = read_landing_stream(spark, str(landing_dir))
    query = documents.start_ingest(
        warehouse, stream_df, str(tmp_path / "progress"), "1 second"
    )
    try:
        for delivery_id, mtime in enumerate([2_000_000_000, 1_000_000_000]):
            staging_file = tmp_path / "draft"
            staging_file.write_text(body())
            os.utime(staging_file, (mtime, mtime))
            staging_file.rename(
                landing_dir
                / file_name(delivery_id, f"run {delivery_id}", at(delivery_id))
            )
            query.processAllAvailable()
    finally:
        query.stop()
    captures_df = warehouse.read(tables.RAW_CAPTURES).select(
        "ingestion_id", "ingestion_ts"
    )
    assert to_sorted_tuples(captures_df) == [("run 0", at(0)), ("run 1", at(1))]
