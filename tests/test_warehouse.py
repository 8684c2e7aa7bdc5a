"""Tests for warehouse tables: schemas, atomic writes, trial isolation and imported files."""

import re
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from forecourt.jobs.writes import insert_missing, upsert
from forecourt.sources.files import Folder
from forecourt.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    staged,
    make_loop_materializer,
)
from forecourt.sources.tables import LAYER_TABLES, SILVER_PRICES, SILVER_STATIONS
from forecourt.sources.warehouse import Warehouse
from tests.support import (
    at,
    to_price_decimal,
    create_df,
    to_sorted_tuples,
    write_tables,
)

PRICES = replace(SILVER_PRICES, revisable=True)
ROWS = [
    (at(0), "1", "Gasoleo A", to_price_decimal(1.4)),
    (at(24, microseconds=-1), "1", "Gasoleo A", None),
    (at(24), "1", "Gasoleo A", to_price_decimal(1.5)),
    (at(24), "1", "Gasoleo A", to_price_decimal(1.6)),
    (at(48), "2", "AdBlue", to_price_decimal(0)),
]


@pytest.fixture(params=["written", "imported"])
def warehouse(request, spark, tmp_path):
    """Return a warehouse containing ROWS, in its native layout or as a plain Parquet file."""
    root = tmp_path / "a warehouse"
    if request.param == "imported":
        return Warehouse(spark, write_tables(root, silver_prices=ROWS))
    native_warehouse = Warehouse(spark, str(root)).create()
    native_warehouse.append(PRICES, create_df(spark, PRICES, ROWS))
    return native_warehouse


def upsert_prices(warehouse, *rows):
    source_df = create_df(warehouse.spark, PRICES, rows)
    return upsert(warehouse, PRICES, source_df, PRICES.key, ["price_eur_l"])


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_new_tables_are_empty_with_declared_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    for table in LAYER_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())
        assert warehouse.read(table).isEmpty()


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="silver_prices"):
        Warehouse(spark, str(tmp_path)).read(PRICES)


def test_create_preserves_existing_rows(warehouse):
    assert to_sorted_tuples(warehouse.create().read(PRICES)) == ROWS


def test_reads_filter_by_day_and_period(warehouse):
    assert warehouse.days(PRICES) == ["2025-01-10", "2025-01-11", "2025-01-12"]
    selected_days_df = warehouse.read(PRICES, ["2025-01-10", "2025-01-12"])
    assert to_sorted_tuples(selected_days_df) == ROWS[:2] + ROWS[4:]
    assert to_sorted_tuples(warehouse.read(PRICES, [])) == []
    assert to_sorted_tuples(warehouse.read_period(PRICES, at(1), at(48))) == ROWS[1:4]


def test_upsert_rewrites_only_changed_partitions(warehouse):
    late_row = (at(1), "3", "AdBlue", to_price_decimal(0.9))
    result = upsert_prices(warehouse, ROWS[0], ROWS[2], late_row)
    assert to_sorted_tuples(result.written()) == [late_row, ROWS[2], ROWS[2]]
    assert to_sorted_tuples(result.table_after()) == [
        (*ROWS[0], "kept"),
        (*late_row, "inserted"),
        (*ROWS[1], "kept"),
        (*ROWS[2], "kept"),
        (*ROWS[2], "updated"),
        (*ROWS[4], "kept"),
    ]
    assert to_sorted_tuples(warehouse.read(PRICES)) == to_sorted_tuples(
        result.table_after().drop("action")
    )
    assert upsert_prices(warehouse, ROWS[0], ROWS[2], late_row).written().isEmpty()


def test_upsert_can_set_value_to_null(spark, warehouse):
    warehouse.append(
        SILVER_STATIONS, create_df(spark, SILVER_STATIONS, [("1", "OLD", "kept")])
    )
    source_df = create_df(spark, SILVER_STATIONS, [("1", None, "ignored")])
    upsert(warehouse, SILVER_STATIONS, source_df, ["ideess"], ["rotulo"])
    assert [row[:3] for row in to_sorted_tuples(warehouse.read(SILVER_STATIONS))] == [
        ("1", None, "kept")
    ]


def test_insert_missing_skips_existing_key_regardless_of_price(spark, warehouse):
    source_df = create_df(spark, PRICES, [(*ROWS[1][:3], to_price_decimal(9))])
    assert insert_missing(warehouse, PRICES, source_df, PRICES.key).written().isEmpty()


def test_task_failure_during_write_leaves_table_unchanged(warehouse):
    failing_expr = F.when(F.col("ideess") == "2", F.raise_error("lost")).otherwise(
        F.col("product")
    )
    failing_df = warehouse.read(PRICES).withColumn("product", failing_expr)
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(PRICES, failing_df)
    assert to_sorted_tuples(warehouse.read(PRICES)) == ROWS


def test_failure_before_revision_commit_leaves_table_unchanged(warehouse, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "touch", raise_connection_error)
        upsert_prices(warehouse, ROWS[2])
    assert to_sorted_tuples(warehouse.read(PRICES)) == ROWS
    upsert_prices(warehouse, ROWS[3])
    assert to_sorted_tuples(warehouse.read(PRICES)) == [*ROWS[:2], ROWS[3], *ROWS[3:]]


def test_append_does_not_commit_task_output_from_crashed_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append(SILVER_PRICES, create_df(spark, SILVER_PRICES, ROWS[:1]))
    table_dir = tmp_path / SILVER_PRICES.name
    partition = "day=2025-01-10"
    orphaned_dir = (
        table_dir / "_temporary/0/task_202501100000_0001_m_000000" / partition
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(
        next((table_dir / partition).glob("*.parquet")),
        orphaned_dir / "part-crashed.parquet",
    )
    warehouse.append(SILVER_PRICES, create_df(spark, SILVER_PRICES, ROWS[1:]))
    assert to_sorted_tuples(warehouse.read(SILVER_PRICES)) == ROWS


def test_writes_preserve_old_files_for_existing_readers(warehouse, tmp_path):
    original_df = warehouse.read(PRICES)
    files_before = snapshot_files(tmp_path)
    upsert_prices(warehouse, ROWS[2])
    warehouse.replace(PRICES, original_df.limit(0))
    assert files_before.items() <= snapshot_files(tmp_path).items()
    assert to_sorted_tuples(original_df) == ROWS
    assert warehouse.read(PRICES).isEmpty()


def test_append_only_table_is_plain_partitioned_parquet(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append(SILVER_PRICES, create_df(spark, SILVER_PRICES, ROWS))
    parquet_df = spark.read.parquet(str(tmp_path / SILVER_PRICES.name))
    assert to_sorted_tuples(parquet_df.select(*SILVER_PRICES.columns)) == ROWS
    period_df = warehouse.read_period(SILVER_PRICES, at(24), None)
    plan = period_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2025-01-11", plan)


def test_rows_are_sorted_within_files(spark, warehouse):
    rows = [(at(-24), str(i * 7 % 10), "AdBlue", None) for i in range(10)]
    warehouse.append(PRICES, create_df(spark, PRICES, rows))
    stored_rows = warehouse.read(PRICES, ["2025-01-09"]).collect()
    assert [row.ideess for row in stored_rows] == list("0123456789")


def test_partition_overwrite_requires_revisable_day_partitioned_table(warehouse):
    for table in (SILVER_STATIONS, SILVER_PRICES):
        with pytest.raises(ValueError, match="cannot be replaced"):
            warehouse.replace(table, warehouse.read(table, []), ["2025-01-10"])


def test_trial_and_source_warehouses_are_isolated(warehouse):
    trial_warehouse = warehouse.trial([PRICES])
    upsert_prices(trial_warehouse, ROWS[2])
    upsert_prices(warehouse, ROWS[3])
    assert to_sorted_tuples(trial_warehouse.read(PRICES))[2:4] == [ROWS[2]] * 2
    assert to_sorted_tuples(warehouse.read(PRICES))[2:4] == [ROWS[3]] * 2


def test_loop_materializer_deletes_previous_iteration_files(spark):
    materialize_iteration = make_loop_materializer()
    first_df = materialize_iteration(spark.range(3))
    folder = Folder(spark, first_df.inputFiles()[0].rpartition("/")[0])
    assert materialize_iteration(first_df.filter("id > 0")).count() == 2
    assert not folder.exists("")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert to_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        folder = Folder(spark, staged_df.inputFiles()[0].rpartition("/")[0])
        assert staged_df.count() == 3
    assert not folder.exists("")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
