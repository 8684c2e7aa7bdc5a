"""Test that an interrupted star schema repair never loses a row or quarantines it twice."""

import pyarrow.parquet as pq
import pytest

from forecourt.jobs.repair import repair_star
from forecourt.sources.tables import (
    GOLD,
    GOLD_FACTS,
    GOLD_STATIONS,
    QUARANTINED_FACTS,
    QUARANTINED_STATIONS,
)
from forecourt.sources.warehouse import Warehouse
from tests.support import (
    at,
    to_price_decimal,
    make_fact,
    create_df,
    settings,
    make_station,
    to_sorted_tuples,
    write_tables,
)

MODIFIED_TABLES = (QUARANTINED_STATIONS, GOLD_STATIONS, QUARANTINED_FACTS, GOLD_FACTS)


def test_repair_recovers_from_failure_at_each_write(spark, tmp_path):
    facts = [
        *[make_fact(1, at(), 1.4)] * 3,
        make_fact(1, at(), None),
        make_fact(9, at(), 1),
        make_fact(1, at(24), 1.5),
    ]
    root = write_tables(
        tmp_path,
        gold_stations=[make_station(1), *[make_station(1, rotulo="A")] * 2],
        gold_datetimes=[facts[0], facts[-1]],
        gold_facts=facts,
    )
    warehouse = Warehouse(spark, root).create(GOLD)
    for table in MODIFIED_TABLES:
        with pytest.raises(PermissionError, match=table.name):
            repair_star(warehouse.locking([table]))
    repair_star(warehouse)
    repair_star(warehouse.locking(MODIFIED_TABLES))

    def collect_column(table, column):
        return [
            value for (value,) in to_sorted_tuples(warehouse.read(table).select(column))
        ]

    assert collect_column(GOLD_STATIONS, "rotulo") == ["A"]
    assert collect_column(QUARANTINED_STATIONS, "rotulo") == [None, "A"]
    assert collect_column(GOLD_FACTS, "price_eur_l") == [
        to_price_decimal(1.4),
        to_price_decimal(1.5),
    ]
    assert collect_column(QUARANTINED_FACTS, "outcome") == [
        *["duplicate"] * 2,
        "no_price",
        "no_station",
    ]
    assert warehouse.written_days(GOLD_FACTS) == ["2025-01-10"]

    warehouse.append(GOLD_FACTS, create_df(spark, GOLD_FACTS, facts[:1]))
    repair_star(warehouse)
    assert collect_column(QUARANTINED_FACTS, "outcome").count("duplicate") == 3


def test_repair_splits_skewed_station_day_into_bounded_files(spark, tmp_path):
    facts = [make_fact(1, at(seconds=second), 1.4) for second in range(1000)]
    null_key_fact = {**make_fact(1, at(1), 1.4), "datetime_key": None}
    root = write_tables(
        tmp_path,
        gold_stations=[make_station(1)],
        gold_datetimes=facts,
        gold_facts=[*reversed(facts), facts[0], null_key_fact],
    )
    warehouse = Warehouse(spark, root).create(GOLD)
    with settings(spark, {"spark.forecourt.rowsPerTask": "100"}):
        repair_star(warehouse)

    files = (tmp_path / GOLD_FACTS.name).rglob("*.parquet")
    keys_per_file = [
        pq.ParquetFile(file).read()["datetime_key"].to_pylist() for file in files
    ]
    assert sum(sorted(keys_per_file), []) == [row["datetime_key"] for row in facts]
    assert max(map(len, keys_per_file)) <= 200
    outcomes_df = warehouse.read(QUARANTINED_FACTS).select("outcome")
    assert to_sorted_tuples(outcomes_df) == [("duplicate",), ("no_datetime",)]
