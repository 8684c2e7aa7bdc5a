"""End-to-end CLI tests, from synthetic landing files to report output."""

import pytest

from forecourt.cli import main
from forecourt.plans.catalog import discover_queries
from forecourt.sources.landing import file_name
from forecourt.sources.tables import LIVE_RANKING
from forecourt.sources.warehouse import Warehouse
from tests.support import (
    at,
    body,
    to_price_decimal,
    make_fact,
    to_sorted_tuples,
    write_tables,
)


def write_landing_file(folder, delivery_id, province, price):
    record = {"IDEESS": str(delivery_id), "Provincia": province, "Precio AdBlue": price}
    (folder / file_name(delivery_id, f"run-{delivery_id}", at(delivery_id))).write_text(
        body(record)
    )


def test_pipeline_runs_from_landing_files_to_report(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "tables")
    report_path = str(tmp_path / "report")
    landing_dir.mkdir()
    write_landing_file(landing_dir, 1, "N", "0,9")
    write_landing_file(landing_dir, 2, "N", "unknown")
    assert main(["create", root]) == 0
    assert main(["ingest", root, str(landing_dir)]) == 0
    assert main(["refresh", root]) == 0
    write_landing_file(landing_dir, 3, "S", "0,8")
    write_landing_file(landing_dir, 4, "W", "0,7")
    assert (
        main(["follow", root, str(landing_dir), str(tmp_path / "progress"), "--once"])
        == 0
    )
    assert main(["live", root, "ranking", str(tmp_path / "live"), "--once"]) == 0
    assert main(["gold", root, "--days", "2025-01-10"]) == 0
    assert main(["quarantine", root]) == 0
    assert main(["repair", root]) == 0
    assert (
        main(
            [
                "query",
                root,
                "rank_provinces",
                "--provinces",
                "N",
                "S",
                "--output",
                report_path,
            ]
        )
        == 0
    )

    assert Warehouse(spark, root).read(LIVE_RANKING).count() == 3
    assert "bad_number" in capsys.readouterr().out
    assert to_sorted_tuples(spark.read.parquet(report_path)) == [
        ("AdBlue", "N", 1, 0.9, 2),
        ("AdBlue", "S", 1, 0.8, 1),
    ]


def test_failed_refresh_exits_nonzero_and_prints_error(spark, tmp_path, capsys):
    assert main(["refresh", str(tmp_path)]) == 1
    assert capsys.readouterr().out.startswith("ERROR: FileNotFoundError")


def test_query_parameters_can_be_set(spark, tmp_path):
    root = write_tables(
        tmp_path, gold_facts=[make_fact(1, at(0), 1.4), make_fact(1, at(2), 1.5)]
    )
    as_of_arg = "moment=2025-01-10T02:00+01:00"
    output_path = str(tmp_path / "prices")
    assert (
        main(
            ["query", root, "prices_as_of", "--set", as_of_arg, "--output", output_path]
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(output_path)) == [
        ("1", "Gasoleo A", at(0), to_price_decimal(1.4))
    ]
    with pytest.raises(SystemExit, match="no parameter when"):
        main(["query", root, "prices_as_of", "--set", "when=now"])
    with pytest.raises(SystemExit, match="needs --set moment"):
        main(["query", root, "prices_as_of"])


def test_query_rejects_unsupported_filters(spark, tmp_path):
    with pytest.raises(SystemExit, match="takes no filters"):
        main(["query", str(tmp_path), "capture_span", "--brands", "X"])


def test_all_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
