"""Test that the star view is complete and never shuffles station attributes with the facts.

All test data is synthetic.
"""

import pytest

from forecourt.columns import PRICE
from forecourt.operators import partitioning, star
from forecourt.plans import reports, reports_sql
from forecourt.plans.inputs import GoldTables
from tests.awkward import write_edge_case_warehouse
from tests.support import assert_results_equal, run_sql, settings


@pytest.fixture
def root(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield write_edge_case_warehouse(tmp_path, seed=1)


def assert_shuffles_exclude_station_attributes(view_df, capsys):
    view_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [node for node in plan_nodes if ") Exchange\n" in node and PRICE in node]
    assert shuffles and not any("direccion" in node for node in shuffles)


def test_station_attributes_are_joined_after_last_shuffle(spark, root, capsys):
    assert_shuffles_exclude_station_attributes(reports.star_view(spark, root), capsys)


@pytest.mark.parametrize("most_keys", [5, 10_000])
def test_isolating_hot_keys_preserves_results(
    spark, root, capsys, monkeypatch, most_keys
):
    monkeypatch.setattr(partitioning, "MAX_BUSY_KEYS", most_keys)
    gold = GoldTables(spark, root)
    view_df = star.build_star_view(
        gold.facts, gold.stations, gold.products, gold.datetimes, busy_rows=2
    )
    assert_shuffles_exclude_station_attributes(view_df, capsys)
    assert_results_equal(view_df, run_sql(root, reports_sql.STAR_VIEW))
