"""Test the physical plan properties that determine query performance on large tables."""

import re

import pytest

from forecourt.operators.star import Selection
from forecourt.operators.timeline import HOT_ROWS_SETTING
from forecourt.plans import audits, history, layers, raw, reports
from forecourt.plans.catalog import discover_queries, get_runnable_queries
from forecourt.sources.tables import GOLD, GOLD_FACTS
from forecourt.sources.warehouse import Warehouse
from tests.support import assert_results_equal, at, settings

QUERIES = get_runnable_queries()
DECLARATIVE_QUERIES = [
    name
    for name, query in discover_queries().items()
    if query.__module__
    in {module.__name__ for module in (audits, history, layers, raw, reports)}
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def root(samples):
    return str(samples / "sf0.01")


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df):
    """Execute the query and return its final AQE plan, without the "Initial Plan" sections."""
    df.toArrow()
    final_lines, initial_plan_depth = [], None
    for line in get_physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth < initial_plan_depth:
            initial_plan_depth = None
        if initial_plan_depth is None and "== Initial Plan ==" in line:
            initial_plan_depth = depth
        if initial_plan_depth is None:
            final_lines.append(line)
    return "\n".join(final_lines)


def find_file_scans(plan, table):
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, root, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(QUERIES[name](spark, root))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "rank_brands",
        "rank_municipalities",
        "report_territory_page",
        "report_map_page",
        "current_prices",
        "brand_local_premium",
        "learned_price_bands",
        "price_outliers",
    ],
)
@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF], ids=["small", "large"])
def test_queries_that_reuse_input_scan_facts_once(spark, root, name, session):
    with settings(spark, session):
        assert (
            len(
                find_file_scans(
                    get_final_adaptive_plan(QUERIES[name](spark, root)), "gold_facts"
                )
            )
            == 1
        )


@pytest.mark.parametrize(
    "name",
    [
        "station_flatten",
        "price_valid",
        "station_attribute_history",
        "capture_count_check",
    ],
)
def test_payloads_are_parsed_once(spark, root, name):
    assert get_physical_plan(QUERIES[name](spark, root)).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "capture_span",
        "unloaded_captures",
        "capture_schedule_coverage",
        "layer_freshness",
    ],
)
def test_count_queries_prune_payload_column(spark, root, name):
    scans = find_file_scans(
        get_physical_plan(QUERIES[name](spark, root)), "raw_captures"
    )
    assert scans and not any("payload" in scan for scan in scans)


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("station_price_history", "silver_prices", "EqualTo(ideess,514)"),
        ("station_drillthrough", "gold_facts", "EqualTo(station_key,"),
        ("report_slice", "gold_facts", "GreaterThanOrEqual(ingestion_ts,"),
        ("prices_as_of", "gold_facts", "LessThan(ingestion_ts,"),
    ],
)
def test_filters_are_pushed_down(spark, root, name, table, pushed):
    scans = find_file_scans(get_physical_plan(QUERIES[name](spark, root)), table)
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize(
    "query",
    [
        history.report_evolution_page,
        history.price_trend,
        history.price_runs,
        reports.rank_brands,
    ],
)
def test_station_filter_is_pushed_down_to_every_fact_scan(spark, root, query):
    report_filter = Selection(provinces=["VALDRAMIRA"], start=at())
    scans = find_file_scans(
        get_physical_plan(query(spark, root, report_filter)), "gold_facts"
    )
    assert scans and all("In(station_key" in scan for scan in scans)


def test_time_range_prunes_day_partitions(spark, root, tmp_path):
    def get_scanned_days(df):
        return sorted(
            set(re.findall("gold_facts/day=([0-9-]+)", " ".join(df.inputFiles())))
        )

    warehouse = Warehouse(spark, str(tmp_path))
    for table in GOLD:
        warehouse.append(table, Warehouse(spark, root).read(table))
    filtered_df = reports.star_view(
        spark, warehouse.root, Selection(start=at(1), end=at(30))
    )
    assert get_scanned_days(filtered_df) == ["2025-01-10", "2025-01-11"]
    recent_df = history.recent_price_summary(spark, warehouse.root)
    assert get_scanned_days(recent_df) == warehouse.days(GOLD_FACTS)[-8:]
    assert_results_equal(recent_df, history.recent_price_summary(spark, root))


def test_hot_stations_do_not_add_second_full_scan(spark, root):
    with settings(spark, {HOT_ROWS_SETTING: "5000"}):
        scans = find_file_scans(
            get_physical_plan(history.price_variation(spark, root)), "gold_facts"
        )
    assert ["EqualTo(ideess," in scan for scan in scans] == [False, True]


def test_chunked_timeline_is_skipped_without_hot_stations(spark, root):
    assert "_chunk" not in get_final_adaptive_plan(history.price_variation(spark, root))


def test_extreme_stations_applies_group_limit_before_shuffle(spark, root):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES["extreme_stations"](spark, root)),
    )


def test_skew_join_splits_hot_station_when_broadcast_is_disabled(spark, root):
    small_cluster_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, small_cluster_conf):
        plan = get_final_adaptive_plan(reports.star_view(spark, root))
    assert "SortMergeJoin(skew=true) [station_key" in plan
