"""Check that series analyses agree on plain and chunked timelines and match hand-computed results."""

import random

import pytest

from forecourt.operators import series, timeline
from forecourt.operators.timeline import (
    ChunkedTimeline,
    Timeline,
    apply_per_series,
    find_hot_stations,
)
from forecourt.sources.tables import GOLD_FACTS
from tests.support import (
    assert_results_equal,
    at,
    to_price_decimal,
    make_fact,
    create_df,
    settings,
    to_sorted_tuples,
)

SERIES_KEY = ["ideess", "product_key"]
TIMELINES = [Timeline(SERIES_KEY), ChunkedTimeline(SERIES_KEY)]
ANALYSES = [
    series.variation,
    series.changes,
    series.price_settings,
    series.runs,
    series.summary,
    series.daily_states,
    series.time_weighted_mean,
    series.slopes,
]

parametrize_timelines = pytest.mark.parametrize(
    "line", TIMELINES, ids=["plain", "chunked"]
)


@pytest.fixture(scope="module")
def polled(spark):
    """Build series with dense, sparse and empty chunks, long constant runs, nulls and duplicates."""
    rng = random.Random(3)

    def generate_price(minute):
        return rng.choice([1.4 + minute // 100 % 3 / 100] * 12 + [1.39, 1.5, None])

    return create_df(
        spark,
        GOLD_FACTS,
        [
            make_fact(
                key, at(20, minutes=minute), generate_price(minute), rng.choice([1, 2])
            )
            for key, num_observations in enumerate([2000, 300, 40, 2, 1])
            for minute in rng.choices(
                [*range(500), *range(5000, 5100)], k=num_observations
            )
        ],
    )


def run_analysis(spark, series_timeline, analysis, *observations):
    facts_df = create_df(
        spark,
        GOLD_FACTS,
        [make_fact(1, timestamp, price) for timestamp, price in observations],
    )
    return to_sorted_tuples(
        analysis(series_timeline.observations(facts_df), series_timeline).drop(
            *SERIES_KEY
        )
    )


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda analysis: analysis.__name__)
def test_chunked_timeline_matches_plain_timeline(polled, analysis):
    plain_df, chunked_df = (
        analysis(series_timeline.observations(polled), series_timeline)
        for series_timeline in TIMELINES
    )
    assert_results_equal(chunked_df, plain_df)


def test_exceeding_hot_station_limit_drops_no_rows(spark, polled, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_HOT_STATIONS", 2)
    plain_timeline = Timeline(SERIES_KEY)
    with settings(spark, {timeline.HOT_ROWS_SETTING: "10"}):
        assert to_sorted_tuples(find_hot_stations(polled, "ideess")) == [("0",), ("1",)]
        expected_df = series.variation(
            plain_timeline.observations(polled), plain_timeline
        )
        assert_results_equal(
            apply_per_series(polled, SERIES_KEY, series.variation), expected_df
        )


@parametrize_timelines
def test_consecutive_runs_share_boundary_timestamps(spark, line):
    prices = [1.0, 1.1, 1.3, 1.3, 1.2]
    assert run_analysis(spark, line, series.runs, *zip(map(at, range(5)), prices)) == [
        (at(0), at(2), "up", 2, to_price_decimal(0.3)),
        (at(2), at(3), "flat", 1, to_price_decimal(0)),
        (at(3), at(4), "down", 1, to_price_decimal(-0.1)),
    ]


@parametrize_timelines
def test_missing_day_is_forward_filled_with_previous_close(spark, line):
    days = run_analysis(
        spark, line, series.daily_states, (at(1), 1.5), (at(2), 1.4), (at(48), 1.6)
    )
    assert days[1] == (at(24).date(), 0, *[to_price_decimal(1.4)] * 4)
    assert [day[1] for day in days] == [2, 0, 1]


@parametrize_timelines
def test_redundant_observation_does_not_change_time_weighted_mean(spark, line):
    baseline = [(at(0), 1.0), (at(3), 2.0), (at(4), 9.0)]
    for observations in (baseline, [*baseline, (at(1, microseconds=7), 1.0)]):
        assert (
            run_analysis(spark, line, series.time_weighted_mean, *observations)[0][-1]
            == 1.25
        )


@parametrize_timelines
def test_slopes_use_microsecond_precision(spark, line):
    rising_prices = [(at(microseconds=step), 1 + step / 1000) for step in (0, 1, 3)]
    ((_, slope, _),) = run_analysis(spark, line, series.slopes, *rising_prices)
    assert slope == pytest.approx(86_400_000, rel=1e-12)
    assert run_analysis(spark, line, series.slopes, (at(0), 1.1), (at(7), 1.1)) == [
        (2, 0.0, 0.0)
    ]
    assert run_analysis(spark, line, series.slopes, (at(0), 1.1)) == [(1, None, 0.0)]
