"""Tests for the price models against brute-force search, closed-form solutions and holdout data."""

import random
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.models.bands import fit_price_bands, find_optimal_breaks
from forecourt.models.effects import fit_effects, with_expected_price
from forecourt.models.regimes import RegimeRules, find_change_points
from forecourt.models.segments import segment_stations
from forecourt.plans import models
from forecourt.plans.shared_sql import CURRENT_PRICES_CTES, PRICE_STEPS_CTES, UTC_DATE
from forecourt.sources.tables import FORECAST_SCORES, PRICE_EFFECTS
from forecourt.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_warehouse
from tests.support import (
    assert_results_equal,
    at,
    to_price_decimal,
    make_fact,
    run_sql,
    make_station,
    to_sorted_tuples,
    write_tables,
)

DAILY_CLOSES_SQL = f"""
{PRICE_STEPS_CTES},
days AS (
    SELECT ideess, product, {UTC_DATE} AS fecha, arg_max(price_eur_l, ingestion_ts) AS close
    FROM observations GROUP BY ALL
),
closes AS (
    SELECT *, lag(close) OVER series AS previous, lag(fecha) OVER series AS previous_date
    FROM days WINDOW series AS (PARTITION BY ideess, product ORDER BY fecha)
)
"""


@pytest.fixture(scope="module", params=["sample", "awkward"])
def root(request, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.01")
    return write_edge_case_warehouse(tmp_path_factory.mktemp("models"), seed=3)


def within_cluster_sse(clusters):
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def min_within_cluster_sse(prices, num_bands=3):
    prices = np.sort(prices)
    candidate_breaks = np.flatnonzero(np.diff(prices)) + 1
    splits = combinations(candidate_breaks, min(num_bands - 1, len(candidate_breaks)))
    return min(within_cluster_sse(np.split(prices, breaks)) for breaks in splits)


def group_prices_by_band(pdf):
    return [band["price_eur_l"].to_numpy(float) for _, band in pdf.groupby("band")]


@given(st.lists(st.integers(-20, 3000), min_size=1, max_size=16), st.integers(1, 4))
def test_histogram_breaks_are_optimal(prices, num_bands):
    values, weights = np.unique(prices, return_counts=True)
    starts = find_optimal_breaks(
        values.astype(float), weights.astype(float), min(num_bands, len(values))
    )
    breaks = np.concatenate([[0], np.cumsum(weights)])[starts[1:]]
    actual_sse = within_cluster_sse(np.split(np.sort(prices), breaks))
    assert actual_sse == pytest.approx(
        min_within_cluster_sse(prices, num_bands), abs=1e-6
    )


def test_learned_bands_are_ordered_and_optimal(spark, root):
    banded_df = models.learned_price_bands(spark, root)
    latest_price_sql = (
        "SELECT ideess, product, arg_max(price_eur_l, ingestion_ts) AS price_eur_l"
    )
    expected = run_sql(
        root,
        f"WITH {PRICE_STEPS_CTES} {latest_price_sql} FROM observations GROUP BY ALL",
    )
    assert_results_equal(banded_df.drop("band", "band_mean"), expected)
    for _, pdf in banded_df.toPandas().groupby("product"):
        bands = group_prices_by_band(pdf)
        assert set(pdf["band"]) == set(
            range(1, min(3, pdf["price_eur_l"].nunique()) + 1)
        )
        assert all(lower.max() < upper.min() for lower, upper in pairwise(bands))
        assert sorted(set(pdf["band_mean"])) == pytest.approx(
            [band.mean() for band in bands]
        )
        assert within_cluster_sse(bands) == pytest.approx(
            min_within_cluster_sse(np.concatenate(bands))
        )


def test_bands_remain_optimal_with_outlier(spark):
    prices = [*np.random.default_rng(1).normal(1.5, 0.1, 150).round(3), 9000.0]
    rows = [("AdBlue", to_price_decimal(price)) for price in prices]
    current_df = spark.createDataFrame(
        rows, "product string, price_eur_l decimal(10,3)"
    )
    banded_pdf = fit_price_bands(current_df).toPandas()
    assert len(banded_pdf) == len(prices)
    assert within_cluster_sse(group_prices_by_band(banded_pdf)) == pytest.approx(
        min_within_cluster_sse(prices)
    )


def assert_segments_halve_sse(pdf):
    features = pdf[["typical_price", "change_rate"]]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy(copy=True)
    points[:, features.nunique() == 1] = 0
    labels = pdf["segment"].to_numpy()
    assert set(labels) == set(range(1, min(4, len(features.drop_duplicates())) + 1))
    assert (pdf.groupby(list(features))["segment"].nunique() == 1).all()
    clusters = [points[labels == label] for label in sorted(set(labels))]
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) + 1 == labels).mean() >= 0.99
    assert within_cluster_sse(clusters) <= within_cluster_sse([points]) / 2


def test_segmentation_computes_features_and_clusters_stations(spark, root):
    segmented_df = models.station_pricing_segments(spark, root)
    features_sql = f"""
        WITH {DAILY_CLOSES_SQL}
        SELECT ideess, median(close::DOUBLE) AS typical_price,
               avg((close <> previous)::INT) AS change_rate
        FROM closes WHERE product = 'Gasoleo A' GROUP BY ideess HAVING count(*) > 1
    """
    assert_results_equal(segmented_df.drop("segment"), run_sql(root, features_sql))
    assert_segments_halve_sse(segmented_df.toPandas())


@pytest.mark.parametrize(
    "points",
    [
        [(1.1, 0.1)] * 7,
        [(1.4, 0.0), (1.4, 0.0), (1.4, 1.0), (1.5, 1.0)],
        [(1.4 + step / 100, 0.3) for step in range(30)],
        [(1.401, 0.0), (1.402, 0.0), (1.404, 0.0), (1.409, 0.0), (9000.0, 0.0)],
    ],
    ids=["one point", "three points", "constant feature", "hidden by an outlier"],
)
def test_segmentation_handles_degenerate_features(spark, points):
    features_df = spark.createDataFrame(
        points, "typical_price double, change_rate double"
    )
    assert_segments_halve_sse(segment_stations(features_df).toPandas())


def test_segmentation_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr("forecourt.models.segments._MAX_PASSES", 0)
    features_df = spark.createDataFrame(
        [(1.4, 0.1)], "typical_price double, change_rate double"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segment_stations(features_df)


def assert_is_ridge_solution(predictions_df):
    for _, pdf in predictions_df.toPandas().groupby("product"):
        prices = pdf["price_eur_l"].to_numpy(float)
        design = pd.get_dummies(pdf[["provincia", "rotulo"]], dummy_na=True).to_numpy(
            float
        )
        normal_matrix = design.T @ design + np.eye(design.shape[1])
        effects = np.linalg.solve(normal_matrix, design.T @ (prices - prices.mean()))
        fitted = prices.mean() + design @ effects
        assert pdf["expected_price"].to_numpy() == pytest.approx(fitted, abs=1e-10)


def test_expected_prices_match_ridge_solution(spark, root, tmp_path):
    predictions_df = models.expected_price_model(spark, root, str(tmp_path))
    columns = "station_key, product, provincia, rotulo, price_eur_l"
    current_prices = run_sql(
        root, f"WITH {CURRENT_PRICES_CTES} SELECT {columns} FROM current"
    )
    assert_results_equal(predictions_df.drop("expected_price"), current_prices)
    assert_is_ridge_solution(predictions_df)
    saved_effects_df = Warehouse(spark, str(tmp_path)).read(PRICE_EFFECTS)
    assert_results_equal(saved_effects_df, models.price_effects(spark, root))


def test_effects_match_ridge_solution_with_high_cardinality_provinces(spark):
    rng = random.Random(2)
    rows = [
        (
            "AdBlue",
            str(rng.randrange(2000)),
            rng.choice(["A", "", None]),
            to_price_decimal(rng.random()),
        )
        for _ in range(2500)
    ]
    schema = (
        "product string, provincia string, rotulo string, price_eur_l decimal(10,3)"
    )
    prices_df = spark.createDataFrame(rows, schema)
    assert_is_ridge_solution(with_expected_price(prices_df, fit_effects(prices_df)))


def test_forecasts_cover_last_week_and_report_mean_absolute_error(
    spark, root, tmp_path
):
    forecasts_df = models.next_day_price_forecast(spark, root, model_root=str(tmp_path))
    last_week_sql = f"""
        WITH {DAILY_CLOSES_SQL}
        SELECT ideess, product, fecha, previous AS previous_price, close AS actual_price FROM closes
        WHERE previous_date = fecha - 1 AND fecha >= (SELECT max(fecha) - 6 FROM closes)
    """
    assert_results_equal(
        forecasts_df.drop("forecast_price"), run_sql(root, last_week_sql)
    )
    pdf = forecasts_df.toPandas().astype(
        {"previous_price": float, "actual_price": float}
    )
    errors = (
        pdf[["forecast_price", "previous_price"]].sub(pdf["actual_price"], axis=0).abs()
    )
    assert errors["forecast_price"].mean() <= 1.1 * errors["previous_price"].mean()
    scores_df = Warehouse(spark, str(tmp_path)).read(FORECAST_SCORES)
    reported_mae = np.array([score[2:] for score in to_sorted_tuples(scores_df)])
    assert reported_mae == pytest.approx(
        errors.groupby(pdf["product"]).mean().to_numpy()
    )
    assert_results_equal(scores_df, models.forecast_accuracy(spark, root))


def run_forecast(spark, folder, price_fn, days=24):
    facts = [
        make_fact(key, at(days=day), price_fn(key, day))
        for key in range(40)
        for day in range(days)
    ]
    return to_sorted_tuples(
        models.next_day_price_forecast(spark, write_tables(folder, gold_facts=facts))
    )


def rising_with_slips(key, day):
    """Return a linearly rising price, with one 10x data entry error per station."""
    return (1.4 + day * 0.005) * (10 if day == 4 + key % 20 else 1)


def test_forecast_learns_drift_despite_data_entry_errors(spark, tmp_path):
    forecasts = run_forecast(spark, tmp_path, rising_with_slips)
    valid_rows = [row[3:] for row in forecasts if row[4] < 10]
    model_mae = np.mean(
        [abs(forecast - float(actual)) for _, actual, forecast in valid_rows]
    )
    assert any(previous > 10 for previous, _, _ in valid_rows)
    assert model_mae < 0.002


def test_forecast_does_not_leak_same_day_or_future_data(spark, tmp_path):
    def get_perturbed_price(key, day):
        return rising_with_slips(key, day) if day < 20 else 0.1 * key

    baseline, perturbed = (
        [(row[0], row[2], row[5]) for row in forecasts if row[2] <= at(days=20).date()]
        for forecasts in (
            run_forecast(spark, tmp_path / "plain", rising_with_slips),
            run_forecast(spark, tmp_path / "changed", get_perturbed_price),
        )
    )
    assert baseline == perturbed != []


def test_forecast_falls_back_to_previous_close_without_training_data(spark, tmp_path):
    forecasts = run_forecast(spark, tmp_path, rising_with_slips, days=7)
    assert len(forecasts) == 40 * 6
    assert all(forecast == float(previous) for *_, previous, _, forecast in forecasts)


def test_regimes_recover_known_change_points_from_noisy_data(spark, tmp_path):
    rng = random.Random(4)
    trend = np.interp(range(36), [0, 12, 24, 35], [1.4, 1.46, 1.46, 1.41])
    trend[18] += 0.05
    facts = [
        make_fact(key, at(days=day), trend[day] + key / 20 + rng.gauss(0, 0.002))
        for key in range(12)
        for day in range(6 if key > 8 else 0, 36)
        if key == 0 or rng.random() < 0.9
    ]
    facts += [
        make_fact(1, at(1, days=7), 14.5),
        make_fact(2, at(1, days=30), 0),
        make_fact(20, at(), 1.5),
    ]
    stations = [
        *(make_station(key) for key in range(12)),
        make_station(20, provincia="ONE DAY"),
    ]
    root = write_tables(tmp_path, gold_facts=facts, gold_stations=stations)

    periods = to_sorted_tuples(models.trend_regime_detection(spark, root))
    assert [period[4] for period in periods] == ["rising", "stable", "falling"]
    change_points = [(period[3] - at().date()).days for period in periods]
    assert change_points == pytest.approx([12, 24, 35], abs=1)


def test_only_sustained_level_shifts_create_change_points(spark, tmp_path):
    def make_series_with_spikes(price, *days):
        return [price if day in days else 1.4 for day in range(30)]

    price_series = {
        "lasting rise": [0.8] * 15 + [1.05] * 15,
        "spike on the last day": make_series_with_spikes(1.45, 29),
        "blip": make_series_with_spikes(1.45, 14, 15),
        "blip at the start": make_series_with_spikes(1.45, 0, 1),
        "tenfold slips": make_series_with_spikes(14, 0, 9, 29),
    }
    stations = [
        make_station(key, provincia=name) for key, name in enumerate(price_series)
    ]
    facts = [
        make_fact(key, at(days=day), price)
        for key, prices in enumerate(price_series.values())
        for day, price in enumerate(prices)
    ]
    root = write_tables(tmp_path, gold_facts=facts, gold_stations=stations)
    periods = to_sorted_tuples(models.trend_regime_detection(spark, root))
    actual = {
        name: [
            (row[4], round(row[6], 6), round(row[7], 6))
            for row in periods
            if row[1] == name
        ]
        for name in price_series
    }
    level_shift_regimes = [
        ("stable", 0.8, 0.8),
        ("rising", 0.8, 1.05),
        ("stable", 1.05, 1.05),
    ]
    assert actual == {
        **dict.fromkeys(price_series, [("stable", 1.4, 1.4)]),
        "lasting rise": level_shift_regimes,
    }


def test_regimes_are_contiguous_within_each_series(spark, root):
    periods = (
        models.trend_regime_detection(spark, root).toPandas().sort_values("start_date")
    )
    assert len(periods)
    for _, series_periods in periods.groupby(["product", "provincia"], dropna=False):
        assert (
            len(series_periods) == 1
            or (series_periods["days"] >= RegimeRules().min_days).all()
        )
        for earlier, later in pairwise(series_periods.itertuples()):
            assert (earlier.end_date, earlier.end_price) == (
                later.start_date,
                later.start_price,
            )
            assert earlier.regime != later.regime


def test_pure_noise_has_no_change_points():
    prices = np.concatenate(
        [[1.4], np.random.default_rng(0).normal(1.4, 0.01, 58), [1.4]]
    )
    assert list(find_change_points(np.arange(60), prices, RegimeRules())) == [0, 59]
