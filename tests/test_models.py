"""Tests for models and approximate queries, using brute-force references, error bounds and holdout data."""

from datetime import date, datetime

import numpy as np
import pytest

from tests import brute_force
from tests.support import make_df, half_hours, collect_sorted, run_sql
from windsift.analytics.queries import approx_wind_quantiles
from windsift.models import clusters, fleet_output, queries
from windsift.models.change_points import detect_change_points
from windsift.models.curtailment_risk import CurtailmentModel
from windsift.models.wind import fit_weibull
from windsift.quality.queries import approx_reporting_counts
from windsift.specs import expand_with_ctes, build_spec_sql
from windsift.storage.series import HISTORY_SCHEMA

CUTOFF = datetime(2011, 3, 27)


@pytest.fixture(params=["sample", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(data_dir, sql):
    return run_sql(data_dir, expand_with_ctes(sql)).to_pandas()


def to_sorted_pandas(df, *order):
    return df.toArrow().to_pandas().sort_values(list(order), ignore_index=True)


def test_weibull_fit_maximises_likelihood(spark, folder):
    fits = to_sorted_pandas(queries.weibull_wind_fit(spark, folder), "stnum")
    speeds = select(
        folder,
        "SELECT * FROM station_series WHERE ws > 0 AND ws < 50 QUALIFY count(*) OVER (PARTITION BY stnum) >= 30",
    )
    speeds_by_station = speeds.groupby("stnum").ws
    expected = [
        (stnum, len(ws), *brute_force.fit_weibull_by_search(ws.to_numpy()))
        for stnum, ws in speeds_by_station
    ]
    np.testing.assert_allclose(fits, expected, rtol=1e-5)


def test_weibull_fit_handles_edge_case_distributions(spark):
    rng = np.random.default_rng(2)
    valid_samples = [
        rng.weibull(2, 50_000) * 8,
        rng.weibull(0.2, 300) * 1e-6,
        np.append(10 + rng.random(5000) * 1e-4, 0.01),
        np.array([5.0] * 29 + [49.0]),
    ]
    all_samples = [*valid_samples, [7.0] * 40, [*range(1, 30), 0, 50, -1, None]]
    series_df = make_df(
        spark,
        "stnum bigint, ws double",
        [(i, ws) for i, speeds in enumerate(all_samples) for ws in speeds],
    )
    expected = [
        (i, len(speeds), *brute_force.fit_weibull_by_search(speeds))
        for i, speeds in enumerate(valid_samples)
    ]
    np.testing.assert_allclose(
        collect_sorted(fit_weibull(series_df)), expected, rtol=1e-5
    )


def assert_stable_clustering(assignments):
    profiles = assignments[list(clusters.WIND_BANDS)]
    centroids = profiles.groupby(assignments.cluster_id).mean()
    assert list(centroids.index) == list(range(min(3, len(profiles.drop_duplicates()))))
    assert centroids.mid_wind.round(12).is_monotonic_increasing
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        distances[assignments.index, assignments.cluster_id]
        <= distances.min(axis=1) + 0.01
    ).all()


@pytest.mark.parametrize(
    "levels",
    [[0.1], [0.1, 0.1, 0.1, 0.7], [0.1] * 50 + [0.1001, 0.1002], [0.9, 0.1, 0.5]],
)
def test_no_cluster_is_empty_given_enough_distinct_profiles(spark, levels):
    schema = "gen_id bigint, low_wind double, mid_wind double, high_wind double"
    profiles_df = make_df(
        spark, schema, [(i, 0.3, level, 1 - level) for i, level in enumerate(levels)]
    )
    assert_stable_clustering(
        to_sorted_pandas(clusters.cluster_profiles(profiles_df), "gen_id")
    )


def test_fleet_model_ignores_holdout_output_and_handles_empty_training_set(spark):
    train_rows = [(datetime(2011, 1, 1), 5.5, 2.0, 1, 10.0)]
    holdout_rows = [
        (CUTOFF, ws, 9.0, gen_id, 10.0)
        for gen_id, ws in enumerate([0.0, 5.5, 49.999999999999])
    ]
    for rows, expected in [(train_rows + holdout_rows, 0.2), (holdout_rows, 0.0)]:
        assert (
            collect_sorted(
                fleet_output.backtest(make_df(spark, HISTORY_SCHEMA, rows), CUTOFF),
                "predicted",
            )
            == [(expected,)] * 3
        )


@pytest.mark.parametrize(
    "labels", [[], [False] * 40, [True] * 40, [False] * 20 + [True] * 20]
)
def test_curtailment_model_scores_unseen_farms_for_any_label_distribution(
    spark, labels
):
    schema = "gen_id bigint, datetime timestamp_ntz, ws double, curtailed boolean"
    model = CurtailmentModel.train(
        make_df(
            spark, schema, [(1, CUTOFF, i / 2, label) for i, label in enumerate(labels)]
        )
    )
    unseen_df = make_df(
        spark, schema, [(2, CUTOFF, 0.0, False), (2, CUTOFF, 49.0, False)]
    )
    (_, low_wind_prob), (_, high_wind_prob) = collect_sorted(
        model.score(unseen_df), "ws", "probability"
    )
    assert 0 <= low_wind_prob <= high_wind_prob <= 1
    assert (low_wind_prob < high_wind_prob) == (len(set(labels)) == 2)


def test_change_points_detect_sustained_shifts_and_ignore_outages_and_weather(spark):
    rng = np.random.default_rng(3)
    times = half_hours(90 * 48)
    day = np.arange(90 * 48) // 48
    availability_by_generator = {
        1: np.where(day < 30, 0.6, 1.0),
        2: np.where(day < 70, 1.0, 0.5),
        3: np.where((day >= 50) & (day < 80), 0.3, 1.0),
        4: np.where(day < 88, 1.0, 0.2),
        5: np.where(day < 45, 0.97, 1.0),
        6: np.zeros(len(day)),
        **{stable_gen_id: np.ones(len(day)) for stable_gen_id in range(7, 12)},
    }
    rows = []
    for gen_id, availability in availability_by_generator.items():
        speed = rng.weibull(2, len(day)) * np.where(day < 45, 6, 11)
        output = (
            20
            * availability
            / (1 + np.exp((8 - speed - rng.normal(0, 1, len(day))) / 1.5))
        )
        rows += [
            (time, ws, mw, gen_id, 20.0) for time, ws, mw in zip(times, speed, output)
        ]
    rows += [
        (CUTOFF, None, 1.0, 7, 20.0),
        (CUTOFF, 9.0, 9000.0, 8, 20.0),
        (CUTOFF, 9.0, 1.0, 12, 0.0),
    ]

    actual = to_sorted_pandas(
        detect_change_points(make_df(spark, HISTORY_SCHEMA, rows)), "gen_id"
    )
    assert list(zip(actual.gen_id, actual.change_date)) == [
        (1, date(2020, 1, 31)),
        (2, date(2020, 3, 11)),
    ]
    assert list(actual.n_days_before) == [30, 70]
    np.testing.assert_allclose(
        actual.level_after / actual.level_before, [1 / 0.6, 0.5], rtol=0.05
    )


def test_approx_wind_quantiles_have_rank_error_within_one_percent(spark, folder):
    speeds = select(
        folder,
        "SELECT stnum, ws FROM observed_wind WHERE datetime IS NOT NULL AND ws >= 0 AND ws < 50",
    )
    groups = [(None, speeds.ws), *speeds.groupby("stnum").ws]
    actual = collect_sorted(approx_wind_quantiles(spark, folder))
    for (stnum, n_rows, *estimates), (expected_stnum, ws) in zip(
        actual, groups, strict=True
    ):
        assert (stnum, n_rows) == (expected_stnum, len(ws))
        for quantile, estimate in zip([0.1, 0.5, 0.9, 0.99], estimates):
            assert (ws == estimate).any()
            assert (ws < estimate).mean() <= quantile + 0.01 and (
                ws <= estimate
            ).mean() >= quantile - 0.01


def test_approx_reporting_counts_are_within_five_percent(spark, folder):
    estimated = to_sorted_pandas(
        approx_reporting_counts(spark, folder), "load_date"
    ).set_index("load_date")
    exact = (
        run_sql(folder, build_spec_sql("exact_reporting_counts"))
        .to_pandas()
        .set_index("load_date")
        .sort_index()
    )
    assert estimated.n_rows.equals(exact.n_rows)
    assert ((estimated - exact).abs() <= np.maximum(exact * 0.05, 2)).all(axis=None)
