"""Tests for the station search, compared with brute-force pairwise correlation, and for recovering unmatched farms."""

from datetime import timedelta

import numpy as np
import pytest

from tests.support import make_df, half_hours, make_tables, collect_sorted
from windsift import Fleet, Settings
from windsift.jobs.rebuild import rebuild
from windsift.jobs.recover import recover_unmatched_farms
from windsift.models.station_search import find_best_stations

TIMES = half_hours(400)


def sample_series(rng, values, fraction=0.7):
    return {
        time: float(value)
        for time, value in zip(TIMES, values)
        if rng.random() < fraction
    }


def series_to_df(spark, key, value_col, series_by_id):
    rows = [
        (series_id, *point)
        for series_id, points in series_by_id.items()
        for point in points.items()
    ]
    return make_df(
        spark, f"{key} bigint, datetime timestamp_ntz, {value_col} double", rows
    )


@pytest.mark.parametrize("block_series", [512, 3])
def test_find_best_stations_matches_brute_force(spark, block_series):
    rng = np.random.default_rng(0)
    wind_speeds = rng.uniform(-1, 27, (10, 400))
    stations = {
        stnum: sample_series(rng, wind) for stnum, wind in enumerate(wind_speeds)
    }
    stations[10] = {time: 7.3 for time in TIMES}
    farms = {
        -gen_id: sample_series(
            rng, 10**6 + wind_speeds[gen_id % 10] + rng.normal(0, 9, 400)
        )
        for gen_id in range(12)
    }
    farms[1] = sample_series(rng, wind_speeds[0], 0.2)
    farms[2] = {TIMES[0] - timedelta(days=1): 3.0} | {time: 0.1 for time in TIMES}
    farms[3] = {time + timedelta(seconds=47): value for time, value in farms[0].items()}

    def score_stations(output):
        for stnum, wind in stations.items():
            pairs = np.array(
                [
                    (output[time], wind[time])
                    for time in output
                    if 0 <= wind.get(time, -1) < 25
                ]
            )
            if len(pairs) >= 100 and np.ptp(pairs, axis=0).all():
                yield np.corrcoef(pairs.T)[0, 1], stnum, len(pairs)

    expected = sorted(
        (gen_id, *max(score_stations(output)))
        for gen_id, output in farms.items()
        if any(score_stations(output))
    )
    input_dfs = series_to_df(spark, "gen_id", "gen_mw", farms), series_to_df(
        spark, "stnum", "ws", stations
    )
    assert len(expected) == 12 and collect_sorted(
        find_best_stations(*input_dfs, block_series=block_series)
    ) == [
        (gen_id, stnum, n_pairs, pytest.approx(correlation, abs=1e-12))
        for gen_id, correlation, stnum, n_pairs in expected
    ]


def test_recovered_farms_are_added_to_history_store(spark, tmp_path):
    speeds_knots = np.random.default_rng(1).uniform(0, 40, (3, 400))
    tables = make_tables(
        spark,
        generators=[(gen_id, None, None, 50, None) for gen_id in range(4)],
        generator_locations=[(0, 1, 0), (1, 1, 1)],
        locations=[(0, None), (1, None)],
        location_stations=[(0, 0), (1, 404)],
        observations=[
            (stnum, int(f"{time:%Y%m%d}"), int(f"{time:%H%M}"), speed, 0)
            for stnum in range(3)
            for time, speed in zip(TIMES, speeds_knots[stnum])
        ],
        meter_readings=[
            (gen_id, str(time), output, 0, time)
            for gen_id, outputs in enumerate([*speeds_knots, speeds_knots[0][:99]])
            for time, output in zip(TIMES, outputs)
        ],
    )
    store = rebuild(tables, str(tmp_path), Settings())
    fleet = Fleet(tables, Settings())
    for _ in range(2):
        assert collect_sorted(recover_unmatched_farms(fleet, str(tmp_path))) == [
            (1, "no_overlap", 1, 400, pytest.approx(1), 400),
            (2, "no_location", 2, 400, pytest.approx(1), 400),
            (3, "no_location", None, 0, None, 0),
        ]
    assert collect_sorted(store.read().groupBy("gen_id").count()) == [
        (0, 400),
        (1, 400),
        (2, 400),
    ]
