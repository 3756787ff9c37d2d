"""Brute-force reference implementations of the history rebuild and the models' objective functions."""

from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta

import numpy as np


def reference_clean_history(tables, settings):
    """Compute the cleaned histories from lists of tuples, one generator at a time."""
    wind = _wind_by_source(tables, settings)
    output = _metered_output(tables, settings)
    history = []
    for gen_id, name, _, capacity, end_time in tables["generators"]:
        if end_time is not None and end_time <= settings.run_time:
            continue
        readings, excluded = output[gen_id], _excluded_times(name, tables, settings)
        overlapping = [
            wind[source]
            for source in _weather_sources(gen_id, tables)
            if wind[source].keys() & readings.keys()
        ]
        speeds = overlapping[-1] if overlapping else {}
        times = sorted(speeds.keys() & readings.keys())
        for prev_time, time in zip([None, *times], times):
            value = readings[time]
            prev_value = readings.get(prev_time)
            is_valid = value is not None and (
                value == capacity or prev_value not in (None, value)
            )
            if (prev_time is None or is_valid) and time not in excluded:
                history.append((time, speeds[time], value, gen_id, _known(capacity)))
    return history


def _known(value, convert=float):
    return None if value is None or np.isnan(value) else convert(value)


def _weather_sources(gen_id, tables):
    location_ids = {loc_id for loc_id, _ in tables["locations"]}
    mappings = [
        (forecaster, loc_id, station)
        for mapped_gen_id, forecaster, loc_id in tables["generator_locations"]
        if mapped_gen_id == gen_id and loc_id in location_ids
        for station in [
            station
            for station_loc_id, station in tables["location_stations"]
            if station_loc_id == loc_id
        ]
        or [None]
    ]
    mappings.sort(key=lambda mapping: [(field is not None, field) for field in mapping])
    return [
        ("location", loc_id) if station is None else ("station", station)
        for _, loc_id, station in mappings
    ]


def _wind_by_source(tables, settings):
    wind = defaultdict(dict)
    for station, yyyymmdd, hhmm, knots, _ in sorted(
        tables["observations"], key=lambda row: row[-1]
    ):
        with suppress(TypeError, ValueError):
            midnight = datetime(
                yyyymmdd // 10000, yyyymmdd // 100 % 100, yyyymmdd % 100
            )
            if (
                midnight.date() >= settings.history_start
                and 0 <= hhmm <= 2400
                and hhmm % 100 < 60
            ):
                time = midnight + timedelta(hours=hhmm // 100, minutes=hhmm % 100)
                wind["station", station][time] = _known(
                    knots, lambda speed: speed * 0.514444
                )
    valid_forecasts = [row for row in tables["forecasts"] if None not in row[:3]]
    for loc_id, target_time, issue_time, speed, _ in sorted(
        valid_forecasts, key=lambda row: (row[2], row[-1])
    ):
        if issue_time < target_time < issue_time + settings.forecast_horizon:
            wind["location", loc_id][target_time] = _known(speed)
    return wind


def _metered_output(tables, settings):
    output = defaultdict(dict)
    for gen_id, time_str, value, _, _ in sorted(
        tables["meter_readings"], key=lambda row: row[3]
    ):
        with suppress(TypeError, ValueError):
            time = datetime.strptime(time_str, "%Y-%m-%d %H:%M:%S")
            if str(time) == time_str and time.date() >= settings.history_start:
                output[gen_id][time] = _known(value, lambda mw: max(mw, 0.0))
    return output


def _excluded_times(unit, tables, settings):
    period_starts = {
        (day, period): start for day, period, start in tables["settlement_calendar"]
    }
    registrations = [row[1:] for row in tables["units"] if row[0] == unit]

    def get_bid_periods(bids):
        return {
            period_starts[bid[1:3]]
            for bid in bids
            if bid[0] == unit and bid[1:3] in period_starts
        }

    curtailed_periods = {
        start
        for start in get_bid_periods(
            bid for bid in tables["acceptances"] if (bid[3] or 0) < 0
        )
        for fuel, valid_from, valid_to, _ in registrations
        if start.date() >= settings.history_start and fuel == settings.fuel
        if valid_from and valid_to and valid_from <= start <= valid_to
    }
    for fuel, valid_from, _, mapped in registrations:
        matches_fuel = fuel == settings.fuel and unit not in settings.deny_units
        is_allowlisted = (
            unit in settings.allow_units
            and valid_from
            and valid_from <= settings.run_time
        )
        if (
            mapped
            and (matches_fuel or is_allowlisted)
            and (curtailed_periods or not settings.gate_constraints)
        ):
            curtailed_periods |= get_bid_periods(tables["constraint_bids"])
    return {start + settings.period_shift for start in curtailed_periods}


def logistic_rmse(speed, load_factor, midpoint, width, weight=None):
    curve = 1 / (1 + np.exp((np.asarray(midpoint)[..., None] - speed) / width))
    return np.sqrt(np.average((curve - load_factor) ** 2, axis=-1, weights=weight))


def min_logistic_rmse(speed, load_factor, weight=None):
    midpoints = np.linspace(0, 30, 301)
    return min(
        logistic_rmse(speed, load_factor, midpoints, w, weight).min()
        for w in np.geomspace(0.2, 10, 30)
    )


def fit_weibull_by_search(speeds):
    """Return the maximum-likelihood shape and scale, using ternary search on the log of the shape."""
    normalized = speeds / speeds.max()

    def log_likelihood(shape):
        return (
            np.log(shape)
            - np.log(np.mean(normalized**shape))
            + (shape - 1) * np.mean(np.log(normalized))
        )

    low, high = -7.0, 25.0
    for _ in range(70):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(np.exp(left)) < log_likelihood(np.exp(right))
            else (low, right)
        )
    shape = np.exp(low)
    return shape, speeds.max() * np.mean(normalized**shape) ** (1 / shape)


def pairwise_auc(scores, labels):
    """Return the fraction of positive-negative pairs in which the positive scores higher; ties count as half."""
    differences = scores[labels][:, None] - scores[~labels]
    return np.mean(np.sign(differences)) / 2 + 0.5


def sigma_clipped_mean(values):
    """Apply iterative 3-sigma clipping; return the inlier count, the inlier mean and the passes that removed values."""
    passes = 0
    while not (
        is_inlier := np.abs(values - values.mean()) <= 3 * values.std() + 1e-6
    ).all():
        values, passes = values[is_inlier], passes + 1
    return len(values), values.mean(), passes
