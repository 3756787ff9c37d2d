"""Synthetic source tables with frequent data quality issues of every kind, including deliberately corrupted text.

Values are drawn from small pools to produce key collisions and duplicate readings. Timestamps span the history
start, two month boundaries and the spring DST transition.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.support import make_arrow_table, half_hours
from windsift.sources.schemas import SCHEMAS

GENERATORS = [*range(-1, 21), 2**62]
LOCATIONS = list(range(1, 15))
STATIONS = list(range(1, 7))
UNITS = ["A", "A ", "a", "B", "C", "D", "É", "É", "", "ZORVW-1", "ZAGG-01", "ZAGG-02"]
DAYS = [
    date(2010, 12, 31),
    date(2011, 1, 1),
    date(2011, 1, 31),
    date(2011, 2, 1),
    date(2011, 3, 27),
]
TIMES = [
    time
    for day in DAYS
    for time in half_hours(48, datetime(day.year, day.month, day.day))
]
NAMES = [
    None,
    "",
    " ",
    "\tHill\n",
    " Moor　",
    "moor",
    "Øy  Sands",
    "​Fell",
    "\U0001f32c",
]
MALFORMED_TIMES = [
    None,
    "",
    "n/a",
    "2011-01-01",
    "2011-01-01 00:30",
    "2011-01-01T00:30:00",
    "2011-01-01 00:30:00\n",
    " 2011-01-01 00:30:00",
    "2011-01-01 00:30:00.0",
    "2011-01-01 24:00:00",
    "2011-01-01 00:29:60",
    "2011-02-29 00:00:00",
    "2011-1-1 0:30:00",
    "２０１１-01-01 00:30:00",
]


def generate_messy_rows(seed=7):
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    seq_values = iter(rng.sample(range(-(2**40), 2**40), 50_000))

    def maybe_null(value, null_rate=0.03):
        return None if rng.random() < null_rate else value

    def make_measure(*typical_values):
        return (
            pick([None, math.nan, -99.0, 999.0])
            if rng.random() < 0.06
            else float(pick(typical_values))
        )

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_observation():
        time = pick(TIMES) + timedelta(minutes=pick([0] * 9 + [7]))
        day = int(f"{time:%Y%m%d}")
        hhmm = time.hour * 100 + time.minute
        if hhmm == 0 and rng.random() < 0.5:
            day = int(f"{time - timedelta(days=1):%Y%m%d}")
            hhmm = 2400
        elif rng.random() < 0.05:
            day = pick([day, None, 0, 110315, 20110230, 20111301, 201101011])
            hhmm = pick([0, None, -1, 960, 2401])
        return (
            maybe_null(pick(STATIONS)),
            day,
            hhmm,
            make_measure(*range(0, 45, 3)),
            next(seq_values),
        )

    def make_forecast():
        target = pick(TIMES)
        lead_time = timedelta(
            seconds=pick([-3600, 0, 1, 3600, 3600, 7200.5, 21599, 21600, 90000])
        )
        return (
            maybe_null(pick(LOCATIONS)),
            maybe_null(target),
            maybe_null(target - lead_time),
            make_measure(0, 3.5, 5, 8, 11, 26),
            next(seq_values),
        )

    def make_reading():
        time = pick(TIMES) + timedelta(seconds=pick([0] * 12 + [47, 60]))
        time_text = (
            pick(MALFORMED_TIMES)
            if rng.random() < 0.04
            else f"{time:%Y-%m-%d %H:%M:%S}"
        )
        loaded_at = time + timedelta(
            seconds=pick([-0.5, 3600, 172800, 172800.9, 172801, 7_000_000])
        )
        gen_id = 1 if rng.random() < 0.3 else pick([*GENERATORS[1:], 404, None])
        return (
            gen_id,
            time_text,
            make_measure(-1, -0.0, 0, 2.5, 2.5, 4, 7, 10, 10, 12),
            next(seq_values),
            loaded_at,
        )

    def make_bid_key():
        return (
            maybe_null(pick(UNITS)),
            maybe_null(pick(DAYS)),
            maybe_null(rng.randint(0, 49)),
        )

    run_time = datetime(2011, 4, 1)
    generator_ends = [None] * 9 + [
        run_time,
        run_time + timedelta(microseconds=1),
        datetime(2011, 3, 28),
        datetime(2030, 1, 1),
    ]
    unit_starts = [
        None,
        *[datetime(2003, 1, 1)] * 3,
        TIMES[100],
        TIMES[100] + timedelta(seconds=1),
        datetime(2012, 1, 1),
    ]
    unit_ends = [None, TIMES[60], TIMES[100], *[datetime(2099, 1, 1)] * 3]
    capacities = [10.0] * 8 + [12.0, 0.0, None, math.nan]
    fuels = ["WIND"] * 6 + ["Wind", "WIND ", "GAS", None]
    clock_skew_rows = [
        (505, str(time - timedelta(seconds=47)), 1.0, 2**41 + i, run_time)
        for i, time in enumerate(TIMES[40:60])
    ]
    return {
        "generators": [
            (
                i,
                maybe_null(pick(UNITS)),
                pick(NAMES),
                pick(capacities),
                pick(generator_ends),
            )
            for i in GENERATORS
        ],
        "generator_locations": with_duplicates(
            [
                (
                    maybe_null(pick([*GENERATORS, 404])),
                    pick([None, 1, 2]),
                    maybe_null(pick(LOCATIONS)),
                )
                for _ in range(45)
            ]
        ),
        "locations": [(i, pick(NAMES)) for i in [*LOCATIONS[1:], 99]],
        "location_stations": with_duplicates(
            [
                (maybe_null(pick(LOCATIONS)), pick([*STATIONS, 77, None]))
                for _ in range(14)
            ]
        ),
        "stations": [(pick(STATIONS), pick(NAMES), pick(NAMES)) for _ in range(7)],
        "observations": with_duplicates([make_observation() for _ in range(2000)]),
        "forecasts": with_duplicates([make_forecast() for _ in range(8000)]),
        "meter_readings": with_duplicates([make_reading() for _ in range(12000)])
        + clock_skew_rows,
        "units": with_duplicates(
            [
                (
                    pick(UNITS),
                    pick(fuels),
                    pick(unit_starts),
                    pick(unit_ends),
                    pick([True] * 4 + [False, None]),
                )
                for _ in range(30)
            ]
        ),
        "acceptances": with_duplicates(
            [(*make_bid_key(), make_measure(-5, -1.5, 0, 3)) for _ in range(700)]
        ),
        "constraint_bids": with_duplicates(
            [
                (
                    *make_bid_key(),
                    pick([*NAMES, 'a,"b"\r\nc']),
                    make_measure(-4, 1),
                    make_measure(-80, 20),
                )
                for _ in range(500)
            ]
        ),
        "settlement_calendar": [
            period for day in DAYS for period in _settlement_periods(day)
        ],
    }


def _settlement_periods(day):
    local_midnights = [
        datetime(d.year, d.month, d.day, tzinfo=ZoneInfo("Europe/London"))
        for d in (day, day + timedelta(1))
    ]
    start, end = (
        midnight.astimezone(UTC).replace(tzinfo=None) for midnight in local_midnights
    )
    return [
        (day, i + 1, time)
        for i, time in enumerate(
            half_hours((end - start) // timedelta(minutes=30), start)
        )
    ]


def write_tables(output_dir, rows_by_table):
    """Write all source tables as Parquet extracts. Tables missing from `rows_by_table` are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table, [])),
            f"{output_dir}/{table}.parquet",
        )


def write_messy_tables(output_dir, seed=7):
    write_tables(output_dir, generate_messy_rows(seed))
