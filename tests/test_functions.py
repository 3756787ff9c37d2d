from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.messy import MALFORMED_TIMES
from tests.support import at, make_df, collect_sorted
from windsift import Settings
from windsift.functions import measures, times

DST_GAP_TIME = datetime(2020, 3, 29, 1, 30)
DST_OVERLAP_TIME = datetime(2020, 10, 25, 1, 30)


@pytest.fixture
def apply(spark):
    def evaluate(function, dtype, values):
        df = make_df(spark, f"i int, x {dtype}", enumerate(values))
        return [
            value for _, value in collect_sorted(df.select("i", function(F.col("x"))))
        ]

    return evaluate


def test_text_timestamp_accepts_only_exact_format(apply):
    assert apply(times.text_timestamp, "string", MALFORMED_TIMES) == [None] * len(
        MALFORMED_TIMES
    )
    valid = [
        DST_GAP_TIME,
        DST_OVERLAP_TIME,
        datetime(2012, 2, 29, 23, 59, 59),
        datetime(9999, 12, 31),
    ]
    assert apply(times.text_timestamp, "string", map(str, valid)) == valid


def test_parse_packed_timestamp(spark):
    cases = {
        (20110101, 30): datetime(2011, 1, 1, 0, 30),
        (20111231, 2400): datetime(2012, 1, 1),
        (20200329, 130): DST_GAP_TIME,
        (20120229, 2359): datetime(2012, 2, 29, 23, 59),
        **{
            (day, 0): None
            for day in (
                None,
                0,
                -20110101,
                110315,
                20110229,
                20110100,
                20110001,
                20111301,
                2**31 - 1,
            )
        },
        **{(20110101, hhmm): None for hhmm in (None, -1, 60, 1275, 2401, 2**31 - 1)},
    }
    df = make_df(spark, "d int, t int", cases)
    parsed_df = df.withColumn("time", times.parse_packed_timestamp(df.d, df.t))
    assert {(day, hhmm): time for day, hhmm, time in collect_sorted(parsed_df)} == cases


def test_text_date_parses_day_first_format(apply):
    parsed = apply(
        times.text_date, "string", ["02-03-2011", "30-02-2011", "2011-03-02", None]
    )
    assert parsed == [date(2011, 3, 2), None, None, None]


@pytest.mark.parametrize(
    "moment", [DST_GAP_TIME, DST_OVERLAP_TIME, datetime(2020, 7, 1, 0, 0)]
)
def test_time_functions_are_unaffected_by_dst(spark, moment):
    time = F.col("time")
    zoned = F.timestamp_seconds(F.lit(int(moment.replace(tzinfo=UTC).timestamp())))
    df = spark.range(1).select(times.gmt_literal(moment).alias("time"))
    df = df.select(
        times.zoned_to_gmt(zoned),
        times.half_hour_index_to_time(times.floor_half_hour_index(time)),
        times.shift_time(time, timedelta(hours=-1)),
        times.date_label("time"),
    )
    assert collect_sorted(df) == [
        (moment, moment, moment - timedelta(hours=1), f"{moment:%Y%m%d}")
    ]


def test_half_hour_rounding_and_alignment(apply):
    timestamps = [at("10:00:00"), at("10:00:01"), at("10:29:59")]
    rounded_down = apply(
        lambda x: times.half_hour_index_to_time(times.floor_half_hour_index(x)),
        "timestamp_ntz",
        timestamps,
    )
    rounded_up = apply(
        lambda x: times.half_hour_index_to_time(times.ceil_half_hour_index(x)),
        "timestamp_ntz",
        timestamps,
    )
    assert rounded_down == [at("10:00")] * 3
    assert rounded_up == [at("10:00"), at("10:30"), at("10:30")]
    assert apply(times.on_half_hour, "timestamp_ntz", timestamps) == [
        True,
        False,
        False,
    ]


def test_floor_at_preserves_nulls(apply):
    assert apply(measures.floor_at, "double", [-1.0, 0.0, 2.5, None]) == [
        0.0,
        0.0,
        2.5,
        None,
    ]


def test_speed_conversion_validation_and_binning(apply):
    assert apply(measures.knots_to_mps, "int", [10, None]) == [10 * 0.514444, None]
    assert apply(measures.plausible_speed, "double", [-0.1, 0.0, 49.9, 50.0, None]) == [
        False,
        True,
        True,
        False,
        None,
    ]
    assert apply(measures.speed_bin, "double", [3.49, 3.5, 3.99, 1e300]) == [
        6,
        7,
        7,
        None,
    ]


def test_settings_normalise_run_time_to_gmt():
    assert Settings(
        datetime(2020, 7, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ).run_time == datetime(2020, 7, 1)
    assert abs(Settings().run_time.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=1
    )
    with pytest.raises(ValueError, match="forecast_horizon"):
        Settings(forecast_horizon=timedelta(0))
