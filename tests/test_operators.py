"""Tests for the generic operators, compared with plain Python implementations on skewed data."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, sort_rows, collect_sorted
from windsift.operators import filters, joins, scans, versions
from windsift.operators.bloom import bloom_filter
from windsift.operators.graph import connected_components
from windsift.operators.neighbours import with_previous
from windsift.operators.resampling import interpolate_to_half_hours, join_as_of

SERIES_SCHEMA = "key bigint, time timestamp_ntz, value double"


def skewed_series(seed=0):
    """Generate sorted rows, unique by (key, time), with long runs of equal values, nulls, empty days and single-row days."""
    rng, rows = random.Random(seed), []
    for key, count in enumerate([600, 60, 2, 1]):
        time, value = datetime(2020, 1, 1), 0.0
        for _ in range(count):
            time += timedelta(minutes=rng.choice([1, 30, 30, 30, 90, 480, 1440, 4000]))
            value = rng.choice([None, 0.0, 1.0, 2.0]) if rng.random() < 0.3 else value
            rows.append((key, time, value))
    return rows


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def test_with_previous_crosses_day_boundaries(spark):
    rows = skewed_series()
    expected = [
        (*row, previous_row[1], previous_row[2], previous_row[1] is None)
        for group in group_by_key(rows)
        for previous_row, row in pairwise([(None, None, None), *group])
    ]
    lagged_df = with_previous(
        make_df(spark, SERIES_SCHEMA, rows), ["key"], "time", ["time", "value"]
    )
    assert collect_sorted(lagged_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "max_block_rows", [scans.MAX_BLOCK_ROWS, 20], ids=["days", "ranges"]
)
def test_scans_handle_hot_key_with_duplicate_rows(spark, conf, max_block_rows):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = skewed_series()
    rows = sort_rows(rows + [rows[100]] * 400)
    expected = []
    for group in group_by_key(rows):
        for i, row in enumerate(group):
            preceding_values = [value for _, _, value in group[:i]]
            running_max = max(
                (value for value in preceding_values if value is not None), default=None
            )
            expected.append(
                (
                    *row,
                    i + 1,
                    preceding_values[-1] if preceding_values else None,
                    running_max,
                )
            )
    scan_columns = {
        "n": scans.row_number(),
        "before": scans.previous("value"),
        "top": scans.max_before("value"),
    }
    scanned_df = scans.scan_rows(
        make_df(spark, SERIES_SCHEMA, rows),
        "key",
        ["time"],
        max_block_rows,
        **scan_columns,
    )
    assert collect_sorted(scanned_df) == sort_rows(expected)


@pytest.mark.parametrize("minutes", [0, 45, 60])
def test_join_as_of_matches_latest_point_within_tolerance(spark, minutes):
    points = skewed_series()
    tolerance = timedelta(minutes=minutes)
    left_rows = [
        (key, time + timedelta(seconds=s))
        for key, time, _ in points[::5]
        for s in (-1, 0, 2700, 3600, 3601)
    ]
    expected = []
    for key, time in left_rows:
        candidates = [
            point[1:]
            for point in points
            if point[0] == key and time - tolerance <= point[1] <= time
        ]
        expected.append((key, time, *max(candidates, default=(None, None))))
    right_df = make_df(spark, SERIES_SCHEMA, points).withColumnRenamed("time", "seen")
    joined_df = join_as_of(
        make_df(spark, "key bigint, time timestamp_ntz", left_rows),
        right_df,
        "key",
        "time",
        "seen",
        tolerance,
    )
    assert collect_sorted(joined_df) == sort_rows(expected)


def test_interpolation_fills_only_short_gaps(spark):
    points = [
        ("23:10", 1, 0.0),
        ("23:20", 1, 1.0),
        ("00:40", 2, 9.0),
        ("02:41", 2, 5.0),
        ("03:00", 2, 7.0),
    ]
    rows = [
        (1, at(time_str, f"2020-01-0{day}"), value) for time_str, day, value in points
    ] + [(2, at("05:00"), 3.0)]
    assert collect_sorted(
        interpolate_to_half_hours(
            make_df(spark, SERIES_SCHEMA, rows),
            "key",
            "time",
            "value",
            timedelta(hours=2),
        )
    ) == [
        (1, at("23:30"), 2.0, True),
        (1, at("00:00", "2020-01-02"), 5.0, True),
        (1, at("00:30", "2020-01-02"), 8.0, True),
        (1, at("03:00", "2020-01-02"), 7.0, False),
        (2, at("05:00"), 3.0, False),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = list(pairwise(range(1000, 1040))) + list(
        pairwise(rng.sample(range(2000, 2060), 60))
    )
    edges += [(3500, leaf) for leaf in range(3000, 3400)] + [(7, 7)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] * 2
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_matches_plain_join(spark, either_join, how):
    fact_df = make_df(spark, SERIES_SCHEMA, [*skewed_series(), (None, None, 1.0)])
    dimension_df = make_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (2, None), (9, "c"), (None, "d")],
    )
    joined_df = joins.join_dimension(
        fact_df, dimension_df, ["key"], how, spread=["time"]
    )
    assert collect_sorted(joined_df) == collect_sorted(
        fact_df.join(dimension_df, "key", how)
    )


def test_dimension_join_salts_hot_key_when_too_large_to_broadcast(spark, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    dimension_df = make_df(spark, "key bigint", [(0,)])
    joined_df = joins.join_dimension(
        make_df(spark, SERIES_SCHEMA, skewed_series()),
        dimension_df,
        ["key"],
        spread=["time"],
    )
    assert (
        max(Counter(collect_sorted(joined_df.select(F.spark_partition_id()))).values())
        < 600 * 0.4
    )
    with pytest.raises(ValueError, match="full"):
        joins.join_dimension(joined_df, dimension_df, ["key"], "full")


def test_validity_bounds_are_inclusive_and_null_never_matches(spark):
    fact_df = make_df(
        spark,
        SERIES_SCHEMA,
        [
            (1, at(time_str), 0.0)
            for time_str in ("00:59:59", "01:00", "02:00", "02:00:01")
        ],
    )
    intervals = [
        (1, at("01:00"), at("02:00")),
        (1, at("00:00"), None),
        (1, None, at("03:00")),
    ]
    dimension_df = make_df(
        spark, "key bigint, start timestamp_ntz, stop timestamp_ntz", intervals
    )
    joined_df = joins.join_valid_at(
        fact_df, dimension_df, "key", "time", "start", "stop"
    )
    assert collect_sorted(joined_df, "time") == [(at("01:00"),), (at("02:00"),)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_valid_at_handles_keys_with_many_or_few_intervals(spark, either_join, how):
    rng = random.Random(3)

    def random_timestamp():
        return datetime(1970, 1, 1) + timedelta(
            seconds=rng.randrange(-40, 40) * rng.choice([0.25, 16, 10**7])
        )

    intervals = [
        (
            key,
            random_timestamp(),
            rng.choice([random_timestamp(), random_timestamp(), None]),
        )
        for key in [1] * 150 + [2] * 9 + [None] * 60
    ]
    intervals += [
        *intervals[:9],
        *((3, time, time) for time in [random_timestamp() for _ in range(40)]),
        (1, random_timestamp(), datetime.max),
    ]
    facts = [
        (key, random_timestamp(), 0.0) for key in (1, 2, 3, 4, None) for _ in range(80)
    ] * 2 + [(1, None, 0.0)]

    def find_matches(key, time, _):
        return [
            x[1:]
            for x in intervals
            if None not in (*x, time) and x[0] == key and x[1] <= time <= x[2]
        ]

    apply_join_type = {
        "inner": lambda matches: matches,
        "left": lambda matches: matches or [(None, None)],
        "left_semi": lambda matches: [()] * bool(matches),
        "left_anti": lambda matches: [()] * (not matches),
    }[how]
    dimension_df = make_df(
        spark, "key bigint, start timestamp_ntz, stop timestamp_ntz", intervals
    )
    joined_df = joins.join_valid_at(
        make_df(spark, SERIES_SCHEMA, facts),
        dimension_df,
        "key",
        "time",
        "start",
        "stop",
        how,
    )
    assert collect_sorted(joined_df) == sort_rows(
        fact + right_values
        for fact in facts
        for right_values in apply_join_type(find_matches(*fact))
    )


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1 << 20, 0), (1024, 100), (1, 27_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_strangers):
    df = spark.range(30_000).selectExpr("id AS key", "string(id % 7) AS kind")
    members_df = df.filter("key % 10 = 0").selectExpr("kind", "int(key) AS key")
    matched, unmatched = (
        collect_sorted(bloom_filter(df, members_df, df.columns, how, words))
        for how in ("semi", "anti")
    )
    assert (
        set(collect_sorted(members_df, "key", "kind")) <= set(matched)
        and len(matched) - 3000 <= most_strangers
    )
    assert sorted(matched + unmatched) == collect_sorted(df)


@pytest.mark.parametrize("max_ties", [1, 5, 1000])
def test_keep_latest_vintage_retains_all_ties(spark, either_join, max_ties):
    rng = random.Random(4)
    rows = [
        (key or None, rng.choice([None, 1, 2, 3]), rng.randrange(4))
        for key in range(40)
        for _ in range(key + 1)
    ]
    latest_issue_by_key = {
        key: max(row[1] or 0 for row in rows if row[0] == key) for key in range(1, 40)
    }
    latest_df = versions.keep_latest_vintage(
        make_df(spark, "key int, issue int, seq int", rows), ["key"], "issue", max_ties
    )
    assert collect_sorted(latest_df) == sort_rows(
        row for row in rows if row[0] and row[1] == latest_issue_by_key[row[0]]
    )


def test_version_operators_keep_latest_rows_per_key(spark):
    df = make_df(
        spark,
        "key int, issue int, seq int, value double",
        [
            (1, 1, 9, 5.0),
            (1, 2, 3, 6.0),
            (1, 2, 4, None),
            (1, 2, 4, None),
            (2, None, 1, 7.0),
        ],
    )
    latest_with_count_df = versions.keep_last(df, ["key"], ["seq"], n=F.count("*"))
    assert collect_sorted(latest_with_count_df) == [
        (1, 1, 9, 5.0, 4),
        (2, None, 1, 7.0, 1),
    ]
    assert collect_sorted(versions.keep_last(df, ["key"], ["issue", "seq"])) == [
        (1, 2, 4, None),
        (2, None, 1, 7.0),
    ]
    assert collect_sorted(versions.keep_greatest(df, ["key"], ["issue"])) == [
        (1, 2, 4, None),
        (2, None, 1, 7.0),
    ]
    assert collect_sorted(
        versions.keep_latest_vintage(df, ["key"], "issue"), "seq"
    ) == [(3,), (4,), (4,)]


@pytest.mark.parametrize(
    ("kind", "before", "first"),
    [
        ("timestamp_ntz", datetime(2011, 6, 30, 23, 59, 59), datetime(2011, 7, 1)),
        ("date", date(2011, 6, 30), date(2011, 7, 1)),
        ("string", "2011-06-30 23:59:59", "2011-07-01 00:00:00"),
        ("int", 20110630, 20110701),
    ],
)
def test_filter_since_lower_bound_is_inclusive(spark, kind, before, first):
    df = make_df(spark, f"x {kind}", [(before,), (first,), (None,)])
    assert collect_sorted(filters.filter_since(df, "x", date(2011, 7, 1))) == [(first,)]


def test_horizon_and_end_date_bounds_are_exclusive(spark):
    time_strs = ["00:00", "00:00:01", "05:59:59", "06:00"]
    df = make_df(
        spark,
        "issued timestamp_ntz, x timestamp_ntz",
        [(at("00:00"), x) for x in [*map(at, time_strs), None]],
    )
    within_horizon_df = filters.filter_within_horizon(
        df, "x", "issued", timedelta(hours=6)
    )
    assert collect_sorted(within_horizon_df, "x") == [
        (at("00:00:01"),),
        (at("05:59:59"),),
    ]
    assert collect_sorted(
        filters.filter_active_as_of(df, "x", at("05:59:59")), "x"
    ) == [(None,), (at("06:00"),)]


def test_filter_keys_accepts_list_or_dataframe(spark):
    df = make_df(spark, SERIES_SCHEMA, skewed_series())
    for keys in ([2, 3, 3], make_df(spark, "key bigint", [(2,), (3,), (3,), (None,)])):
        assert collect_sorted(filters.filter_keys(df, "key", keys), "key") == [
            (2,),
            (2,),
            (3,),
        ]
    assert filters.filter_keys(df, "key", []).isEmpty()
