import math
import random
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import make_df, sort_rows, make_tables, physical_plan, collect_sorted
from windsift import DatabaseSource, Settings, SourceError, Tables, TextSource
from windsift.jobs.fetch import fetch_needed
from windsift.plans.roster import join_generator_units

SUMMER_TIMESTAMP = datetime(2020, 7, 1, 1, 30, 0, 123456)


def test_source_errors_name_missing_tables_and_columns(spark, tmp_path):
    pq.write_table(pa.table({"loc_id": [1]}), tmp_path / "locations.parquet")
    # Deliberately corrupt synthetic file.
    (tmp_path / "units.parquet").write_text("not Parquet")
    tables = Tables.open(spark, str(tmp_path))
    for table, error_pattern in [
        ("locations", "locations.*loc_name"),
        ("stations", "stations"),
        ("units", "units"),
    ]:
        with pytest.raises(SourceError, match=error_pattern):
            tables[table]
    with pytest.raises(SourceError):
        tables.check()
    with pytest.raises(SourceError, match="turbines"):
        tables.replace(turbines=spark.range(1))


def test_columns_are_conformed_to_declared_schema(spark, tmp_path):
    source_columns = {
        "END_DATE": pa.array(
            [SUMMER_TIMESTAMP.replace(tzinfo=UTC)], pa.timestamp("us", "UTC")
        ),
        "Gen_Id": pa.array([7], pa.int16()),
        "gen_name": [" a "],
        "gen_full_name": [""],
        "capacity": pa.array([math.nan], pa.float32()),
        "owner": ["ignored"],
    }
    pq.write_table(pa.table(source_columns), tmp_path / "generators.parquet")
    generators_df = Tables.open(spark, str(tmp_path))["generators"]
    assert generators_df.dtypes == make_df(spark, "generators", []).dtypes
    assert collect_sorted(generators_df) == [(7, " a ", "", None, SUMMER_TIMESTAMP)]


def test_parses_day_first_and_iso_date_strings(spark):
    input_df = make_df(
        spark,
        "bmu_id string, sett_date string, sett_period int, qab double",
        [("A", "02-03-2011", 1, 0.0), ("A", "2011-03-02", 1, 0.0)],
    )
    assert (
        collect_sorted(
            Tables(spark, {"acceptances": input_df})["acceptances"], "sett_date"
        )
        == [(date(2011, 3, 2),)] * 2
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic strings that cover quoting, escaping and encoding edge cases.
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "Ø",
        "\U0001f32c",
        "﻿",
        "\0",
        "null",
        "a",
    ]
    texts = [None, "", "x" * 100_000, *tokens] + [
        "".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(400)
    ]
    rows = [
        (text, date(2011, 3, 2), i, texts[-i], 0.1 + i / 7, -1e-300)
        for i, text in enumerate(texts)
    ]
    rows += [(None,) * 6] * 2
    source = TextSource(str(tmp_path), rows_per_file=25)
    source.write(make_df(spark, "constraint_bids", rows), "constraint_bids")
    assert collect_sorted(
        Tables(spark, {"constraint_bids": source})["constraint_bids"]
    ) == sort_rows(rows)


def test_crlf_line_endings_are_supported_on_read_and_rejected_on_write(spark, tmp_path):
    (tmp_path / "locations.csv").write_bytes(
        b'loc_id,loc_name\r\n1,"a\nb\r\nc"\r\n2,d\r\n'
    )
    source = TextSource(str(tmp_path), line_end="\r\n")
    assert collect_sorted(source.read(spark, "locations")) == [
        (1, "a\nb\r\nc"),
        (2, "d"),
    ]
    with pytest.raises(ValueError, match="line breaks inside fields"):
        source.write(make_df(spark, "stations", []), "stations")


def test_csv_writes_day_first_dates_and_preserves_wall_clock_times(spark, tmp_path):
    rows = [
        (date(2020, 3, 2), 1, datetime(2020, 3, 29, 1, 30)),
        (date(2020, 3, 2), 2, SUMMER_TIMESTAMP),
    ]
    source = TextSource(str(tmp_path))
    source.write(
        make_df(spark, "settlement_calendar", rows).coalesce(1), "settlement_calendar"
    )
    [file] = (tmp_path / "settlement_calendar.csv").glob("*.csv")
    assert file.read_text().startswith(
        "sett_date,sett_period,gmt_prd_dtm\n02-03-2020,1,29-03-2020 01:30:00"
    )
    assert collect_sorted(source.read(spark, "settlement_calendar")) == rows


@pytest.mark.parametrize(
    "content", ["station_id,loc_id\n1,2\n", "loc_id,station_id\n1,two\n"]
)
def test_csv_read_fails_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "location_stations.csv").write_text(content)
    with pytest.raises(Exception, match="location_stations.csv"):
        TextSource(str(tmp_path)).read(spark, "location_stations").collect()


UNITS_SETUP_SQL = [
    "CREATE TABLE units (bmu_id VARCHAR(9), fuel_i VARCHAR(9), datetime_from TIMESTAMP, datetime_to TIMESTAMP, "
    "mapped BOOLEAN)",
    f"INSERT INTO units VALUES ('A', 'WIND', '{SUMMER_TIMESTAMP}', NULL, TRUE), ('A ', 'WIND ', NULL, NULL, NULL)",
]


def test_cross_database_join_matches_keys_exactly_and_preserves_dst_timestamps(
    spark, database
):
    forecasting_source = database(
        "CREATE TABLE farm (gen_id DECIMAL(19), gen_name VARCHAR(9), gen_full_name CLOB, capacity DECIMAL(6, 2), "
        "end_date TIMESTAMP)",
        f"INSERT INTO farm VALUES ({2**62 + 1}, 'A', NULL, 12.25, '{SUMMER_TIMESTAMP}'), (2, 'a', NULL, NULL, NULL)",
        relations={"generators": "farm"},
    )
    tables = Tables.from_systems(spark, forecasting_source, database(*UNITS_SETUP_SQL))
    assert collect_sorted(join_generator_units(tables)) == [
        (2**62 + 1, "A", 12.25, SUMMER_TIMESTAMP, "WIND", SUMMER_TIMESTAMP, None)
    ]
    assert tables["units"].filter("fuel_i = 'WIND'").count() == 1
    with pytest.raises(SourceError, match="acceptances"):
        tables["acceptances"]


def test_database_source_executes_query(spark, database):
    result_df = database(*UNITS_SETUP_SQL).query(
        spark, "SELECT COUNT(*) AS n, MAX(datetime_from) AS latest FROM units"
    )
    assert collect_sorted(result_df) == [(2, SUMMER_TIMESTAMP)]


def test_partitioned_jdbc_read_returns_all_rows(spark, database):
    source = database(
        "CREATE TABLE observations (stnum BIGINT, gdate INT, gtime INT, ws DOUBLE, seq DECIMAL(20, 2))",
        "INSERT INTO observations VALUES "
        + ", ".join(f"(1, 20110101, 0, 1, {seq**3})" for seq in range(-20, 80)),
        "CREATE TABLE acceptances (bmu_id VARCHAR(9), sett_date DATE, sett_period INT, qab DOUBLE)",
        "INSERT INTO acceptances (sett_date) VALUES NULL, '2011-01-01', '2011-07-01'",
        "CREATE TABLE forecasts (loc_id INT, target_datetime TIMESTAMP, frcst_datetime TIMESTAMP, "
        "f_ws_mean REAL, seq INT)",
        connections=4,
    )
    tables = Tables.from_systems(spark, source, source)
    assert collect_sorted(tables["observations"], "seq") == [
        (seq**3,) for seq in range(-20, 80)
    ]
    assert collect_sorted(tables["acceptances"], "sett_date") == [
        (None,),
        (date(2011, 1, 1),),
        (date(2011, 7, 1),),
    ]
    assert [
        tables[name].rdd.getNumPartitions() for name in ("observations", "acceptances")
    ] == [4, 4]
    assert tables["forecasts"].isEmpty()


def test_jdbc_read_can_partition_on_column_outside_schema(spark, database):
    subquery = "(SELECT units.*, LENGTH(bmu_id) * 10 AS row_key FROM units) numbered"
    source = database(
        *UNITS_SETUP_SQL,
        relations={"units": subquery},
        split_columns={"units": "row_key"},
        connections=2,
    )
    assert Tables(spark, {"units": source})["units"].rdd.glom().map(len).collect() == [
        1,
        1,
    ]


def test_jdbc_read_partitions_on_timestamp_typed_dates_and_string_keys(spark, database):
    days = [None, date(2011, 1, 1), date(2011, 3, 27), date(2011, 7, 1)]
    source = database(
        "CREATE TABLE acceptances (bmu_id VARCHAR(9), sett_date TIMESTAMP, sett_period INT, qab DOUBLE)",
        "INSERT INTO acceptances (sett_date) VALUES NULL, "
        + ", ".join(f"'{day} 00:00:00'" for day in days[1:]),
        *UNITS_SETUP_SQL,
        "INSERT INTO units (bmu_id) VALUES '', 'K''s', 'Z', 'é'",
        connections=3,
    )
    tables = Tables.from_systems(spark, source, source)
    assert collect_sorted(tables["acceptances"], "sett_date") == [
        (day,) for day in days
    ]
    assert tables["acceptances"].rdd.glom().map(len).collect() == [2, 1, 1]
    assert tables["units"].rdd.glom().map(len).collect() == [3, 2, 1]


def test_rebuild_filters_are_pushed_down_to_database(spark, database):
    end_dates = {"A's": None, "B\\": None, "C": SUMMER_TIMESTAMP, "D": None}
    source = database(
        "CREATE TABLE meter_readings (gen_id INT, metered_datetime VARCHAR(30), gen_mw REAL, seq INT, loaded_at DATE)",
        "INSERT INTO meter_readings (gen_id, metered_datetime, seq) VALUES (1, '2011-01-01 00:00:00', 1), "
        "(1, '2010-12-31 23:30:00', 2), (2, '2010-12-31 23:30:00', 3), (3, '2011-01-01 00:00:00', 4), "
        "(4, '2011-01-01 00:00:00', 5)",
        "CREATE TABLE observations (stnum INT, gdate INT, gtime INT, ws REAL, seq INT)",
        "INSERT INTO observations (stnum, gdate, seq) VALUES (7, 20110101, 1), (7, 20101231, 2), (8, 20110101, 3)",
        "CREATE TABLE forecasts (loc_id INT, target_datetime TIMESTAMP, frcst_datetime TIMESTAMP, "
        "f_ws_mean REAL, seq INT)",
        "INSERT INTO forecasts VALUES (20, '2011-01-01 12:00:00', '2011-01-01 12:00:00', 1, 1), "
        "(20, '2011-01-01 17:59:59', '2011-01-01 12:00:00', 1, 2), "
        "(20, '2011-01-01 18:00:00', '2011-01-01 12:00:00', 1, 3), "
        "(10, '2011-01-01 13:00:00', '2011-01-01 12:00:00', 1, 4), "
        "(20, '2011-10-30 05:30:00', '2011-10-30 00:00:00', 1, 5)",
        "CREATE TABLE acceptances (bmu_id VARCHAR(9), sett_date TIMESTAMP, sett_period INT, qab DOUBLE)",
        "INSERT INTO acceptances VALUES ('A''s', '2011-01-01 00:00:00', 1, -1), ('A''s', '2011-01-01 00:00:00', 2, 0), "
        "('A''s', '2010-12-31 00:00:00', 3, -1), ('C', '2011-01-01 00:00:00', 4, -1), "
        "('B\\', '2011-01-01 00:00:00', 5, -1)",
        connections=2,
    )
    tables = make_tables(
        spark,
        generators=[
            (gen_id, name, None, 9, end_dates[name])
            for gen_id, name in enumerate(end_dates, 1)
        ],
        generator_locations=[(1, 1, 10), (1, 2, 20), (3, 1, 30)],
        locations=[(10, None), (20, None), (30, None)],
        location_stations=[(10, 7), (30, 8)],
        settlement_calendar=[(date(2011, 1, 1), 1, datetime(2011, 1, 1))],
    ).replace(
        meter_readings=source, observations=source, forecasts=source, acceptances=source
    )
    assert "*EqualTo(GEN_ID,1)" in physical_plan(
        tables["meter_readings"].filter("gen_id = 1")
    )

    fetched_tables = fetch_needed(tables, Settings(), chosen=[1, 2, 3])
    assert collect_sorted(fetched_tables["meter_readings"], "gen_id", "seq") == [
        (1, None),
        (1, 1),
        (2, None),
    ]
    assert collect_sorted(fetched_tables["observations"], "seq") == [(1,)]
    assert collect_sorted(fetched_tables["forecasts"], "seq") == [(2,), (5,)]
    assert collect_sorted(fetched_tables["acceptances"], "sett_period") == [(1,), (5,)]


def test_database_source_repr_hides_credentials():
    # Dummy password used only in this test.
    assert "sesame" not in repr(
        DatabaseSource("jdbc:example://host;password=sesame", {"password": "sesame"})
    )
