"""Declared schemas of the twelve source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.functions.times import text_date, zoned_to_gmt

FORECASTING_SCHEMAS = {
    "generators": "gen_id bigint, gen_name string, gen_full_name string, capacity double, end_date timestamp_ntz",
    "generator_locations": "gen_id bigint, frcstr_id bigint, loc_id bigint",
    "locations": "loc_id bigint, loc_name string",
    "location_stations": "loc_id bigint, station_id bigint",
    "stations": "stnum bigint, stname string, stcode string",
    "observations": "stnum bigint, gdate int, gtime int, ws double, seq bigint",
    "forecasts": (
        "loc_id bigint, target_datetime timestamp_ntz, frcst_datetime timestamp_ntz, f_ws_mean double, seq bigint"
    ),
    "meter_readings": "gen_id bigint, metered_datetime string, gen_mw double, seq bigint, loaded_at timestamp_ntz",
}

SETTLEMENT_SCHEMAS = {
    "units": "bmu_id string, fuel_i string, datetime_from timestamp_ntz, datetime_to timestamp_ntz, mapped boolean",
    "acceptances": "bmu_id string, sett_date date, sett_period int, qab double",
    "constraint_bids": "bmu_id string, sett_date date, sett_period int, cst_group string, cvol double, vwa_pb double",
    "settlement_calendar": "sett_date date, sett_period int, gmt_prd_dtm timestamp_ntz",
}

SCHEMAS = {**FORECASTING_SCHEMAS, **SETTLEMENT_SCHEMAS}


class SourceError(Exception):
    """Raised when a source table can't be read or is missing a declared column."""


def get_column_types(table: str) -> dict[str, str]:
    """Return a table's declared column names and Spark SQL types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename and cast the columns of `df` to the declared schema of `table`, replacing NaN with null.

    Column names are matched case-insensitively and extra columns are dropped. Date strings may be day-first or ISO.
    Spark orders NaN above every number, so it would otherwise pass filters such as `capacity > 0`.
    """
    declared_types = get_column_types(table)
    stored_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    if missing := [name for name in declared_types if name not in stored_columns]:
        raise SourceError(f"Table {table} lacks column {', '.join(missing)}")
    return df.select(
        [
            _cast_column(*stored_columns[name], name, dtype)
            for name, dtype in declared_types.items()
        ]
    )


def _cast_column(
    stored_name: str, stored_type: str, declared_name: str, declared_type: str
) -> Column | str:
    # A redundant alias would prevent Spark from reusing a shuffle across the branches of a union.
    if (stored_name, stored_type) == (
        declared_name,
        declared_type,
    ) and declared_type != "double":
        return declared_name
    column = F.col(stored_name)
    if stored_type == "timestamp":
        column = zoned_to_gmt(column)
    if (stored_type, declared_type) == ("string", "date"):
        column = F.coalesce(text_date(column), column.cast("date"))
    column = column.cast(declared_type)
    return (
        F.nanvl(column, F.lit(None)) if declared_type == "double" else column
    ).alias(declared_name)
