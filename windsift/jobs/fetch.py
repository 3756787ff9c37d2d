"""Push predicates down to the source databases to reduce the rows fetched for a rebuild.

Pushdown is only an optimization. The rebuild reapplies every filter, so loose string matching in a database is
harmless, and predicates that cannot be pushed down are skipped.
"""

from collections.abc import Callable, Collection
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.operators.filters import filter_keys, filter_since
from windsift.plans.roster import open_generators, get_weather_mappings
from windsift.session import run_concurrently
from windsift.settings import Settings
from windsift.sources.database import DatabaseSource
from windsift.sources.predicates import to_sql_literal
from windsift.sources.schemas import SCHEMAS, conform_to_schema
from windsift.sources.tables import Tables
from windsift.storage.scratch import materialize

FACT_TABLES = (
    "meter_readings",
    "observations",
    "forecasts",
    "acceptances",
    "constraint_bids",
)
KEY_COLUMNS = dict(zip(FACT_TABLES, ("gen_id", "stnum", "loc_id", "bmu_id", "bmu_id")))


def fetch_needed(
    tables: Tables, settings: Settings, chosen: DataFrame | list[int] | None = None
) -> Tables:
    """Return `tables` with database tables materialized in scratch storage and filtered to the rows a rebuild needs.

    Applies the same filters as `fetch_usable`, then restricts to the active generators in `chosen` (of any size) and
    their stations, forecast locations and units. A null placeholder reading is added for each active generator, so
    it still counts as metered when all of its real readings are too old to be fetched.
    """
    local_tables, fact_sources = _with_local_dimensions(tables)
    if not fact_sources:
        return local_tables
    generators_df = open_generators(local_tables, settings)
    if chosen is not None:
        generators_df = filter_keys(generators_df, "gen_id", chosen)
    if meter_source := fact_sources.get("meter_readings"):
        metered_ids_sql = (
            f"SELECT DISTINCT gen_id FROM {meter_source.relation('meter_readings')}"
        )
        generators_df = filter_keys(
            generators_df,
            "gen_id",
            materialize(meter_source.query(tables.spark, metered_ids_sql, "gen_id")),
        )
        generators_df = materialize(generators_df, "active")

    def read_needed_rows(name: str) -> DataFrame:
        predicates = _pushdown_predicates(
            fact_sources[name], name, local_tables, settings
        )
        keys_df = fact_keys_for_generators(name, generators_df, local_tables)
        df = conform_to_schema(
            fact_sources[name].read_keys(name, KEY_COLUMNS[name], keys_df, predicates),
            name,
        )
        return (
            df.unionByName(generators_df.select("gen_id"), True)
            if name == "meter_readings"
            else df
        )

    return _with_local_copies(local_tables, read_needed_rows, fact_sources)


def fetch_usable(tables: Tables, settings: Settings) -> Tables:
    """Return `tables` with database tables materialized, excluding rows that no generator can use.

    Filters out rows before the history start, long-range forecasts, and acceptances that are not bids.
    """
    local_tables, fact_sources = _with_local_dimensions(tables)

    def read_usable_rows(name: str) -> DataFrame:
        return conform_to_schema(
            fact_sources[name].read(
                tables.spark,
                name,
                _pushdown_predicates(fact_sources[name], name, local_tables, settings),
            ),
            name,
        )

    return _with_local_copies(local_tables, read_usable_rows, fact_sources)


def fact_keys_for_generators(
    table: str, generators_df: DataFrame, tables: Tables
) -> DataFrame:
    """Return the fact table's key values needed to build histories for the generators in `generators_df`."""
    if table == "observations":
        keys_df = get_weather_mappings(generators_df, tables).select("station_id")
    elif table == "forecasts":
        keys_df = (
            get_weather_mappings(generators_df, tables)
            .filter(F.isnull("station_id"))
            .select("loc_id")
        )
    else:
        keys_df = generators_df.select(
            "gen_id" if table == "meter_readings" else "gen_name"
        )
    return keys_df.toDF(KEY_COLUMNS[table])


def _with_local_dimensions(tables: Tables) -> tuple[Tables, dict[str, DatabaseSource]]:
    """Materialize database dimension tables, and return the updated tables and the fact tables' database sources."""
    db_sources = {
        name: source
        for name in SCHEMAS
        if isinstance(source := tables.origin(name), DatabaseSource)
    }
    local_tables = _with_local_copies(
        tables.check(),
        tables.__getitem__,
        [name for name in db_sources if name not in FACT_TABLES],
    )
    return local_tables, {
        name: db_source for name, db_source in db_sources.items() if name in FACT_TABLES
    }


def _with_local_copies(
    tables: Tables, read_fn: Callable[[str], DataFrame], names: Collection[str]
) -> Tables:
    copy_tasks = [lambda name=name: materialize(read_fn(name), name) for name in names]
    return tables.replace(
        **dict(zip(names, run_concurrently(tables.spark, copy_tasks)))
    )


def _pushdown_predicates(
    source: DatabaseSource, table: str, tables: Tables, settings: Settings
) -> list[str]:
    column_types = source.stored_types(tables.spark, table)
    start = settings.history_start
    if table == "meter_readings":
        return [
            f"metered_datetime >= {to_sql_literal(start, column_types['metered_datetime'])}"
        ]
    if table == "observations":
        return ["gdate >= " + to_sql_literal(f"{start:%Y%m%d}", column_types["gdate"])]
    if table == "forecasts":
        return _forecast_horizon_predicates(source, column_types, settings)
    if table == "constraint_bids":
        return []
    min_sett_date = (
        filter_since(tables["settlement_calendar"], "gmt_prd_dtm", start)
        .agg(F.min("sett_date"))
        .first()[0]
    )
    # Dates stored as strings may be in day-first format, which does not sort chronologically.
    if not min_sett_date or column_types["sett_date"] == "string":
        return ["qab < 0"]
    return [
        "qab < 0",
        f"sett_date >= {to_sql_literal(min(min_sett_date, start), column_types['sett_date'])}",
    ]


def _forecast_horizon_predicates(
    source: DatabaseSource, column_types: dict[str, str], settings: Settings
) -> list[str]:
    target_time, issue_time = (
        f"CAST({name} AS TIMESTAMP)" if column_types[name] == "string" else name
        for name in ("target_datetime", "frcst_datetime")
    )
    horizon_seconds = ceil(settings.forecast_horizon.total_seconds())
    horizon_end, whole_days_later = (
        source.add_seconds.format(time=issue_time, seconds=seconds)
        for seconds in (horizon_seconds, ceil(horizon_seconds / 86_400) * 86_400)
    )
    # An embedded database may add seconds in the system time zone, so skip the horizon filter across DST transitions.
    crosses_dst = f"{{fn HOUR({whole_days_later})}} <> {{fn HOUR({issue_time})}}"
    return [
        "target_datetime > frcst_datetime",
        f"{target_time} < {horizon_end} OR {crosses_dst}",
    ]
