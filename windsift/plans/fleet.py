"""A single pipeline run over one set of source tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift.functions.times import month_number
from windsift.operators.days import group_day_chunks
from windsift.operators.filters import filter_keys
from windsift.operators.pieces import shuffle_by_key
from windsift.plans import history, metering, roster, settlement, wind
from windsift.session import run_concurrently
from windsift.settings import Settings
from windsift.sources.tables import Input, Tables
from windsift.storage.scratch import materialize


@dataclass
class Fleet:
    """Pipeline stages shared by jobs and reports, each planned once and covering all generators.

    Most stages are lazy. Those marked "materialized" run on first access and are written to scratch
    tables, because they are read more than once.

    If `published` holds the output of an earlier rebuild, analyses of the clean histories read it instead.
    Cleaning then runs only for analyses that also need the removed rows or the selected mappings.
    """

    tables: Tables
    settings: Settings
    published: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, source: Input, settings: Settings) -> Self:
        """Create a run over `source`. A fleet with the same settings is returned as is, so queries can share its stages."""
        if isinstance(source, cls) and source.settings == settings:
            return source
        return cls(Tables.open(spark, source), settings)

    def only(self, gen_ids: DataFrame | Iterable[int]) -> Self:
        """Return a run filtered to the given generators, passed as a list or as a DataFrame with `gen_id`."""
        selected_ids = gen_ids if isinstance(gen_ids, DataFrame) else list(gen_ids)
        filtered_tables = self.tables.replace(
            generators=filter_keys(self.tables["generators"], "gen_id", selected_ids),
            meter_readings=filter_keys(
                self.tables["meter_readings"], "gen_id", selected_ids, spread=["seq"]
            ),
        )
        return type(self)(filtered_tables, self.settings)

    def at_stations(self, stations: DataFrame) -> Self:
        """Return a run that overrides the weather mappings, so each `gen_id` uses wind from the given `station_id`."""
        null_forecast_cols = dict.fromkeys(
            ("frcstr_id", "loc_id"), F.lit(None).cast("long")
        )
        mappings = self.open_generators.join(stations, "gen_id").withColumns(
            null_forecast_cols
        )
        fleet = type(self)(self.tables, self.settings)
        fleet.candidates = materialize(
            history.candidate_mappings(
                mappings.select("gen_id", "capacity", *roster.MAPPING_COLUMNS)
            )
        )
        return fleet

    @cached_property
    def open_generators(self) -> DataFrame:
        """Generators that haven't ended. In a join to readings, they match `active_generators` and save a scan."""
        return roster.open_generators(self.tables, self.settings)

    @cached_property
    def active_generators(self) -> DataFrame:
        """Open generators that have meter readings."""
        return roster.active_generators(self.tables, self.settings)

    @cached_property
    def metered_output(self) -> DataFrame:
        """All versions of all valid meter readings."""
        return metering.metered_output(self.tables["meter_readings"], self.settings)

    @cached_property
    def meter_series(self) -> DataFrame:
        """Meter readings, deduplicated to one per generator and timestamp."""
        return metering.meter_series(self.tables["meter_readings"], self.settings)

    @cached_property
    def station_series(self) -> DataFrame:
        """One observed wind speed per station and timestamp."""
        return wind.station_series(self.tables["observations"], self.settings)

    @cached_property
    def forecast_series(self) -> DataFrame:
        """One forecast wind speed per location and timestamp."""
        return wind.forecast_series(self.tables["forecasts"], self.settings)

    @cached_property
    def source_series(self) -> DataFrame:
        """One wind speed per source (station or forecast location) and timestamp."""
        return wind.source_series(
            self.tables["observations"], self.tables["forecasts"], self.settings
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidate weather mappings that may supply an open generator's wind data; materialized."""
        mappings = roster.get_weather_mappings(self.open_generators, self.tables)
        return materialize(history.candidate_mappings(mappings), "candidates")

    @cached_property
    def excluded_days(self) -> DataFrame:
        """Timestamps at which open generators were curtailed or constrained, grouped by day."""
        return settlement.excluded_days(
            self.open_generators, self.tables, self.settings
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Metered output joined to wind speed on timestamp, for each candidate's source."""
        self._prepare("candidates", "meter_series", "source_series")
        return history.pair_with_wind(
            self.meter_series.drop("seq"), self.candidates, self.source_series
        )

    @cached_property
    def paired_days(self) -> DataFrame:
        """The `pairs` packed into one row per candidate and day, with that day's exclusions; materialized."""
        return materialize(self._pair_days(*history.MAPPING_ATTRIBUTES), "pairs")

    @cached_property
    def verdicts(self) -> DataFrame:
        """Pairs of the selected mappings, each flagged as kept or rejected with its rejection reason; materialized."""
        return history.verdicts_from_paired_days(self.paired_days, self.candidates)

    @cached_property
    def stage_counts(self) -> DataFrame:
        """Pair counts per generator after each cleaning stage. Uses `verdicts` only if it is already computed."""
        if "verdicts" in vars(self):
            return history.count_rows_by_stage(self.verdicts, ["gen_id"], F.lit(1))
        return history.stage_counts(self._pair_days("capacity"), self.candidates)

    @cached_property
    def history(self) -> DataFrame:
        """The clean histories."""
        if self.published is not None:
            return self.published
        return self.verdicts.filter("kept").select(*history.HISTORY_COLUMNS)

    @cached_property
    def stored_history(self) -> DataFrame:
        """The clean histories, for multi-pass analyses; materialized.

        Rows are co-located by generator and month, so each pass can pre-aggregate them before any shuffle.
        """
        if self.published is not None:
            return self.published
        partitioned = shuffle_by_key(
            self.history.withColumn("month", month_number("datetime")),
            ["gen_id", "month"],
            ["datetime"],
        )
        return materialize(partitioned.drop("month"), "history")

    def _pair_days(self, *passthrough_cols: str) -> DataFrame:
        self._prepare("candidates", "excluded_days")
        tables = self.tables
        candidate_keys = self.candidates.select(*history.CANDIDATE_KEYS)
        settings = self.settings
        chunk_builders = [
            lambda: metering.meter_day_chunks(
                tables["meter_readings"], settings, candidate_keys
            ),
            lambda: wind.build_source_day_chunks(
                tables["observations"], tables["forecasts"], candidate_keys, settings
            ),
        ]
        meter_chunks, wind_chunks = run_concurrently(tables.spark, chunk_builders)
        wind_chunks = group_day_chunks(wind_chunks, wind.SOURCE_KEY, wind.SPEED_MEASURE)
        return history.pair_days_with_wind(
            meter_chunks,
            self.candidates,
            wind_chunks,
            self.excluded_days,
            carry=passthrough_cols,
        )

    def _prepare(self, *stages: str) -> None:
        """Initialize independent stages concurrently, opening their tables and materializing the small ones."""
        run_concurrently(
            self.tables.spark, [partial(getattr, self, stage) for stage in stages]
        )
