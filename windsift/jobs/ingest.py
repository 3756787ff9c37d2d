"""Validate raw feeds into accepted and quarantined rows, and upsert meter loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windsift.functions.measures import knots_to_mps, plausible_speed
from windsift.functions.times import (
    gmt_date,
    gmt_literal,
    parse_packed_date,
    parse_packed_minutes,
    parse_packed_timestamp,
    text_timestamp,
)
from windsift.operators.filters import with_costly
from windsift.operators.joins import join_dimension
from windsift.operators.versions import keep_last
from windsift.plans.metering import READING_KEYS, clean_readings
from windsift.settings import Settings
from windsift.sources.schemas import SCHEMAS, conform_to_schema
from windsift.storage.bucketed import BucketedTable, partition_by_day
from windsift.storage.table import StoredTable

ACCEPTED_READINGS_SCHEMA = "gen_id bigint, datetime timestamp_ntz, gen_mw double, seq bigint, loaded_at timestamp_ntz"
ACCEPTED_OBSERVATIONS_SCHEMA = (
    "stnum bigint, datetime timestamp_ntz, ws double, seq bigint"
)
CURRENT_READINGS_SCHEMA = "gen_id bigint, datetime timestamp_ntz, gen_mw double, seq bigint, first_loaded_at timestamp_ntz"


class IngestResult:
    """The accepted and quarantined rows of an ingest. Every input row belongs to exactly one of the two.

    Both are partitions of the same table, written in one pass and committed atomically, so they always come from
    the same run. Each partition populates its own columns and leaves the rest null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        accepted_schema: str,
        raw_schema: str,
        error_col: str,
    ) -> None:
        self._accepted = StructType.fromDDL(accepted_schema)
        self._quarantined = StructType.fromDDL(f"{raw_schema}, {error_col} string")
        merged_schema = StructType(
            list(
                {
                    field.name: field for field in [*self._accepted, *self._quarantined]
                }.values()
            )
        )
        self._faulty = F.isnotnull(error_col)
        self.table = StoredTable(
            spark,
            folder,
            merged_schema.toDDL(),
            {"quarantined": self._faulty.cast("int")},
        )

    def replace(self, validated_df: DataFrame, **decoded: Column) -> None:
        """Overwrite the table with raw rows and their error codes. `decoded` overrides columns for accepted rows."""

        def output_column(name: str) -> Column:
            raw_value = F.col(name) if name in self._quarantined.names else None
            accepted_value = (
                decoded.get(name, F.col(name)) if name in self._accepted.names else None
            )
            return F.when(self._faulty, raw_value).otherwise(accepted_value).alias(name)

        self.table.replace(
            validated_df.select(*map(output_column, self.table.schema.names))
        )

    def accepted(self) -> DataFrame:
        """Return the valid rows with decoded values."""
        return self.table.read(["quarantined=0"]).select(self._accepted.names)

    def quarantined(self) -> DataFrame:
        """Return the invalid rows with their raw values and error codes."""
        return self.table.read(["quarantined=1"]).select(self._quarantined.names)


def ingest_meter_readings(
    readings: DataFrame, generators: DataFrame, folder: str, settings: Settings
) -> IngestResult:
    """Write valid readings with parsed timestamps, and quarantine the rest unchanged with an error `status`."""
    known_generators = generators.select("gen_id", F.lit(True).alias("known"))
    error_code = (
        F.when(F.isnull("known"), "unknown_generator")
        .when(F.isnull("datetime"), "bad_time")
        .when(F.col("datetime") < gmt_literal(settings.history_start), "too_early")
        .when(F.isnull("gen_mw"), "no_value")
    )
    validated_df = (
        join_dimension(readings, known_generators, ["gen_id"], "left", spread=["seq"])
        .transform(with_costly, "datetime", text_timestamp(F.col("metered_datetime")))
        .withColumn("status", error_code)
    )
    result = IngestResult(
        readings.sparkSession,
        folder,
        ACCEPTED_READINGS_SCHEMA,
        SCHEMAS["meter_readings"],
        "status",
    )
    result.replace(validated_df)
    return result


def meter_ingest_summary(result: IngestResult) -> DataFrame:
    """Count the stored rows and distinct records of a meter ingest by load date and status."""
    accepted = result.accepted().select(
        "loaded_at", "seq", F.lit("accepted").alias("status")
    )
    return (
        accepted.unionByName(result.quarantined().select(accepted.columns))
        .groupBy(gmt_date("loaded_at").alias("load_date"), "status")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("seq").alias("n_records"))
    )


def ingest_observations(observations: DataFrame, folder: str) -> IngestResult:
    """Write valid observations with timestamps and m/s speeds, and quarantine the rest unchanged with a `reason`."""
    packed_date = F.col("gdate")
    packed_time = F.col("gtime")
    speed_mps = knots_to_mps(F.col("ws"))
    error_code = (
        F.when(F.isnull("stnum"), "no_station")
        .when(parse_packed_date(packed_date).isNull(), "bad_date")
        .when(parse_packed_minutes(packed_time).isNull(), "bad_time")
        .when(speed_mps.isNull(), "no_speed")
        .when(~plausible_speed(speed_mps), "implausible_speed")
    )
    result = IngestResult(
        observations.sparkSession,
        folder,
        ACCEPTED_OBSERVATIONS_SCHEMA,
        SCHEMAS["observations"],
        "reason",
    )
    result.replace(
        observations.withColumn("reason", error_code),
        datetime=parse_packed_timestamp(packed_date, packed_time),
        ws=speed_mps,
    )
    return result


class CurrentReadings:
    """A table of the latest reading per generator and timestamp, upserted from successive meter loads.

    The row with the highest `seq` is kept, so merges are idempotent and order-independent. A load rewrites only
    the days it has readings for and, within those days, only the buckets of its generators.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        self.table = BucketedTable(
            spark, folder, CURRENT_READINGS_SCHEMA, "gen_id", partition_by_day()
        )
        self.settings = settings

    def merge(self, load: DataFrame) -> set[str]:
        """Upsert a batch of `meter_readings` rows and return the rewritten partitions."""
        readings = clean_readings(
            conform_to_schema(load, "meter_readings"), self.settings
        )
        return self.table.merge_by(
            readings.withColumnRenamed("loaded_at", "first_loaded_at"),
            READING_KEYS,
            lambda df, keys: keep_last(
                df, keys, ["seq"], first_loaded_at=F.min("first_loaded_at")
            ),
        )
