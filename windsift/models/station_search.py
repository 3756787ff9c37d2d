"""Find the weather station whose wind speed correlates best with a farm's output.

The given farms are compared with all stations, one pair of blocks at a time. Joining on time would produce a row per
farm, station and timestamp. Instead, each series is shuffled as encoded chunks, replicated once per block of the other
side. Each task accumulates the moments of all its pairs using matrix products, a few days at a time, and returns one
row per farm.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import CUT_OUT_SPEED
from windsift.functions.times import epoch_seconds, is_whole_minute
from windsift.models import solvers
from windsift.operators import arrays
from windsift.operators.joins import shuffle_partitions
from windsift.operators.pieces import pack_chunks, to_arrow_schema
from windsift.storage.scratch import materialize

cloudpickle.register_pickle_by_value(solvers)

MIN_PAIRS = 100
BLOCK_SERIES = 512

_CHUNK_MINUTES = 2048
_POINT_SCHEMA = to_arrow_schema([("minute", "bigint"), ("value", "double")])
_MATCH_SCHEMA = "gen_id bigint, station_id bigint, n_pairs bigint, correlation double"


def find_best_stations(
    farm_output: DataFrame,
    station_series: DataFrame,
    min_pairs: int = MIN_PAIRS,
    block_series: int = BLOCK_SERIES,
) -> DataFrame:
    """Return the `station_id` with the highest Pearson `correlation` for each farm, along with its `n_pairs`.

    A pair is a farm's `gen_mw` and a station's wind speed below the cut-out at the same timestamp. A station qualifies
    only if it has at least `min_pairs` pairs and both sides vary by more than rounding error. Farms with no qualifying
    station are omitted. The search is exact, and `block_series` affects the result only in how ties are broken.
    """
    wind_df = station_series.filter((F.col("ws") >= 0) & (F.col("ws") < CUT_OUT_SPEED))
    farms_df, n_farm_blocks = _chunk_by_time(
        farm_output, "gen_id", "gen_mw", block_series
    )
    stations_df, n_station_blocks = _chunk_by_time(wind_df, "stnum", "ws", block_series)

    def replicate(series: DataFrame, is_farm: bool, n_copies: int) -> DataFrame:
        replicated_df = series.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        farm_block, station_block = (
            ("block", "partner") if is_farm else ("partner", "block")
        )
        block_pair = F.col(farm_block).cast("long") * n_station_blocks + F.col(
            station_block
        )
        return replicated_df.select(
            block_pair.alias("meeting"),
            "stretch",
            F.lit(is_farm).alias("is_farm"),
            "id",
            "points",
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_rows() -> Iterator[tuple]:
            for batch in batches:
                parent_indices, points = arrays.unpack_lists(
                    batch["points"], _POINT_SCHEMA
                )
                split_indices = np.searchsorted(
                    parent_indices, np.arange(1, len(batch))
                )
                series = [
                    np.split(column.to_numpy(), split_indices)
                    for column in points.columns
                ]
                yield from zip(
                    *[column.to_pylist() for column in batch.columns[:-1]], *series
                )

        for _, block_pair_rows in groupby(iter_rows(), lambda row: row[0]):
            moments = solvers.PairedMoments()
            for _, time_bucket_rows in groupby(block_pair_rows, lambda row: row[1]):
                sides = [], []
                for _, _, is_farm, *series in time_bucket_rows:
                    sides[not is_farm].append(series)
                moments.add(*sides)
            yield pa.record_batch(
                list(moments.best(min_pairs)),
                ["gen_id", "station_id", "n_pairs", "correlation"],
            )

    combined_df = replicate(farms_df, True, n_station_blocks).union(
        replicate(stations_df, False, n_farm_blocks)
    )
    n_partitions = min(
        n_farm_blocks * n_station_blocks, shuffle_partitions(farm_output.sparkSession)
    )
    matches_df = (
        combined_df.repartition(n_partitions, "meeting")
        .sortWithinPartitions("meeting", "stretch")
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )
    best_match = F.min_by(
        F.struct(*matches_df.columns[1:]), F.struct(-F.col("correlation"), "station_id")
    ).alias("best")
    return matches_df.groupBy("gen_id").agg(best_match).select("gen_id", "best.*")


def _chunk_by_time(
    series: DataFrame, key: str, value_col: str, block_series: int
) -> tuple[DataFrame, int]:
    """Return each series' `points` per time bucket, with its assigned `block`, and the number of blocks."""
    # Station timestamps are whole minutes, which bounds the number of points per time bucket.
    valid_df = series.filter(
        F.isnotnull(value_col) & is_whole_minute(F.col("datetime"))
    )
    minute = F.floor(epoch_seconds(F.col("datetime")) / 60)
    time_bucket = F.floor(minute / _CHUNK_MINUTES)
    points_df = valid_df.select(
        key, time_bucket, minute, F.col(value_col).cast("double")
    ).toDF("id", "stretch", *_POINT_SCHEMA.names)
    grouped = pack_chunks(points_df, ["id", "stretch"], ["minute"]).groupBy(
        "id", "stretch"
    )
    buckets_df = materialize(
        grouped.agg(F.collect_list("piece").alias("points")), "stretches"
    )
    n_blocks = buckets_df.select("id").distinct().count() // block_series + 1
    return (
        buckets_df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))),
        n_blocks,
    )
