"""Cluster farms by the shape of their power curves."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.models.solvers import cluster_centres
from windsift.plans.metering import with_load_factor
from windsift.storage.scratch import materialize

# Wind speed bands on the rising part of a power curve, in m/s.
WIND_BANDS = {"low_wind": (4, 7), "mid_wind": (7, 10), "high_wind": (10, 13)}
# Grid cell width in units of load factor, which ranges from 0 to 1.
CELL_WIDTH = 0.04

Centroid = Sequence[float]


def curve_profiles(history: DataFrame) -> DataFrame:
    """Compute each farm's mean load factor per wind band, dropping farms that lack readings in any band."""
    band_means = [
        F.avg(
            F.when((F.col("ws") >= low) & (F.col("ws") < high), F.col("load_factor"))
        ).alias(band)
        for band, (low, high) in WIND_BANDS.items()
    ]
    return with_load_factor(history).groupBy("gen_id").agg(*band_means).dropna()


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 3, tolerance: float = 0.004
) -> DataFrame:
    """Add a k-means `cluster_id`, with clusters numbered in ascending order of their centroid's `mid_wind`.

    Centroids are initialized on a grid of at most 26^3 cells, so few iterations over the profiles are needed.
    Each iteration is one aggregation that collects the centroids, repeated until none moves by more than `tolerance`.
    The algorithm is deterministic, and an empty cluster is reseeded from the farthest profile, so the result
    has fewer than `n_clusters` clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    grid = profiles.groupBy([F.floor(F.col(band) / CELL_WIDTH) for band in WIND_BANDS])
    cells = grid.agg(
        F.count("*").alias("n"), *[F.avg(band).alias(band) for band in WIND_BANDS]
    ).select("n", *WIND_BANDS)
    cell_stats = np.array(sorted(cells.collect()))
    if not len(cell_stats):
        return profiles.withColumn("cluster_id", F.lit(0))

    centroids = cluster_centres(
        cell_stats[:, 1:], cell_stats[:, 0], n_clusters
    ).tolist()
    while True:
        means_df = profiles.groupBy(
            _nearest_centroid(centroids)["place"].alias("place")
        ).agg(*map(F.avg, WIND_BANDS))
        means = {index: tuple(mean) for index, *mean in means_df.collect()}
        new_centroids = [means[index] for index in sorted(means)]
        if len(new_centroids) < n_clusters and (
            farthest := _farthest_profile(profiles, new_centroids)
        ):
            new_centroids.append(farthest)
        elif all(
            math.dist(mean, centroids[index]) <= tolerance
            for index, mean in means.items()
        ):
            break
        centroids = new_centroids

    mid_wind_index = list(WIND_BANDS).index("mid_wind")
    order = F.lit(sorted(means, key=lambda index: means[index][mid_wind_index]))
    return profiles.withColumn(
        "cluster_id",
        (F.array_position(order, _nearest_centroid(centroids)["place"]) - 1).cast(
            "int"
        ),
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the `squared` distance to the nearest centroid and its index (`place`) in `centroids`."""

    def build_candidate(index: int, centroid: Centroid) -> Column:
        squared_dist = sum(
            (F.col(band) - value) ** 2 for band, value in zip(WIND_BANDS, centroid)
        )
        return F.struct(squared_dist.alias("squared"), F.lit(index).alias("place"))

    return F.array_min(
        F.array(
            [
                build_candidate(index, centroid)
                for index, centroid in enumerate(centroids)
            ]
        )
    )


def _farthest_profile(
    profiles: DataFrame, centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the profile farthest from its nearest centroid, or None if all distances are within rounding error."""
    squared_dist, *profile = profiles.agg(
        F.max(F.struct(_nearest_centroid(centroids)["squared"], *WIND_BANDS))
    ).first()[0]
    return tuple(profile) if squared_dist > 1e-24 else None
