"""Predict a farm's curtailment probability from wind speed, time of day and its curtailment history."""

import math
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import BIN_WIDTH, plausible_speed, speed_bin
from windsift.functions.times import gmt_literal
from windsift.operators.joins import join_dimension
from windsift.plans.fleet import Fleet
from windsift.plans.metering import READING_KEYS
from windsift.storage.scratch import materialize

# Knots, in m/s, of the piecewise linear effect of wind speed on the log odds.
WIND_KNOTS = (6, 10, 14, 25)


def build_training_data(fleet: Fleet) -> DataFrame:
    """Return aligned readings with plausible wind, labelled `curtailed`. Output is excluded to avoid label leakage."""
    return fleet.verdicts.filter(plausible_speed(F.col("ws"))).select(
        *READING_KEYS, "ws", "curtailed"
    )


def _features(speed: Column, hour: Column) -> list[Column]:
    angle = hour * (2 * math.pi / 24)
    return [
        *[F.least(speed, F.lit(knot)) for knot in WIND_KNOTS],
        F.sin(angle),
        F.cos(angle),
    ]


def _fleet_odds(intercept: float, weights: tuple[float, ...]) -> Column:
    terms = zip(weights, _features(F.col("ws"), F.hour("datetime")))
    return F.exp(sum((weight * feature for weight, feature in terms), F.lit(intercept)))


@dataclass(frozen=True)
class CurtailmentModel:
    """A fleet-wide logistic regression with a per-farm odds multiplier.

    Curtailment depends on a farm's location in the grid, so some farms are curtailed often and many never are.
    A farm's factor is the ratio of observed to expected curtailments, with `prior` added to both to shrink it
    towards 1 when data is sparse. Farms not seen in training get a factor of 1.
    """

    intercept: float
    weights: tuple[float, ...]
    farm_factors: DataFrame

    @classmethod
    def train(cls, training_df: DataFrame, prior: float = 10.0) -> Self:
        """Fit in two passes. The regression iterates over counts by wind bin, hour and label (at most 4,800 rows)."""
        bin_centre = (speed_bin(F.col("ws")) + 0.5) * BIN_WIDTH
        binned_df = training_df.groupBy(
            bin_centre.alias("ws"), F.hour("datetime").alias("hour"), "curtailed"
        ).count()
        intercept, weights = _fit_logistic_regression(materialize(binned_df, "cells"))

        odds = _fleet_odds(intercept, weights)
        factor = (F.count_if("curtailed") + prior) / (F.sum(odds / (1 + odds)) + prior)
        return cls(
            intercept,
            weights,
            materialize(
                training_df.groupBy("gen_id").agg(factor.alias("factor")), "farms"
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column to a DataFrame with `gen_id`, `datetime` and `ws`."""
        odds = _fleet_odds(self.intercept, self.weights) * F.coalesce(
            "factor", F.lit(1.0)
        )
        joined_df = join_dimension(df, self.farm_factors, ["gen_id"], "left")
        return joined_df.select(*df.columns, (odds / (1 + odds)).alias("probability"))


def _fit_logistic_regression(binned_df: DataFrame) -> tuple[float, tuple[float, ...]]:
    label_counts = dict(binned_df.groupBy("curtailed").agg(F.sum("count")).collect())
    if len(label_counts) < 2:
        return (
            math.log(
                (label_counts.get(True, 0) + 1) / (label_counts.get(False, 0) + 1)
            ),
            (),
        )
    training_df = binned_df.select(
        array_to_vector(F.array(_features(F.col("ws"), F.col("hour")))).alias(
            "features"
        ),
        F.col("curtailed").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(
        training_df
    )
    return model.intercept, tuple(model.coefficients.toArray().tolist())


def backtest(fleet: Fleet, cutoff: datetime) -> DataFrame:
    """Train on readings before `cutoff` and return the remaining readings with a `probability` column."""
    df = materialize(build_training_data(fleet), "examples")
    is_train = F.col("datetime") < gmt_literal(cutoff)
    return CurtailmentModel.train(df.filter(is_train)).score(df.filter(~is_train))
