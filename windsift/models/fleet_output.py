"""A fleet-wide model of output from wind speed, which also applies to farms with no history yet."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.functions.measures import IMPLAUSIBLE_SPEED, plausible_speed, speed_bin
from windsift.functions.times import gmt_literal
from windsift.plans.metering import READING_KEYS, with_load_factor

# Resolution of the curve's lookup table, in m/s.
BIN_WIDTH = 0.1


def build_training_data(history: DataFrame) -> DataFrame:
    """Return the wind speed and load factor of each valid reading."""
    return with_load_factor(history.filter(plausible_speed(F.col("ws")))).select(
        *READING_KEYS, "ws", "load_factor"
    )


@dataclass(frozen=True)
class FleetCurve:
    """The expected load factor for each wind speed bin of width `BIN_WIDTH`.

    The curve uses the median, which minimizes absolute error and is robust to outages. It is non-parametric,
    so it also captures the drop in output during storms.
    """

    load_factors: tuple[float, ...]

    @classmethod
    def train(cls, training_df: DataFrame) -> Self:
        """Interpolate between the medians of 1 m/s bins, computed in a single pass that collects at most 50 rows."""
        medians_df = training_df.groupBy(speed_bin(F.col("ws"), width=1.0)).agg(
            F.percentile_approx("ws", 0.5, 1000).alias("ws"),
            F.percentile_approx("load_factor", 0.5, 1000).alias("load_factor"),
        )
        points = sorted(medians_df.select("ws", "load_factor").collect()) or [
            (0.0, 0.0)
        ]
        speeds = np.arange(BIN_WIDTH / 2, IMPLAUSIBLE_SPEED + BIN_WIDTH, BIN_WIDTH)
        return cls(tuple(np.interp(speeds, *zip(*points)).tolist()))

    def predict(self, speed: Column) -> Column:
        """Return the predicted load factor for a wind speed, which must be in the plausible range."""
        lookup_table = F.from_json(F.lit(str(list(self.load_factors))), "array<double>")
        return F.get(lookup_table, speed_bin(speed, BIN_WIDTH))


def backtest(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on readings before `cutoff` and return the remaining readings with a `predicted` column."""
    df = build_training_data(history)
    is_train = F.col("datetime") < gmt_literal(cutoff)
    curve = FleetCurve.train(df.filter(is_train))
    return df.filter(~is_train).withColumn("predicted", curve.predict(F.col("ws")))
