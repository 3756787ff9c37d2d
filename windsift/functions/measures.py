"""Constants and column expressions for wind speed and power output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factor from knots to metres per second.
MPS_PER_KNOT = 0.514444
# Wind speeds at or above this threshold (m/s) are instrument error codes.
IMPLAUSIBLE_SPEED = 50
# Approximate wind speed (m/s) at which turbines shut down for storm protection.
CUT_OUT_SPEED = 25
# Width of the power curve's wind speed bins, in m/s.
BIN_WIDTH = 0.5
# Length of a settlement period in hours, used to convert MW to MWh.
PERIOD_HOURS = 0.5


def knots_to_mps(knots: Column) -> Column:
    """Convert an observed speed from knots to m/s. Forecasts are already in m/s."""
    return knots.cast("double") * MPS_PER_KNOT


def floor_at(value: Column, low: float = 0.0) -> Column:
    """Clamp values to a minimum of `low`. Unlike `greatest`, this preserves nulls."""
    return F.when(value <= low, low).otherwise(value)


def plausible_speed(speed: Column, below: float = IMPLAUSIBLE_SPEED) -> Column:
    """Check whether a speed in m/s is in the range [0, `below`). Returns null for null input."""
    return (speed >= 0) & (speed < below)


def speed_bin(speed: Column, width: float = BIN_WIDTH) -> Column:
    """Return the bin index for a wind speed. With the default width, bin 7 covers [3.5, 4) m/s."""
    return F.floor(speed / width).try_cast("int")
