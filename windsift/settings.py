"""Run configuration."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta


@dataclass(frozen=True)
class Settings:
    """All inputs to a run other than its source tables. Naive datetimes are interpreted as GMT.

    Attributes:
        run_time: the as-of time for every stage; defaults to the current time, read once.
        history_start: the earliest date of observations, readings and curtailments to include.
        forecast_horizon: a forecast can substitute for an observation only if its lead time is less than this.
        period_shift: the offset from a settlement period's start to the timestamp of its meter reading.
        fuel: the fuel code of wind units in the settlement system.
        deny_units: wind units whose constraint bids are ignored.
        allow_units: units of any fuel type whose constraint bids are included once the unit has started.
        gate_constraints: if true, constraints are removed only for units that were ever curtailed.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    history_start: date = date(2011, 1, 1)
    forecast_horizon: timedelta = timedelta(hours=6)
    period_shift: timedelta = timedelta(minutes=30)
    fuel: str = "WIND"
    deny_units: tuple[str, ...] = ()
    allow_units: tuple[str, ...] = ()
    gate_constraints: bool = True

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            object.__setattr__(
                self, "run_time", self.run_time.astimezone(UTC).replace(tzinfo=None)
            )
        if self.forecast_horizon <= timedelta(0):
            raise ValueError(
                f"forecast_horizon must be positive, not {self.forecast_horizon}"
            )


# Default settings for the named queries.
APRIL_2011 = Settings(
    run_time=datetime(2011, 4, 1),
    deny_units=("ZORVW-1",),
    allow_units=("ZAGG-01", "ZAGG-02", "ZAGG-03", "ZAGG-04"),
)
