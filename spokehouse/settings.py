"""Business thresholds and the run schedule."""

import tomllib
from dataclasses import dataclass, fields
from datetime import date, datetime
from pathlib import Path
from typing import Self

from spokehouse.functions.times import as_utc, epoch_seconds
from spokehouse.sources.versions import WriteId


@dataclass(frozen=True)
class Thresholds:
    """Thresholds used by the business rules.

    Some measures intentionally have two thresholds. Validation warns at 60 km/h while the fact table flags only
    at 80, and the fleet health limits for battery and mileage are much stricter than the validation limits.
    """

    # Validation
    low_battery_pct: float = 15
    high_usage_km: float = 50_000
    service_interval_days: int = 180
    oldest_child_age: int = 10
    ultra_short_sec: int = 60
    unrealistic_speed_kmh: float = 60
    # Anomaly flags on the fact table
    flagged_speed_kmh: float = 80
    motionless_sec: int = 300
    # Fleet health
    healthy_battery_pct: float = 25
    healthy_odometer_km: float = 8_000
    # Engagement
    active_days: int = 30
    # Risk rules
    short_trip_sec: int = 120
    repeat_window_sec: int = 24 * 3600
    gps_mismatch_km: float = 1
    geofence_m: float = 200
    shared_handset_accounts: int = 3
    rider_travel_kmh: float = 120

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load thresholds from a TOML file whose ``name = number`` entries override the defaults."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        allowed_types = {field.name: (int, field.type) for field in fields(cls)}
        if invalid := [
            name
            for name, value in overrides.items()
            if type(value) not in allowed_types.get(name, ())
        ]:
            raise ValueError(
                f"{path}: unknown thresholds, or values of the wrong kind: {', '.join(invalid)}"
            )
        return cls(**overrides)


@dataclass(frozen=True)
class Run:
    """One execution of a scheduled job. Naive datetimes are treated as UTC throughout the project.

    ``at`` identifies the run and is recorded on its output. ``as_of`` is the reference time for ages
    and service intervals. ``loaded_before`` excludes raw rows loaded at or after that time,
    which makes a past run reproducible.
    """

    at: datetime
    as_of: datetime
    loaded_before: datetime | None = None

    @property
    def day(self) -> date:
        return as_utc(self.at).date()

    @property
    def write_id(self) -> WriteId:
        """The idempotency key that lets a table skip this run's write on a rerun."""
        return WriteId("run", epoch_seconds(self.at))


DEFAULT_THRESHOLDS = Thresholds()

# The named queries report on the closed year 2025.
YEAR_START = datetime(2025, 1, 1)
YEAR_END = datetime(2026, 1, 1)
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 12, 31)

# Runs that backfill that year's history. The year-end run has no load cutoff, so it includes late-arriving data.
APRIL_RUN, JULY_RUN, OCTOBER_RUN = (
    Run(
        at=datetime(2025, month, 1),
        as_of=YEAR_END,
        loaded_before=datetime(2025, month, 1),
    )
    for month in (4, 7, 10)
)
YEAR_END_RUN = Run(at=YEAR_END, as_of=YEAR_END)
QUARTERLY_RUNS = (APRIL_RUN, JULY_RUN, OCTOBER_RUN, YEAR_END_RUN)
HALF_YEARLY_RUNS = (JULY_RUN, YEAR_END_RUN)
