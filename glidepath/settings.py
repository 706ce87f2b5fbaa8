"""Configuration for the airport, the monitored area and the model thresholds."""

import tomllib
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if self.south > self.north or self.west > self.east:
            raise ValueError(f"{self} is empty")


WORLD = Box(south=-90.0, north=90.0, west=-180.0, east=180.0)

# The bounding box used to poll the feed, and the smaller one used to probe receiver coverage.
MONITORED_BOX = Box(south=-2.5, north=1.5, west=35.5, east=38.5)
PROBE_BOX = Box(south=-2.5, north=0.5, west=35.8, east=38.5)


@dataclass(frozen=True)
class Settings:
    """Model parameters. Pass a custom instance to monitor a different airport."""

    # Airport location, and the radius within which traffic is attributed to it.
    airport_latitude: float = -1.319167
    airport_longitude: float = 36.9275
    radius_km: float = 120

    # Holding pattern detection thresholds, and the minimum number of reports per hold.
    holding_floor_m: float = 1000
    holding_ceiling_m: float = 4500
    holding_speed_limit_knots: float = 250
    holding_vertical_rate_limit: float = 2
    holding_bands: tuple[str, ...] = ("low_altitude", "approach_departure")
    min_holding_reports: int = 3

    # How long an aircraft stays on the live map, and the inactivity gaps that end a track and a hold.
    active_seconds: int = 600
    track_gap_seconds: int = 600
    hold_gap_seconds: int = 300

    # Allowed lateness for a report in the streaming jobs, measured from its poll time.
    replay_horizon_seconds: int = 24 * 3600

    @classmethod
    def from_toml(cls, path: Path) -> "Settings":
        """Load settings from a TOML file whose entries, such as `radius_km = 80`, override the defaults."""
        overrides = tomllib.loads(path.read_text(encoding="utf-8"))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULTS = Settings()
