"""Aviation unit conversions and classification of altitudes, hours, holds and vertical rates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.numbers import round_half_away

FEET_PER_METRE = 3.28084
KNOTS_PER_METRE_PER_SECOND = 1.94384

# Exclusive upper bound per label: barometric altitude in metres, and hold duration in minutes.
AIRBORNE_BANDS = {
    "approach_departure": 300,
    "low_altitude": 3000,
    "mid_altitude": 7500,
    "cruise": None,
}
HOLD_CLASSES = {
    "brief_hold": 5,
    "standard_hold": 20,
    "extended_hold": 60,
    "significant_delay_proxy": None,
}

# Inclusive UTC hour range of each peak period.
PEAK_HOURS = {"morning_peak": (4, 10), "evening_peak": (14, 22)}

# Maximum absolute vertical rate, in m/s, that counts as level flight.
LEVEL_FLIGHT_RATE_THRESHOLD = 2

ALTITUDE_BANDS = ("ground", *AIRBORNE_BANDS, "unknown")
TRAFFIC_PERIODS = (*PEAK_HOURS, "off_peak")


def _bucketise(value: Column, upper_bounds: Mapping[str, float | None]) -> Column:
    """Return the first label whose upper bound exceeds the value. The last bucket is unbounded."""
    *bounded_labels, last_label = upper_bounds
    return F.coalesce(
        *(F.when(value < upper_bounds[label], label) for label in bounded_labels),
        F.lit(last_label)
    )


def feet(metres: Column) -> Column:
    """Convert metres to feet, rounded to the nearest foot."""
    return round_half_away(metres * FEET_PER_METRE)


def knots(metres_per_second: Column) -> Column:
    """Convert metres per second to knots, rounded to one decimal place."""
    return round_half_away(metres_per_second * KNOTS_PER_METRE_PER_SECOND, 1)


def altitude_band(on_ground: Column, altitude_m: Column) -> Column:
    """Return the `ALTITUDE_BANDS` label. `on_ground` takes precedence over altitude, and null is treated as false."""
    return (
        F.when(on_ground, "ground")
        .when(altitude_m.isNull(), "unknown")
        .otherwise(_bucketise(altitude_m, AIRBORNE_BANDS))
    )


def hold_class(minutes: Column) -> Column:
    """Return the `HOLD_CLASSES` label for a hold duration in minutes."""
    return _bucketise(minutes, HOLD_CLASSES)


def traffic_period(hour: Column) -> Column:
    """Return the `TRAFFIC_PERIODS` label for a UTC hour."""
    peak_labels = (
        F.when(hour.between(*hour_range), name)
        for name, hour_range in PEAK_HOURS.items()
    )
    return F.coalesce(*peak_labels, F.lit("off_peak"))


def is_peak_hour(hour: Column) -> Column:
    """Return whether a UTC hour falls in a peak period."""
    return hour.isin(
        [
            peak_hour
            for start, end in PEAK_HOURS.values()
            for peak_hour in range(start, end + 1)
        ]
    )


def vertical_trend(vertical_rate: Column) -> Column:
    """Classify a vertical rate as 'climbing', 'descending' or 'level'. A null rate is treated as level."""
    return (
        F.when(vertical_rate > LEVEL_FLIGHT_RATE_THRESHOLD, "climbing")
        .when(vertical_rate < -LEVEL_FLIGHT_RATE_THRESHOLD, "descending")
        .otherwise("level")
    )
