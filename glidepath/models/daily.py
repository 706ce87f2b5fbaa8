"""The three date-partitioned result tables, derived from a single pass over the staged reports."""

from pyspark.sql import DataFrame

from glidepath.functions import utc
from glidepath.models import COUNTRIES, HOLDING, HOURLY
from glidepath.models.countries import distribution_from_totals
from glidepath.models.holding import EVENT_KEY, events_from_totals, is_holding
from glidepath.models.hourly import metrics_from_totals, with_moving_average
from glidepath.models.totals import compute_nearby_totals
from glidepath.settings import DEFAULTS, Settings


def compute_daily_totals(
    staged: DataFrame, settings: Settings = DEFAULTS, by_poll: bool = False
) -> DataFrame:
    """Pre-aggregate the inputs of the three daily tables to about one row per flight and hour.

    Jobs persist these totals instead of the reports. With `by_poll`, they are also grouped by `poll_hour`,
    so the totals for a subset of polls can be replaced independently.
    """
    derived_columns = {"is_holding": is_holding(settings)}
    if by_poll:
        derived_columns["poll_hour"] = utc.epoch_hour("polled_at_ts")
    return compute_nearby_totals(
        staged.withColumns(derived_columns),
        ("traffic_hour", *EVENT_KEY, *derived_columns),
        settings,
    )


def build_daily_models(
    totals: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Return the three daily tables, keyed by name.

    Each table reads `totals`, the output of `compute_daily_totals`, so it should be materialised first.
    """
    return {
        HOURLY: with_moving_average(metrics_from_totals(totals)),
        COUNTRIES: distribution_from_totals(totals),
        HOLDING: events_from_totals(totals.where("is_holding"), settings),
    }
