"""Forecast hourly aircraft counts from daily and weekly seasonality."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.storage.scratch import checkpoint

# Shrink each factor towards 1 by adding this many pseudo-observations at the mean hourly count.
_PRIOR_HOURS = 3
_FIT_ITERATIONS = 25


@dataclass(frozen=True)
class WeeklyPattern:
    """Multiplicative seasonal model: mean count * hour-of-day factor * day-of-week factor."""

    mean: float
    hour_factors: list[float]
    weekday_factors: list[float]

    @classmethod
    def fit(cls, hourly_df: DataFrame) -> "WeeklyPattern | None":
        """Fit both factors jointly as a Poisson model on at most 168 aggregated rows. Return None for empty input."""
        aircraft_totals, hours_observed = np.zeros((2, 7, 24))
        totals_df = hourly_df.groupBy("day_of_week", "hour_utc").agg(
            F.sum("unique_aircraft_count"), F.count("*")
        )
        for weekday, hour, total, count in totals_df.collect():
            aircraft_totals[weekday - 1, hour], hours_observed[weekday - 1, hour] = (
                total,
                count,
            )
        if not hours_observed.any():
            return None

        mean = aircraft_totals.sum() / hours_observed.sum()
        weekday_factors = np.ones(7)
        for _ in range(_FIT_ITERATIONS):
            hour_factors = (aircraft_totals.sum(axis=0) / mean + _PRIOR_HOURS) / (
                weekday_factors @ hours_observed + _PRIOR_HOURS
            )
            weekday_factors = (aircraft_totals.sum(axis=1) / mean + _PRIOR_HOURS) / (
                hours_observed @ hour_factors + _PRIOR_HOURS
            )
        return cls(float(mean), hour_factors.tolist(), weekday_factors.tolist())

    def predict(self, timestamp: Column | str) -> Column:
        """Predict the aircraft count for the hour containing a past or future timestamp."""
        hour_factor = F.get(
            F.lit(self.hour_factors), utc.hour_of(timestamp).cast("int")
        )
        weekday_factor = F.get(
            F.lit(self.weekday_factors), utc.weekday_of(timestamp).cast("int") - 1
        )
        return self.mean * hour_factor * weekday_factor


def backtest(hourly_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the hours before the cutoff and return actual, baseline and predicted counts for the rest."""
    counts_df = checkpoint(
        hourly_df.select(
            "traffic_hour", "day_of_week", "hour_utc", "unique_aircraft_count"
        )
    )
    is_before_cutoff = F.col("traffic_hour") < utc.timestamp_literal(cutoff)
    model = WeeklyPattern.fit(counts_df.where(is_before_cutoff))
    null_double = F.lit(None).cast("double")
    return counts_df.where(~is_before_cutoff & F.lit(model is not None)).select(
        "traffic_hour",
        F.col("unique_aircraft_count").alias("actual_aircraft"),
        (F.lit(model.mean) if model else null_double).alias("baseline_aircraft"),
        (model.predict("traffic_hour") if model else null_double).alias(
            "predicted_aircraft"
        ),
    )
