"""Predict whether an aircraft will enter a holding pattern when it is first seen far from the airport."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.analytics.holds import HOLD_INPUT_COLUMNS, aggregate_holds_by_track
from glidepath.analytics.tracks import TRACK_KEY, build_track_points
from glidepath.functions import utc
from glidepath.functions.aviation import LEVEL_FLIGHT_RATE_THRESHOLD, is_peak_hour
from glidepath.functions.numbers import clamp, dot_product, nan_to_null
from glidepath.models.holding import is_holding
from glidepath.models.staging import bearing_from_airport, is_near_airport
from glidepath.settings import DEFAULTS, Settings
from glidepath.storage.scratch import checkpoint

MIN_START_DISTANCE_KM = 60
LONG_HOLD_MINUTES = 5

_TRAFFIC_WINDOW_SECONDS = 10 * utc.MINUTE


def _build_features(settings: Settings) -> Column:
    """Build the feature array for a track's first report: flight state, position, time of day and recent traffic."""
    vertical_rate = F.col("vertical_rate")
    bearing = bearing_from_airport(settings)
    time_of_day = F.pmod("poll_timestamp", utc.DAY) * (math.tau / utc.DAY)
    features = [
        vertical_rate < -LEVEL_FLIGHT_RATE_THRESHOLD,
        vertical_rate > LEVEL_FLIGHT_RATE_THRESHOLD,
        vertical_rate.isNull(),
        F.col("altitude_band") == "cruise",
        F.col("altitude_band") == "unknown",
        clamp(F.col("baro_altitude"), 0, 14_000),
        clamp(F.col("velocity_knots"), 0, 600),
        clamp(F.col("distance_km"), 0, 400),
        F.cos(F.radians("true_track") - bearing),
        F.sin(bearing),
        F.cos(bearing),
        is_peak_hour(utc.hour_of("polled_at_ts")),
        *(
            trig_fn(time_of_day * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (F.sin, F.cos)
        ),
        F.log1p("recent_reports"),
        F.try_divide("recent_holding", "recent_reports"),
    ]
    return F.array(
        *(
            F.coalesce(nan_to_null(feature.cast("double")), F.lit(0.0))
            for feature in features
        )
    )


def build_hold_examples(
    staged_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return `features` and the long-hold label `held` for tracks that start airborne and far from the airport.

    Traffic features come from the last ten-minute window that ended before the track began, which avoids
    look-ahead leakage.
    """
    points_df = build_track_points(staged_df, HOLD_INPUT_COLUMNS, settings)
    period = F.floor(F.col("poll_timestamp") / _TRAFFIC_WINDOW_SECONDS)
    recent_traffic_df = (
        points_df.where(is_near_airport(settings))
        .groupBy((period + 1).alias("period"))
        .agg(
            F.count("*").alias("recent_reports"),
            F.count_if(is_holding(settings)).alias("recent_holding"),
        )
    )
    has_long_hold = F.coalesce(F.col("longest_hold") >= LONG_HOLD_MINUTES, F.lit(False))
    return (
        points_df.where(
            (F.col("point_index") == 0)
            & ~F.col("on_ground")
            & (F.col("distance_km") > MIN_START_DISTANCE_KM)
        )
        .withColumn("period", period)
        .join(recent_traffic_df, "period", "left")
        .join(aggregate_holds_by_track(points_df, settings), list(TRACK_KEY), "left")
        .select(
            *TRACK_KEY,
            has_long_hold.alias("held"),
            _build_features(settings).alias("features"),
        )
    )


def predict_holds(examples_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on the examples before the cutoff and score the rest.

    If the training set does not contain both classes, every prediction falls back to the smoothed base rate.
    """
    examples_df = checkpoint(examples_df)
    is_before_cutoff = F.col("track_start") < utc.timestamp_literal(cutoff)
    train_df = examples_df.where(is_before_cutoff)
    positive_count, total_count = train_df.agg(F.count_if("held"), F.count("*")).first()
    probability = F.lit((positive_count + 1) / (total_count + 2))
    if 0 < positive_count < total_count:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
            train_df.select(
                array_to_vector("features"), F.col("held").cast("double")
            ).toDF("features", "label")
        )
        log_odds = (
            dot_product(F.col("features"), model.coefficients.toArray().tolist())
            + model.intercept
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return examples_df.where(~is_before_cutoff).select(
        *TRACK_KEY, "held", probability.alias("hold_probability")
    )
