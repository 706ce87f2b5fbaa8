"""Traffic pattern analysis on the hourly table, which has 24 rows per day regardless of traffic volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.numbers import sum_or_zero
from glidepath.functions.utc import HOUR
from glidepath.operators.sequences import Sessionizer
from glidepath.storage.scratch import checkpoint

HOURS_PER_WEEK = 7 * 24


def _busiest_hour(hour_column: str, count_column: str) -> Column:
    """Aggregate to the hour with the highest aircraft count, breaking ties by earliest hour."""
    return F.min_by(hour_column, F.struct(-F.col(count_column), hour_column))


def compute_weekly_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute mean and peak aircraft counts by weekday and hour, with a load index relative to the overall mean."""
    profile_df = checkpoint(
        hourly_df.groupBy("day_of_week", "hour_utc", "traffic_period").agg(
            F.count("*").alias("hours_observed"),
            F.avg("unique_aircraft_count").alias("avg_aircraft"),
            F.max("unique_aircraft_count").alias("max_aircraft"),
            _busiest_hour("traffic_hour", "unique_aircraft_count").alias("peak_hour"),
            F.sum("unique_aircraft_count").alias("aircraft_hours"),
        )
    )
    overall_mean = profile_df.select(
        F.sum("aircraft_hours") / F.sum("hours_observed")
    ).scalar()
    return profile_df.withColumn(
        "load_index", F.col("avg_aircraft") / overall_mean
    ).drop("aircraft_hours")


def find_waves(hourly_df: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find traffic waves: at least `min_hours` consecutive hours with aircraft counts above their daily mean."""
    sessionizer = Sessionizer((), "second", HOUR)
    daily_mean = F.avg("unique_aircraft_count").over(
        Window.partitionBy("ingested_date")
    )
    busy_hours_df = hourly_df.withColumn(
        "is_busy", F.col("unique_aircraft_count") > daily_mean
    ).where("is_busy")
    partial_sessions_df = sessionizer.pieces(
        sessionizer.cut(
            busy_hours_df.withColumn("second", F.unix_seconds("traffic_hour"))
        ),
        F.count("*").alias("hours"),
        F.sum("unique_aircraft_count").alias("aircraft"),
        F.max("unique_aircraft_count").alias("most"),
        _busiest_hour("traffic_hour", "unique_aircraft_count").alias("busiest"),
    )
    waves_df = sessionizer.merge(
        sessionizer.link(partial_sessions_df),
        F.timestamp_seconds("run_start").alias("wave_start"),
        F.timestamp_seconds(F.max("piece_end") + HOUR).alias("wave_end"),
        F.sum("hours").alias("hour_count"),
        F.sum("aircraft").alias("aircraft_hours"),
        F.max("most").alias("peak_aircraft"),
        _busiest_hour("busiest", "most").alias("peak_hour"),
    )
    return waves_df.where(F.col("hour_count") >= min_hours)


def fill_missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Zero-fill gaps in the hourly series and add a centred five-hour moving average and a one-week lag.

    Each count is exploded to the six hours that depend on it, which avoids a global window sort.
    """
    counts_df = checkpoint(
        hourly_df.select(
            F.floor(F.unix_seconds("traffic_hour") / HOUR).alias("hour"),
            "unique_aircraft_count",
        )
    )
    min_hour, max_hour = counts_df.agg(
        F.coalesce(F.min("hour"), F.lit(0)), F.coalesce(F.max("hour"), F.lit(-1))
    ).first()
    hour = F.col("id")
    shift = F.col("shift")
    aircraft_count = F.col("unique_aircraft_count")
    exploded_df = counts_df.withColumn(
        "shift", F.explode(F.lit([-2, -1, 0, 1, 2, HOURS_PER_WEEK]))
    )
    window_size = (
        F.least(hour + 2, F.lit(max_hour)) - F.greatest(hour - 2, F.lit(min_hour)) + 1
    )
    week_ago_count = sum_or_zero(F.when(shift == HOURS_PER_WEEK, aircraft_count))
    return (
        hourly_df.sparkSession.range(min_hour, max_hour + 1)
        .join(exploded_df, hour == F.col("hour") + shift, "left")
        .groupBy(hour)
        .agg(
            F.timestamp_seconds(hour * HOUR).alias("traffic_hour"),
            (F.count_if(shift == 0) > 0).alias("has_data"),
            sum_or_zero(F.when(shift == 0, aircraft_count)).alias(
                "unique_aircraft_count"
            ),
            (sum_or_zero(F.when(shift <= 2, aircraft_count)) / window_size).alias(
                "centred_5h_avg"
            ),
            F.when(hour - HOURS_PER_WEEK >= min_hour, week_ago_count).alias(
                "week_ago_count"
            ),
        )
        .drop("id")
    )
