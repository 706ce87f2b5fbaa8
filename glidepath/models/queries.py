"""Queries that compute each model from a capture's raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from glidepath.functions.utc import MINUTE
from glidepath.models import countries, holding, hourly, staging
from glidepath.sources.capture import CLOCK, Capture


def staged_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated reports with the derived columns shared by all models."""
    return staging.stage(Capture(spark, data_dir).raw())


def unit_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged reports in feet and knots, with a peak-hour flag."""
    return staging.to_aviation_units(staged_states(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic near the airport, with peak periods and a moving average."""
    return hourly.hourly_traffic(staged_states(spark, data_dir))


def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic by country of origin, ranked by aircraft count."""
    return countries.country_distribution(staged_states(spark, data_dir))


def holding_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slow, low reports near the airport, flagging those in level flight as holding."""
    return holding.find_holding_candidates(staged_states(spark, data_dir))


def holding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holding events per aircraft and day, classified by duration."""
    return holding.holding_events(staged_states(spark, data_dir))
