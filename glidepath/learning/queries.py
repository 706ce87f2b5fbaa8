"""Queries that fit ML models on a capture's raw table. Predictive models are evaluated on its last week."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from glidepath.learning import altitude, forecast, hold_risk, outliers, routes
from glidepath.models.queries import hourly_traffic, staged_states
from glidepath.sources.capture import HOLD_OUT_FROM
from glidepath.storage.scratch import checkpoint


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return the forecast, actual and mean-baseline aircraft counts for each held-out hour."""
    return forecast.backtest(hourly_traffic(spark, data_dir), cutoff)


def altitude_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Impute barometric altitude so that reports without an altitude band can be assigned one."""
    return altitude.impute_altitude(staged_states(spark, data_dir), cutoff)


def hold_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the probability of holding at least five minutes for held-out tracks starting far from the airport."""
    return hold_risk.predict_holds(
        hold_risk.build_hold_examples(staged_states(spark, data_dir)), cutoff
    )


def approach_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracks into arrival and departure routes and return traffic and holding statistics per route."""
    shapes_df = checkpoint(routes.compute_track_shapes(staged_states(spark, data_dir)))
    return routes.summarise_routes(shapes_df, routes.fit_routes(shapes_df))


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track with its anomaly score and, if it is flagged, the suspected cause."""
    return outliers.score_tracks(
        outliers.compute_track_metrics(staged_states(spark, data_dir))
    )
