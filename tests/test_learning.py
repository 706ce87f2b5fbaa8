"""Tests for ML model accuracy on held-out data and detection of synthetic patterns."""

import math
import random

import numpy as np
import pytest

from glidepath.learning import queries
from glidepath.learning.altitude import impute_altitude
from glidepath.learning.forecast import backtest
from glidepath.learning.hold_risk import build_hold_examples, predict_holds
from glidepath.learning.outliers import compute_track_metrics, score_tracks
from glidepath.learning.routes import (
    OFF_ROUTE,
    fit_routes,
    summarise_routes,
    compute_track_shapes,
)
from glidepath.models.hourly import hourly_traffic
from glidepath.storage.scratch import checkpoint
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    NAN,
    timestamp_at,
    place,
    make_report,
    make_staged_df,
)
from tests.compare import collect_dicts, values


@pytest.fixture(scope="module")
def large_capture(captures) -> str:
    return str(captures / "sf0.1")


def make_approach_readings(bearing: float) -> list[dict]:
    """Return one reading per minute for a straight descent from 100 km out to the runway."""
    north = math.cos(math.radians(bearing))
    east = math.sin(math.radians(bearing))
    return [
        {
            **place(north * km, east * km),
            "baro_altitude": 1600.0 + 50 * km,
            "vertical_rate": -4.0,
            "on_ground": km == 0,
        }
        for km in range(100, -1, -5)
    ]


def insert_hold(readings: list[dict], minutes: int) -> list[dict]:
    return [
        *readings[:16],
        *[readings[16] | {"vertical_rate": 0.0}] * (minutes + 1),
        *readings[17:],
    ]


def make_flight_reports(icao24: str, start: int, readings: list[dict]) -> list[dict]:
    return [
        make_report(start + minute * MINUTE, icao24=icao24, **fields)
        for minute, fields in enumerate(readings)
    ]


def test_forecast_outperforms_mean_baseline_on_held_out_week(spark, large_capture):
    forecast_pdf = queries.hourly_traffic_forecast(spark, large_capture).toPandas()
    mae = (
        forecast_pdf[["predicted_aircraft", "baseline_aircraft"]]
        .sub(forecast_pdf.actual_aircraft, axis=0)
        .abs()
        .mean()
    )
    assert len(forecast_pdf) >= 100 and (forecast_pdf.predicted_aircraft >= 0).all()
    assert mae.predicted_aircraft <= 0.85 * mae.baseline_aircraft


def test_backtest_does_not_leak_held_out_data(spark):
    rows = [
        make_report(0),
        *(make_report(7 * DAY + HOUR, icao24=str(i)) for i in range(9)),
    ]
    hourly_df = hourly_traffic(make_staged_df(spark, rows))
    assert values(
        backtest(hourly_df, timestamp_at(DAY)), "actual_aircraft", "predicted_aircraft"
    ) == [(9, pytest.approx(1))]
    assert backtest(hourly_df, timestamp_at(0)).isEmpty()


def test_altitude_imputation_halves_baseline_error_on_held_out_week(spark, data_dir):
    imputed_pdf = queries.altitude_imputation(spark, data_dir).toPandas()
    test_pdf = imputed_pdf[imputed_pdf.row_role == "test"]
    median_errors = (
        test_pdf[["predicted_altitude", "geo_altitude"]]
        .sub(test_pdf.baro_altitude, axis=0)
        .abs()
        .median()
    )
    assert len(test_pdf) >= 100 and np.isfinite(imputed_pdf.predicted_altitude).all()
    assert median_errors.predicted_altitude <= median_errors.geo_altitude / 2


def test_altitude_model_ignores_outliers_and_held_out_rows(spark):
    train_rows = [
        make_report(
            n,
            geo_altitude=100.0 * n,
            baro_altitude=3e4 if n % 20 == 0 else 95.0 * n - 40,
        )
        for n in range(100)
    ]
    test_rows = [
        make_report(DAY + n, geo_altitude=1000.0, baro_altitude=0.0) for n in range(200)
    ]
    staged_df = make_staged_df(
        spark,
        [
            *train_rows,
            *test_rows,
            make_report(-1, geo_altitude=2000.0, baro_altitude=NAN),
        ],
    )
    [estimate] = values(
        impute_altitude(staged_df, timestamp_at(DAY)).where("row_role = 'fill'"),
        "predicted_altitude",
    )
    assert estimate == pytest.approx(1860, abs=10)
    assert set(
        values(impute_altitude(staged_df, timestamp_at(-DAY)), "predicted_altitude")
    ) == {None}


def test_hold_risk_model_meets_minimum_auc(spark, large_capture):
    flights_pdf = queries.hold_risk_model(spark, large_capture).toPandas()
    positive_scores, negative_scores = (
        flights_pdf.hold_probability[flights_pdf.held == label].to_numpy()
        for label in (True, False)
    )
    assert (
        min(len(positive_scores), len(negative_scores)) >= 80
        and flights_pdf.hold_probability.between(0, 1).all()
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.7


def test_hold_features_do_not_leak_data_after_first_report(spark):
    direct_df, holding_df = (
        build_hold_examples(
            make_staged_df(spark, make_flight_reports("a", 0, readings))
        )
        for readings in (
            make_approach_readings(0),
            insert_hold(make_approach_readings(0), minutes=5),
        )
    )
    [direct_example], [holding_example] = collect_dicts(direct_df), collect_dicts(
        holding_df
    )
    assert (direct_example["held"], holding_example["held"]) == (False, True)
    assert direct_example["features"] == holding_example["features"]
    assert values(
        predict_holds(holding_df, cutoff=timestamp_at(0)), "hold_probability"
    ) == [0.5]


def test_clustering_recovers_synthetic_routes_and_hold_durations(spark):
    rng = random.Random(1)
    flights = [
        *(
            insert_hold(make_approach_readings(rng.gauss(0, 2)), minutes=6)
            for _ in range(12)
        ),
        *(make_approach_readings(rng.gauss(120, 2)) for _ in range(8)),
        *(make_approach_readings(rng.gauss(240, 2))[::-1] for _ in range(6)),
        make_approach_readings(300),
    ]
    rows = [
        row
        for i, readings in enumerate(flights)
        for row in make_flight_reports(str(i), i * HOUR, readings)
    ]
    shapes_df = checkpoint(compute_track_shapes(make_staged_df(spark, rows)))
    routes = collect_dicts(
        summarise_routes(shapes_df, fit_routes(shapes_df)), "track_count"
    )

    actual = [
        (route["kind"], route["track_count"], route["avg_hold_minutes"])
        for route in routes
    ]
    assert actual == [
        ("arrival", 1, None),
        ("departure", 6, None),
        ("arrival", 8, None),
        ("arrival", 12, 6),
    ]
    assert routes[0]["route"] == OFF_ROUTE
    assert [round(route["outer_bearing_deg"], -1) % 360 for route in routes[1:]] == [
        240,
        120,
        0,
    ]


def test_most_real_tracks_cluster_into_few_routes(spark, data_dir):
    routes_pdf = queries.approach_route_clusters(spark, data_dir).toPandas()
    assert 4 <= len(routes_pdf) <= 20
    assert (
        routes_pdf.track_count[routes_pdf.route == OFF_ROUTE].sum()
        < routes_pdf.track_count.sum() / 4
    )


def test_injected_anomalies_are_detected_and_classified(spark):
    baseline = make_approach_readings(0)
    anomalies = {
        "go_around": baseline[:-1] + baseline[-3:-6:-1] + baseline[-4:],
        "diversion": baseline[:12] + baseline[10::-1] + baseline[1:],
        "position_jump": [*baseline[:5], baseline[5] | place(900), *baseline[6:]],
        "altitude_spike": [
            *baseline[:5],
            baseline[5] | {"baro_altitude": 3e4},
            *baseline[6:],
        ],
        "shared_address": [
            fields | {"callsign": f"TST{minute % 2}"}
            for minute, fields in enumerate(baseline)
        ],
    }
    flights = (
        anomalies
        | {"lone_report": baseline[:1]}
        | {str(i): make_approach_readings(5 * i) for i in range(60)}
    )
    rows = [
        row
        for name, readings in flights.items()
        for row in make_flight_reports(name, 0, readings)
    ]
    scored_df = score_tracks(compute_track_metrics(make_staged_df(spark, rows)))
    assert values(scored_df.where("is_unusual"), "icao24", "suspicion") == [
        (name, name) for name in sorted(anomalies)
    ]
    assert scored_df.count() == len(flights)


def test_anomaly_rate_is_low_on_real_tracks(spark, data_dir):
    tracks_pdf = queries.unusual_tracks(spark, data_dir).toPandas()
    assert np.isfinite(tracks_pdf.anomaly_score).all()
    assert 0 < tracks_pdf.is_unusual.mean() < 0.15
