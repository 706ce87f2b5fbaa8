"""Unit tests for the staging rules and the four output tables."""

from dataclasses import replace

import pytest

from glidepath.models import COUNTRIES, HOLDING, HOURLY
from glidepath.models.countries import country_distribution
from glidepath.models.daily import build_daily_models, compute_daily_totals
from glidepath.models.holding import find_holding_candidates, holding_events
from glidepath.models.hourly import hourly_traffic
from glidepath.models.staging import stage
from glidepath.settings import DEFAULTS
from tests.builders import (
    DAY,
    HOUR,
    MIDNIGHT_OFFSET,
    NAN,
    timestamp_at,
    day,
    make_messy_reports,
    place,
    make_raw_df,
    make_report,
    make_staged_df,
)
from tests.compare import assert_same_rows, collect_dicts, values


class TestStaging:
    def test_requires_address_timestamp_and_valid_position(self, spark):
        valid_rows = [
            make_report(0, icao24=""),
            make_report(1, latitude=90.0, longitude=-180.0),
        ]
        invalid_fields = [
            {"icao24": None},
            {"ingested_at": None},
            {"latitude": 90.1},
            {"longitude": None},
            {"longitude": NAN},
        ]
        staged_df = make_staged_df(
            spark,
            valid_rows
            + [
                make_report(second, **fields)
                for second, fields in enumerate(invalid_fields, 2)
            ],
        )
        assert values(staged_df, "source_offset") == [
            row["source_offset"] for row in valid_rows
        ]

    def test_deduplication_keeps_latest_valid_row_then_highest_offset(self, spark):
        duplicates = [
            make_report(sent=5, source_offset=9),
            make_report(sent=MIDNIGHT_OFFSET, source_offset=2),
            *[make_report(sent=MIDNIGHT_OFFSET, source_offset=3)] * 2,
            make_report(sent=DAY, source_offset=10, latitude=None),
        ]
        assert values(
            make_staged_df(spark, duplicates), "source_offset", "ingested_date"
        ) == [(3, day(1))]

    def test_deduplicates_null_poll_timestamps_by_exact_address(self, spark):
        addresses = ["abc123", "abc123", "ABC123", "abc123 "]
        rows = [
            make_report(second, icao24=address, poll_timestamp=None)
            for second, address in enumerate(addresses)
        ]
        assert values(make_staged_df(spark, rows), "ingested_at") == [
            timestamp_at(1),
            timestamp_at(2),
            timestamp_at(3),
        ]

    def test_cleans_values_before_deriving_columns(self, spark):
        dirty_row = make_report(
            callsign="\t \u00a0",
            origin_country="\u2003Kenya ",
            baro_altitude=NAN,
            velocity=NAN,
        )
        expected = {
            "callsign": "",
            "callsign_clean": None,
            "origin_country": "Kenya",
            "baro_altitude": None,
            "altitude_band": "unknown",
            "velocity_knots": None,
            "distance_km": 20.0,
            "polled_at_ts": timestamp_at(0),
            "hour_utc": 12,
            "day_of_week": 7,
        }
        assert collect_dicts(make_staged_df(spark, [dirty_row]).select(*expected)) == [
            expected
        ]

    def test_output_is_independent_of_row_order_and_duplicates(self, spark):
        rows = make_messy_reports(seed=1)
        assert_same_rows(
            stage(make_raw_df(spark, rows[::-1] + rows).repartition(5)),
            make_staged_df(spark, rows),
        )

    def test_measures_distance_from_configured_airport(self, spark):
        settings = replace(DEFAULTS, airport_latitude=50.0, airport_longitude=8.5)
        staged_df = stage(
            make_raw_df(spark, [make_report(latitude=51.0, longitude=8.5)]), settings
        )
        assert values(staged_df, "distance_km") == [111.2]


class TestHourlyTraffic:
    def test_computes_hourly_metrics(self, spark):
        rows = [
            make_report(
                0,
                icao24="a",
                on_ground=True,
                baro_altitude=None,
                velocity=None,
                **place(1)
            ),
            make_report(
                60, icao24="a", baro_altitude=100.1, origin_country="", **place(2)
            ),
            make_report(
                3599,
                icao24="b",
                on_ground=None,
                baro_altitude=9000.0,
                origin_country=None,
                **place(120.004)
            ),
            make_report(0, icao24="c", **place(120.006)),
        ]
        assert collect_dicts(hourly_traffic(make_staged_df(spark, rows))) == [
            {
                "traffic_hour": timestamp_at(0),
                "ingested_date": day(0),
                "hour_utc": 12,
                "day_of_week": 7,
                "unique_aircraft_count": 2,
                "total_observations": 3,
                "ground_aircraft_count": 1,
                "airborne_aircraft_count": 1,
                "avg_baro_altitude_m": 4550.1,
                "avg_velocity_knots": 194.4,
                "avg_distance_km": 41.0,
                "min_distance_km": 1.0,
                "unique_countries_count": 2,
                "pct_approach_departure": 33.3,
                "pct_cruise": 33.3,
                "pct_ground": 33.3,
                "traffic_period": "off_peak",
                "rolling_5h_avg_aircraft": 2.0,
            }
        ]

    def test_rolling_average_uses_row_window_partitioned_by_weekday(self, spark):
        aircraft_counts = {0: 1, 5 * HOUR: 2, DAY: 9, 7 * DAY: 3, 21 * DAY: 7}
        rows = [
            make_report(second, icao24=str(i))
            for second, count in aircraft_counts.items()
            for i in range(count)
        ]
        hourly_rows = collect_dicts(
            hourly_traffic(make_staged_df(spark, rows)), "traffic_hour"
        )
        assert [row["rolling_5h_avg_aircraft"] for row in hourly_rows] == [
            2.0,
            3.25,
            9.0,
            3.25,
            4.0,
        ]


def test_tied_countries_share_a_rank_and_leave_a_gap(spark):
    countries = ["Kenya", " Kenya", "Uganda", "Uganda", "", "KENYA", None]
    rows = [
        make_report(icao24=str(i), origin_country=country)
        for i, country in enumerate(countries)
    ]
    distribution_df = country_distribution(make_staged_df(spark, rows))
    assert values(
        distribution_df,
        "origin_country",
        "country_rank_by_aircraft",
        "pct_of_daily_traffic",
    ) == [
        ("", 3, 16.67),
        ("KENYA", 3, 16.67),
        ("Kenya", 1, 33.33),
        ("Uganda", 1, 33.33),
    ]


class TestHolding:
    def test_filters_and_flags_candidates_at_thresholds(self, spark):
        flagged = [
            {"baro_altitude": 1000.0},
            {"velocity": None},
            {"velocity": 128.58},
            {"vertical_rate": None},
        ]
        unflagged = [
            {"baro_altitude": 3000.0},
            {"baro_altitude": 4500.0},
            {"vertical_rate": -2.0},
        ]
        excluded = [
            {"baro_altitude": 999.9},
            {"baro_altitude": 4500.1},
            {"on_ground": None},
            {"velocity": 128.59},
        ]
        rows = [
            make_report(second, **fields)
            for second, fields in enumerate(flagged + unflagged + excluded)
        ]
        candidates = collect_dicts(
            find_holding_candidates(make_staged_df(spark, rows)), "ingested_at"
        )
        assert [row["is_holding_candidate"] for row in candidates] == [True] * len(
            flagged
        ) + [False] * len(unflagged)

    def test_event_requires_three_same_day_reports_and_counts_whole_minutes(
        self, spark
    ):
        send_times = {
            "short": [0.5, 60, 300.4],
            "apart": [0, 60, 5 * HOUR],
            "few": [0, 60],
            "split": [
                MIDNIGHT_OFFSET - 60,
                MIDNIGHT_OFFSET - 1,
                MIDNIGHT_OFFSET,
                MIDNIGHT_OFFSET + 60,
            ],
        }
        rows = [
            make_report(int(sent_at), sent_at, icao24=name, callsign=None)
            for name in send_times
            for sent_at in send_times[name]
        ]
        events_df = holding_events(make_staged_df(spark, rows))
        assert values(
            events_df,
            "icao24",
            "callsign_clean",
            "holding_duration_minutes",
            "hold_classification",
        ) == [
            ("apart", None, 300, "significant_delay_proxy"),
            ("short", None, 4, "brief_hold"),
        ]

    def test_additional_altitude_band_includes_higher_holds(self, spark):
        staged_df = make_staged_df(
            spark, [make_report(second, baro_altitude=4000.0) for second in range(3)]
        )
        settings = replace(
            DEFAULTS, holding_bands=(*DEFAULTS.holding_bands, "mid_altitude")
        )
        assert (
            holding_events(staged_df).count(),
            holding_events(staged_df, settings).count(),
        ) == (0, 1)


def test_models_from_daily_totals_match_models_from_staged_reports(spark):
    staged_df = make_staged_df(spark, make_messy_reports(seed=3))
    daily_models = build_daily_models(compute_daily_totals(staged_df))
    for name, model in {
        HOURLY: hourly_traffic,
        COUNTRIES: country_distribution,
        HOLDING: holding_events,
    }.items():
        assert_same_rows(daily_models[name], model(staged_df))
