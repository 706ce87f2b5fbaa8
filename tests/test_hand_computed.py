"""Test aggregation edge cases on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from glidepath.analytics import aircraft, airspace, countries, holds, tracks, traffic
from glidepath.models.countries import country_distribution
from glidepath.models.holding import holding_events
from glidepath.models.hourly import hourly_traffic
from tests.builders import (
    DAY,
    HOUR,
    MIDNIGHT_OFFSET,
    MINUTE,
    timestamp_at,
    day,
    place,
    make_report,
    make_staged_df,
)
from tests.compare import values

WEEK = 7 * DAY


def make_fleet_reports(second: int, aircraft_count: int, **fields) -> list[dict]:
    prefix = fields.get("origin_country", "")
    return [
        make_report(second, icao24=f"{prefix}{i}", **fields)
        for i in range(aircraft_count)
    ]


def make_holding_reports(
    icao24: str, minutes: int, start: int = 0, **fields
) -> list[dict]:
    return [
        make_report(start + second, icao24=icao24, **fields)
        for second in (0, 30, minutes * MINUTE)
    ]


def collect_all_columns(df) -> list[tuple]:
    return values(df, *df.columns)


def test_weekly_profile_skips_empty_hours_and_selects_earliest_peak(spark):
    rows = [
        *make_fleet_reports(0, 1),
        *make_fleet_reports(WEEK, 4),
        *make_fleet_reports(3 * WEEK, 4),
        *make_fleet_reports(2 * HOUR, 7),
    ]
    assert collect_all_columns(
        traffic.compute_weekly_profile(hourly_traffic(make_staged_df(spark, rows)))
    ) == [
        (7, 12, "off_peak", 3, 3.0, 4, timestamp_at(WEEK), pytest.approx(0.75)),
        (7, 14, "evening_peak", 1, 7.0, 7, timestamp_at(2 * HOUR), pytest.approx(1.75)),
    ]


def test_gap_filled_series_uses_168_hour_lag(spark):
    rows = [
        *make_fleet_reports(0, 3),
        *make_fleet_reports(2 * HOUR, 6),
        *make_fleet_reports(169 * HOUR, 1),
    ]
    series = collect_all_columns(
        traffic.fill_missing_hours(hourly_traffic(make_staged_df(spark, rows)))
    )
    assert len(series) == 170
    assert [series[hour][1:] for hour in (0, 1, 2, 3, 167, 168, 169)] == [
        (True, 3, 3.0, None),
        (False, 0, 2.25, None),
        (True, 6, 1.8, None),
        (False, 0, 1.2, None),
        (False, 0, 0.2, None),
        (False, 0, 0.25, 3),
        (True, 1, pytest.approx(1 / 3), 0),
    ]


def test_subtotals_count_distinct_aircraft_across_months_and_countries(spark):
    rows = [
        make_report(0),
        make_report(DAY, origin_country=""),
        make_report(31 * DAY, **place(120)),
    ]
    rows += [
        make_report(1, origin_country=None),
        make_report(2, icao24="far", **place(120.01)),
    ]
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    assert collect_all_columns(
        countries.roll_up_by_month_and_country(make_staged_df(spark, rows))
    ) == [
        ("country", None, "", 1, 1, 1),
        ("country", None, "Kenya", 1, 2, 2),
        ("month", march, None, 1, 2, 2),
        ("month", april, None, 1, 1, 1),
        ("month_country", march, "", 1, 1, 1),
        ("month_country", march, "Kenya", 1, 1, 1),
        ("month_country", april, "Kenya", 1, 1, 1),
        ("total", None, None, 1, 3, 3),
    ]


def test_rank_changes_keep_top_ten_ties_and_compare_only_previous_calendar_day(spark):
    aircraft_by_country = dict.fromkeys("ABCDEFGHI", 3) | {"J": 2, "K": 2, "L": 1}
    rows = [
        row
        for country, count in aircraft_by_country.items()
        for row in make_fleet_reports(0, count, origin_country=country)
    ]
    rows += [
        *make_fleet_reports(DAY, 5, origin_country="L"),
        *make_fleet_reports(3 * DAY, 2, origin_country="L"),
    ]
    assert collect_all_columns(
        countries.compute_rank_changes(
            country_distribution(make_staged_df(spark, rows))
        )
    )[9:] == [
        (day(0), "J", 2, 10, None, None, 2),
        (day(0), "K", 2, 10, None, None, 2),
        (day(1), "L", 5, 1, 12, 11, 4),
        (day(3), "L", 2, 1, None, None, 2),
    ]


def test_aircraft_profile_breaks_callsign_ties_lexicographically(spark):
    rows = [
        *make_holding_reports("a", 7, callsign="kq1"),
        *make_holding_reports("a", 4, start=DAY, callsign="KQ1"),
    ]
    rows += [
        make_report(2 * DAY, icao24="a", callsign=" ", **place(5)),
        make_report(icao24="b", callsign=None, **place(300)),
    ]
    assert collect_all_columns(
        aircraft.profile_aircraft(make_staged_df(spark, rows))
    ) == [
        ("a", timestamp_at(0), timestamp_at(2 * DAY), 7, 3, 2, "KQ1", 5.0, 2, 11),
        ("b", timestamp_at(0), timestamp_at(0), 1, 1, 0, None, 300.0, 0, 0),
    ]


def test_grid_cells_round_towards_negative_infinity(spark):
    rows = [
        make_report(0, latitude=-0.01, longitude=0.25, baro_altitude=100.0),
        make_report(
            1, latitude=-0.25, longitude=0.25, baro_altitude=None, on_ground=True
        ),
    ]
    assert collect_all_columns(
        airspace.build_density_grid(make_staged_df(spark, rows))
    ) == [
        (4, -1, 1, 2, 1, 1, 100.0),
        (16, -4, 4, 1, 1, 1, None),
        (16, -1, 4, 1, 1, 0, 100.0),
        (64, -16, 16, 1, 1, 1, None),
        (64, -1, 16, 1, 1, 0, 100.0),
    ]


def test_outermost_ring_includes_exactly_120_km(spark):
    observations = [
        (120, 1000.0, 2.0),
        (110, 2000.0, -2.0),
        (115, 4000.0, None),
        (120.01, 9000.0, 0.0),
        (9.99, 50.0, 2.01),
    ]
    rows = [
        make_report(
            second,
            baro_altitude=altitude,
            vertical_rate=rate,
            velocity=None,
            **place(km),
        )
        for second, (km, altitude, rate) in enumerate(observations)
    ]
    assert collect_all_columns(
        airspace.compute_altitude_profile(make_staged_df(spark, rows))
    ) == [
        (0, "climbing", 1, 50.0, 50.0, 50.0, None),
        (110, "level", 3, pytest.approx(1200), 2000.0, pytest.approx(3600), None),
    ]


def test_leg_spans_at_most_600_seconds(spark):
    rows = [
        make_report(MIDNIGHT_OFFSET - 300),
        make_report(MIDNIGHT_OFFSET + 300, baro_altitude=3000.0, **place(50)),
    ]
    rows += [
        make_report(MIDNIGHT_OFFSET + 901),
        make_report(MIDNIGHT_OFFSET + 902, baro_altitude=None),
    ]
    assert collect_all_columns(
        tracks.compute_leg_metrics(make_staged_df(spark, rows))
    ) == [
        (
            "abc123",
            timestamp_at(MIDNIGHT_OFFSET - 300),
            timestamp_at(MIDNIGHT_OFFSET + 300),
            600,
            30.0,
            "low_altitude",
            "mid_altitude",
            1000.0,
        ),
        (
            "abc123",
            timestamp_at(MIDNIGHT_OFFSET + 901),
            timestamp_at(MIDNIGHT_OFFSET + 902),
            1,
            0.0,
            "low_altitude",
            "unknown",
            None,
        ),
    ]


def test_position_jump_requires_speed_above_400_metres_per_second(spark):
    rows = [
        make_report(10 * step, **place(km))
        for step, km in enumerate([0, 4, 8.001, 8.001, 20])
    ]
    jumps_df = tracks.find_position_jumps(
        tracks.compute_leg_metrics(make_staged_df(spark, rows))
    )
    assert collect_all_columns(jumps_df) == [
        ("abc123", day(0), 4, 2, 11.999, timestamp_at(20), 0.5)
    ]


def test_threshold_sweep_matches_holding_events_at_default_settings(spark):
    rows = [
        *make_holding_reports("plain", 5),
        *make_holding_reports("high", 6, baro_altitude=3000.0),
        *make_holding_reports("too high", 6, baro_altitude=4500.0),
    ]
    rows += [
        *make_holding_reports("fast", 7, velocity=220 / 1.94384),
        *make_holding_reports("far", 8, **place(60.01)),
    ]
    staged_df = make_staged_df(spark, rows)
    sweep_df = holds.sweep_thresholds(staged_df)
    assert sweep_df.count() == 32
    assert values(
        sweep_df.where("event_count > 0"),
        "ceiling_m",
        "speed_limit_knots",
        "radius_km",
        "total_minutes",
    ) == [
        (3000, 220, 60, 5),
        (3000, 220, 120, 5 + 8),
        (3000, 250, 60, 5 + 7),
        (
            3000,
            250,
            120,
            sum(values(holding_events(staged_df), "holding_duration_minutes")),
        ),
        (4500, 220, 60, 5 + 6),
        (4500, 220, 120, 5 + 6 + 8),
        (4500, 250, 60, 5 + 6 + 7),
        (4500, 250, 120, 5 + 6 + 7 + 8),
    ]


def test_delay_summary_interpolates_median_for_even_hold_count(spark):
    rows = [
        *make_holding_reports("a", 4),
        *make_holding_reports("a", 5, start=HOUR, callsign="OTHER"),
        *make_holding_reports("b", 20),
        *make_holding_reports("c", 60),
    ]
    rows += [make_report(icao24="passing"), make_report(DAY)]
    assert collect_all_columns(holds.summarise_delays(make_staged_df(spark, rows))) == [
        (day(0), 4, 3, 75.0, 1, 1, 1, 1, 89, 12.5),
        (day(1), 1, 0, 0.0, 0, 0, 0, 0, 0, None),
    ]
