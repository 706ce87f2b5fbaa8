"""Test analytics on synthetic flights with known results, and analytics that cannot be expressed in SQL."""

from itertools import chain

import pytest

from glidepath.analytics import (
    airspace,
    arrivals,
    congestion,
    estimates,
    holds,
    movements,
    queries,
    tracks,
    traffic,
)
from glidepath.definitions import load_definition
from glidepath.models.hourly import hourly_traffic
from tests.builders import (
    DAY,
    HOUR,
    MIDNIGHT_OFFSET,
    MINUTE,
    timestamp_at,
    day,
    place,
    make_raw_df,
    make_report,
    make_staged_df,
)
from tests.compare import run_sql_on_capture, values


@pytest.fixture(scope="module")
def sample(data_dir) -> list[dict]:
    """Return the staged rows of the sample capture, computed without Spark."""
    return run_sql_on_capture(load_definition("staged_states"), data_dir).to_pylist()


def make_holding_reports(icao24: str, start: int, minutes: int, **fields) -> list[dict]:
    return [
        make_report(start + minute * MINUTE, icao24=icao24, **fields)
        for minute in range(minutes + 1)
    ]


def test_track_spans_midnight_and_splits_on_reporting_gap(spark):
    rows = [
        make_report(MIDNIGHT_OFFSET - 600, callsign=None, on_ground=None, **place(30)),
        make_report(MIDNIGHT_OFFSET, callsign="FIRST", **place(10)),
        make_report(
            MIDNIGHT_OFFSET + 60, callsign="SECOND", on_ground=True, **place(0)
        ),
        make_report(MIDNIGHT_OFFSET + 661, on_ground=True, **place(0)),
    ]
    summary_df = tracks.summarise_tracks(make_staged_df(spark, rows))
    assert values(
        summary_df, "track_start", "point_count", "callsign", "kind", "length_km"
    ) == [
        (timestamp_at(MIDNIGHT_OFFSET - 600), 3, "FIRST", "arrival", pytest.approx(30)),
        (timestamp_at(MIDNIGHT_OFFSET + 661), 1, "TST100", "ground", 0),
    ]


def test_turnaround_pairs_landing_with_next_movement_only(spark):
    def make_movement_reports(second: int, is_landing: bool) -> list[dict]:
        return [
            make_report(second - 60, on_ground=not is_landing, **place(1)),
            make_report(second, on_ground=is_landing, **place(1)),
        ]

    schedule = [
        (0, True),
        (HOUR, True),
        (HOUR + DAY, False),
        (2 * DAY, True),
        (3 * DAY + 1, False),
    ]
    movements_df = movements.detect_movements(
        make_staged_df(
            spark, [row for event in schedule for row in make_movement_reports(*event)]
        )
    )
    assert values(
        movements.pair_turnarounds(movements_df), "landed_at", "ground_minutes"
    ) == [
        (timestamp_at(0), None),
        (timestamp_at(HOUR), 24 * 60),
        (timestamp_at(2 * DAY), None),
    ]


def make_arrival_reports(
    icao24: str,
    minutes: int,
    side: int = 1,
    from_km: int = 80,
    crossing_seconds: int = 60,
) -> list[dict]:
    """Build reports for a track that is 70 km out at midnight and lands `minutes` minutes later."""
    landing_second = MIDNIGHT_OFFSET + minutes * MINUTE
    holding_points = [
        (second, 30)
        for second in range(MIDNIGHT_OFFSET + 300, landing_second - 60, 300)
    ]
    path = [
        (MIDNIGHT_OFFSET - crossing_seconds, from_km),
        (MIDNIGHT_OFFSET, 70),
        *holding_points,
        (landing_second - 60, 3),
        (landing_second, 0),
    ]
    return [
        make_report(second, icao24=icao24, on_ground=km == 0, **place(side * km))
        for second, km in path
    ]


def test_extra_time_is_relative_to_entry_sector_baseline(spark):
    flights = [
        make_arrival_reports("a", 10),
        make_arrival_reports("b", 10),
        make_arrival_reports("held", 35),
        make_arrival_reports("south", 20, side=-1),
    ]
    position_jump = [
        make_report(MIDNIGHT_OFFSET + 60, icao24="held", **place(4000)),
        make_report(MIDNIGHT_OFFSET + 120, icao24="held"),
    ]
    arrivals_df = arrivals.compute_arrival_times(
        make_staged_df(
            spark,
            chain(
                *flights, make_arrival_reports("unseen", 10, from_km=74), position_jump
            ),
        )
    )
    assert values(
        arrivals.with_extra_time(arrivals_df), "icao24", "entry_sector", "extra_seconds"
    ) == [
        ("a", "N", 0),
        ("b", "N", 0),
        ("held", "N", 25 * MINUTE),
        ("south", "S", 0),
        ("unseen", None, None),
    ]


def test_every_landing_has_uncapped_transit_time_or_untimed_reason(spark):
    flights = [
        make_arrival_reports("long", 190),
        make_arrival_reports("days", 3000),
        make_arrival_reports("gap", 10, crossing_seconds=360),
    ]
    interrupted_track = [
        row
        for row in make_arrival_reports("lost", 60)
        if row["ingested_at"] <= timestamp_at(MIDNIGHT_OFFSET) or row["on_ground"]
    ]
    interrupted_track.append(make_report(MIDNIGHT_OFFSET + HOUR - 60, icao24="lost"))
    rows = chain(
        *flights, make_arrival_reports("circuit", 10, from_km=0), interrupted_track
    )
    assert values(
        arrivals.compute_arrival_times(make_staged_df(spark, rows)),
        "icao24",
        "transit_seconds",
        "untimed_reason",
    ) == [
        ("circuit", None, "local_flight"),
        ("days", 3000 * MINUTE, None),
        ("gap", 10 * MINUTE, None),
        ("long", 190 * MINUTE, None),
        ("lost", None, "first_seen_inside"),
    ]


def test_orbits_are_counted_across_midnight_and_missing_headings(spark):
    headings = [
        None if minute == 5 else float(-80 * minute % 360) for minute in range(11)
    ]
    rows = [
        make_report(MIDNIGHT_OFFSET + (minute - 5) * MINUTE, true_track=heading)
        for minute, heading in enumerate(headings)
    ]
    sessions_df = holds.build_holding_sessions(make_staged_df(spark, rows))
    assert values(sessions_df, "duration_minutes", "net_turn_deg", "orbits") == [
        (10, -800, 2)
    ]


def test_overlapping_holds_share_stack_and_merge_into_episode(spark):
    rows = [
        *make_holding_reports("a", HOUR - 600, 20, **place(20)),
        *make_holding_reports("b", HOUR + 600, 10, baro_altitude=2149.0, **place(34)),
        *make_holding_reports("c", HOUR + 900, 10, baro_altitude=2299.0, **place(48)),
        *make_holding_reports("far", HOUR, 5, **place(90)),
    ]
    staged_df = make_staged_df(spark, rows)
    sessions_df = holds.build_holding_sessions(staged_df)
    stack_metrics = values(
        congestion.compute_stack_metrics(sessions_df),
        "icao24",
        "neighbour_count",
        "ahead_count",
        "same_level_count",
    )
    assert stack_metrics == [
        ("a", 1, 0, 1),
        ("b", 2, 1, 1),
        ("c", 1, 1, 0),
        ("far", 0, 0, 0),
    ]
    assert values(
        congestion.find_episodes(sessions_df), "first_icao24", "total_hold_minutes"
    ) == [("a", 40), ("far", 5)]
    hourly_df = congestion.aggregate_holding_by_hour(staged_df)
    assert values(hourly_df, "session_count", "hold_seconds", "max_concurrent") == [
        (1, 600, 1),
        (4, 2100, 2),
    ]


def test_diagonally_adjacent_dense_cells_form_one_zone(spark):
    cell_counts = {
        (-80, 2370): 3,
        (-81, 2371): 3,
        (-80, 2372): 4,
        (-80, 2373): 2,
        (-80, 2374): 3,
    }
    positions = [
        cell for cell, report_count in cell_counts.items() for _ in range(report_count)
    ]
    rows = [
        make_report(second, latitude=y / 64, longitude=x / 64)
        for second, (y, x) in enumerate(positions)
    ]
    zones_df = airspace.find_holding_zones(make_staged_df(spark, rows))
    assert values(zones_df, "zone_y", "zone_x", "zone_observations") == [
        (-81, 2371, 10)
    ] * 3 + [(-80, 2374, 3)]


def test_traffic_wave_spans_midnight_but_not_missing_hour(spark):
    aircraft_by_hour = {0: 1, 1: 1, 9: 4, 11: 5, 12: 5, 13: 4, 14: 1}
    rows = [
        make_report(hour * HOUR, icao24=str(i))
        for hour, count in aircraft_by_hour.items()
        for i in range(count)
    ]
    waves_df = traffic.find_waves(hourly_traffic(make_staged_df(spark, rows)))
    assert values(waves_df, *waves_df.columns) == [
        (
            timestamp_at(11 * HOUR),
            timestamp_at(14 * HOUR),
            3,
            14,
            5,
            timestamp_at(11 * HOUR),
        )
    ]


def test_rolling_sketches_count_empty_address_and_exclude_days_outside_window(spark):
    rows = [
        make_report(0, icao24=""),
        make_report(6 * DAY),
        make_report(7 * DAY),
        make_report(7 * DAY, icao24="ABC123"),
    ]
    rolling_df = estimates.estimate_rolling_unique_aircraft(
        estimates.build_daily_sketches(make_staged_df(spark, rows))
    )
    assert values(rolling_df, *rolling_df.columns) == [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 1, 2, 2),
        (day(7), 2, 2, 2, 3),
    ]


def test_frequent_address_threshold_is_half_percent_inclusive(spark):
    addresses = [""] * 2 + ["000001"] * 397 + ["rare"] + [None] * 50
    frequent_df = estimates.find_frequent_addresses(
        make_raw_df(spark, [make_report(icao24=address) for address in addresses])
    )
    assert values(frequent_df, *frequent_df.columns) == [
        ("", 2, 400),
        ("000001", 397, 400),
    ]
