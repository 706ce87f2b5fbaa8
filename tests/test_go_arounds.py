"""Test go-around detection on synthetic flights with known outcomes."""

from itertools import chain

import pytest

from glidepath.analytics.go_arounds import ApproachThresholds, find_go_arounds
from tests.builders import (
    MIDNIGHT_OFFSET,
    MINUTE,
    NAN,
    timestamp_at,
    place,
    make_report,
    make_staged_df,
)
from tests.compare import values

# Flight segments as (kilometres north, altitude), one point per minute. APPROACH ends at its lowest point.
APPROACH = [(20, 1100.0), (15, 750.0), (10, 450.0), (5, 200.0)]
CLIMB_OUT = [(0, 450.0), (-5, 800.0), (0, 1100.0), (10, 1100.0)]
DEPARTURE = [(30, 1800.0), (50, 2500.0), (70, 3200.0), (90, 3900.0)]
TOUCHDOWN = [(0, None)]


def make_flight_reports(
    icao24: str, path: list[tuple], start: int = MIDNIGHT_OFFSET - 4 * MINUTE, **fields
) -> list[dict]:
    points = (
        {
            "baro_altitude": altitude,
            "on_ground": (km, altitude) in TOUCHDOWN,
            **place(km),
        }
        for km, altitude in path
    )
    return [
        make_report(start + minute * MINUTE, icao24=icao24, **point, **fields)
        for minute, point in enumerate(points)
    ]


GO_AROUND_FLIGHTS = [
    make_flight_reports("circuit", APPROACH + CLIMB_OUT + APPROACH + TOUCHDOWN),
    make_flight_reports("diverts", APPROACH + CLIMB_OUT + DEPARTURE),
    make_flight_reports(
        "glitch", APPROACH + CLIMB_OUT + [(400, 1100.0)] + APPROACH + TOUCHDOWN
    ),
    make_flight_reports("lost", APPROACH + CLIMB_OUT)
    + make_flight_reports(
        "lost", APPROACH + TOUCHDOWN, start=MIDNIGHT_OFFSET + 60 * MINUTE
    ),
    make_flight_reports("twice", (APPROACH + CLIMB_OUT) * 2),
]
NORMAL_FLIGHTS = [
    make_flight_reports("lands", APPROACH + TOUCHDOWN),
    make_flight_reports("stops", APPROACH + TOUCHDOWN + CLIMB_OUT + DEPARTURE),
    make_flight_reports("leaves", CLIMB_OUT + DEPARTURE),
    make_flight_reports(
        "dips", TOUCHDOWN + [(2, 150.0), (6, -45.0), (10, 800.0)] + DEPARTURE
    ),
    make_flight_reports("wobbles", APPROACH + [(4, 699.0), (2, 100.0)] + TOUCHDOWN),
    make_flight_reports(
        "spikes", APPROACH + [(4, 9000.0), (3, NAN), (2, 100.0)] + TOUCHDOWN
    ),
    make_flight_reports("shared", APPROACH)
    + make_flight_reports("shared", CLIMB_OUT, start=MIDNIGHT_OFFSET, callsign="OTHER"),
]


def test_go_around_outcome_is_derived_from_same_track(spark):
    go_arounds_df = find_go_arounds(
        make_staged_df(spark, chain(*GO_AROUND_FLIGHTS, *NORMAL_FLIGHTS))
    )
    first_go_around_at = timestamp_at(MIDNIGHT_OFFSET - MINUTE)
    assert values(
        go_arounds_df,
        "icao24",
        "broken_off_at",
        "altitude_m",
        "outcome",
        "seconds_to_outcome",
    ) == [
        ("circuit", first_go_around_at, 200, "landed", 9 * MINUTE),
        ("diverts", first_go_around_at, 200, "diverted", 8 * MINUTE),
        ("glitch", first_go_around_at, 200, "landed", 10 * MINUTE),
        ("lost", first_go_around_at, 200, "lost", None),
        ("twice", first_go_around_at, 200, "went_around_again", 8 * MINUTE),
        ("twice", timestamp_at(MIDNIGHT_OFFSET + 7 * MINUTE), 200, "lost", None),
    ]


@pytest.mark.parametrize(("ceiling", "count"), [(200, 1), (199, 0)])
def test_final_approach_ceiling_is_inclusive(spark, ceiling, count):
    assert (
        find_go_arounds(
            make_staged_df(spark, GO_AROUND_FLIGHTS[0]),
            ApproachThresholds(final_ceiling_m=ceiling),
        ).count()
        == count
    )
