"""Test close-approach thresholds and compare the spatial grid join with a brute-force pairwise search."""

import random
from itertools import combinations

from glidepath.analytics.separation import find_close_pairs, find_close_approaches
from tests.brute_force import great_circle_km
from tests.builders import (
    MIDNIGHT_OFFSET,
    timestamp_at,
    place,
    make_report,
    make_staged_df,
)
from tests.compare import values


def test_close_approach_spans_midnight_and_thresholds_are_exclusive(spark):
    # (poll time in seconds from midnight, km north of the first aircraft, metres above it)
    offsets = [
        (-100, 5.555, 299.4),
        (200, 1, 10),
        (260, 1, 20),
        (561, 2, -300.5),
        (562, 3, -299.5),
    ]
    offsets += [(2000, 5.556, 0), (3000, 0, 299.5)]
    rows = [
        make_report(MIDNIGHT_OFFSET + second, icao24="b", **place(0))
        for second, _, _ in offsets
    ]
    for second, north_km, vertical_m in offsets:
        rows.append(
            make_report(
                MIDNIGHT_OFFSET + second,
                icao24="B",
                baro_altitude=2000.0 + vertical_m,
                **place(north_km),
            )
        )
    rows += [
        make_report(MIDNIGHT_OFFSET + 200, icao24=str(flag), on_ground=flag, **place(0))
        for flag in (True, None)
    ]
    approaches_df = find_close_approaches(make_staged_df(spark, rows))
    assert values(approaches_df, *approaches_df.columns) == [
        (
            "B",
            "b",
            timestamp_at(MIDNIGHT_OFFSET - 100),
            timestamp_at(MIDNIGHT_OFFSET + 260),
            3,
            timestamp_at(MIDNIGHT_OFFSET + 200),
            1.0,
            10,
        ),
        (
            "B",
            "b",
            timestamp_at(MIDNIGHT_OFFSET + 562),
            timestamp_at(MIDNIGHT_OFFSET + 562),
            1,
            timestamp_at(MIDNIGHT_OFFSET + 562),
            3.0,
            299,
        ),
    ]


def test_close_pairs_match_brute_force_at_pole_and_antimeridian(spark):
    rng = random.Random(1)
    positions = [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(200)]
    positions += [
        (rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2) % 360 - 180) for _ in range(200)
    ]
    aircraft = [
        (f"{i:03d}", *position, float(rng.randrange(1400, 2200)))
        for i, position in enumerate(positions)
    ]
    rows = [
        make_report(icao24=address, latitude=lat, longitude=lon, baro_altitude=alt)
        for address, lat, lon, alt in aircraft
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(aircraft, 2)
        if abs(a[3] - b[3]) < 300
        and round(great_circle_km(*a[1:3], *b[1:3]), 3) < 5.556
    ]
    assert len(expected) > 500
    assert (
        values(
            find_close_pairs(make_staged_df(spark, rows), 5.556, 300),
            "icao24_a",
            "icao24_b",
        )
        == expected
    )
