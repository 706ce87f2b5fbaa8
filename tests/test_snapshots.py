"""Tests for parsing poll responses. The malformed response bodies are synthetic."""

import json

import pytest
from glidepath.schemas import VECTOR_FIELDS
from glidepath.sources.snapshots import (
    compute_vector_metrics,
    parse_snapshots,
    probe_coverage,
)
from tests.builders import (
    NAN,
    timestamp_at,
    epoch_seconds_at,
    response,
    make_snapshot_df,
    make_state_vector,
)
from tests.compare import collect_dicts, values

VALID_RESPONSE = json.dumps({"time": 1, "states": [make_state_vector()]})
MALFORMED_RESPONSES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    VALID_RESPONSE[:-1],
    VALID_RESPONSE + "x",
    VALID_RESPONSE.replace("]]", "],]"),
]
EMPTY_RESPONSES = [
    "{}",
    *(
        json.dumps({"states": states})
        for states in (None, [], 7, {}, "", json.dumps([make_state_vector()]))
    ),
]

# Elements of `states` that aren't state vectors.
INVALID_STATE_VECTORS = {
    "plain_table": [None, [], make_state_vector()[:16]],
    "mixed_elements": [17, "text", {"icao24": "abc123"}],
    "vector_in_a_string": [json.dumps(make_state_vector()), None, "["],
}


def parse(spark, *bodies) -> list[dict]:
    return collect_dicts(
        parse_snapshots(make_snapshot_df(spark, map(response, bodies))),
        "snapshot_id",
        "state_index",
    )


def test_vector_values_map_to_columns_by_position(spark):
    [row] = parse(spark, [make_state_vector() + ["surplus", 4]])
    assert [row[name] for name in VECTOR_FIELDS] == make_state_vector()
    assert (row["state_index"], row["poll_timestamp"], row["received_at"]) == (
        0,
        epoch_seconds_at(0),
        timestamp_at(1),
    )


def test_malformed_and_empty_responses_yield_no_reports(spark):
    assert parse(spark, *MALFORMED_RESPONSES, *EMPTY_RESPONSES) == []


@pytest.mark.parametrize(
    "strays", INVALID_STATE_VECTORS.values(), ids=INVALID_STATE_VECTORS
)
def test_state_index_counts_dropped_elements(spark, strays):
    rows = parse(
        spark,
        [
            make_state_vector(icao24="first"),
            *strays,
            make_state_vector(icao24=None, velocity=NAN),
        ],
    )
    actual = [(row["state_index"], row["icao24"], row["velocity"]) for row in rows]
    assert actual == [(0, "first", 100), (4, None, None)]


def test_type_mismatch_does_not_affect_other_fields(spark):
    [row] = parse(
        spark,
        [
            make_state_vector(
                velocity="n/a",
                latitude="-1.25",
                squawk=7700,
                on_ground=0,
                position_source=1.5,
            )
        ],
    )
    actual = [
        row[name]
        for name in (
            "velocity",
            "latitude",
            "squawk",
            "on_ground",
            "position_source",
            "icao24",
        )
    ]
    assert actual == [None, -1.25, "7700", None, None, "abc123"]


@pytest.mark.parametrize(
    "strays", INVALID_STATE_VECTORS.values(), ids=INVALID_STATE_VECTORS
)
def test_sensors_accepts_only_non_empty_arrays(spark, strays):
    valid_sensors = [[12, 7], [None], ["a,b", {"id": [1, 2]}], list(range(3000))]
    invalid_sensors = [[], None, 5, "5", "[1, 2]", {}]
    rows = parse(
        spark,
        *(
            [make_state_vector(sensors=sensors), *strays]
            for sensors in valid_sensors + invalid_sensors
        )
    )
    assert [row["sensors"] for row in rows] == [
        *map(json.dumps, valid_sensors),
        *[None] * len(invalid_sensors),
    ]


def test_vector_metrics_include_every_response(spark):
    mixed_states = [
        make_state_vector(),
        make_state_vector(icao24=""),
        make_state_vector(icao24=None),
        make_state_vector(icao24=" "),
        None,
        [None],
    ]
    metrics_df = compute_vector_metrics(
        make_snapshot_df(
            spark,
            map(response, [*MALFORMED_RESPONSES, *EMPTY_RESPONSES, [7], mixed_states]),
        )
    )
    columns = (
        "status",
        "vector_count",
        "dropped_count",
        "total_records",
        "unknown_keys",
        "ingested_at",
    )
    assert [row[1:] for row in values(metrics_df, "snapshot_id", *columns)] == [
        *[("unreadable", 0, 0, 0, 0, None)] * len(MALFORMED_RESPONSES),
        *[("empty", 0, 0, 0, 0, None)] * len(EMPTY_RESPONSES),
        ("empty", 1, 1, 0, 0, None),
        ("produced", 6, 2, 4, 2, timestamp_at(1)),
    ]


def test_coverage_probe_counts_in_bounds_aircraft_and_samples_first_three(spark):
    in_bounds = [
        make_state_vector(callsign=callsign)
        for callsign in ("\tTST1 ", None, "TST3", "TST4")
    ]
    out_of_bounds = [make_state_vector(latitude=1.0), make_state_vector(longitude=None)]
    coverage_df = probe_coverage(
        make_snapshot_df(
            spark, map(response, [out_of_bounds + in_bounds, out_of_bounds, "broken"])
        )
    )
    assert [
        row[1:]
        for row in values(
            coverage_df, "snapshot_id", "sample_rank", "aircraft_found", "callsign"
        )
    ] == [
        (1, 4, "TST1"),
        (2, 4, ""),
        (3, 4, "TST3"),
        (0, 0, None),
        (0, 0, None),
    ]
