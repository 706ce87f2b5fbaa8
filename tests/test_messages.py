"""Tests for message encoding and decoding. The malformed payloads are synthetic."""

import json

import pytest
from glidepath.schemas import REPORT_FIELDS
from glidepath.sources.logs import from_records, to_records
from glidepath.sources.messages import (
    count_coercion_losses,
    decode_messages,
    encode_messages,
    get_valid_reports,
)
from glidepath.sources.snapshots import parse_snapshots
from tests.builders import (
    NOON,
    make_df,
    make_message_df,
    response,
    make_snapshot_df,
    text_message,
    make_state_vector,
)
from tests.compare import assert_same_rows, collect_dicts, values

INGESTED_AT_JSON = '"ingested_at": "2025-03-01T12:00:00Z"'


def decode(spark, payloads) -> list[dict]:
    return collect_dicts(
        decode_messages(make_message_df(spark, map(text_message, payloads))),
        "source_offset",
    )


def test_decode_requires_exactly_one_valid_json_object(spark):
    valid_json = f'{{"icao24": "abc123", {INGESTED_AT_JSON}}}'
    invalid_payloads = [
        None,
        "",
        "  ",
        "null",
        "17",
        '"text"',
        "<html></html>",
        valid_json[:-1],
        valid_json + " x",
        valid_json + ",",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json + ', {"_checksum": 0}]}',
        valid_json.replace('"', "'"),
        valid_json.replace("}", ",}"),
        valid_json.replace("abc", r"a\qc"),
        valid_json.replace('"abc123"', "[1, 2,]"),
        valid_json.replace('"abc123"', "007"),
    ]
    for row in decode(spark, invalid_payloads):
        assert (row["status"], row["icao24"], row["ingested_at"]) == (
            "bad_json",
            None,
            None,
        ), row["msg_value"]


def test_decode_accepts_nan_unknown_fields_and_whitespace(spark):
    extra_fields = [
        '"latitude": NaN',
        '"extra": {"deep": [1, {"icao24": 2}]}',
        '"_checksum": "x"',
        '"ICAO24": "x"',
    ]
    for row in decode(
        spark, [f"\n {{{field}, {INGESTED_AT_JSON}}}\t" for field in extra_fields]
    ):
        assert (row["status"], row["icao24"], row["ingested_at"]) == (
            "ok",
            None,
            NOON,
        ), row["msg_value"]


def test_decode_preserves_report_fields_when_timestamp_is_invalid(spark):
    timestamp_fields = [
        "",
        ', "ingested_at": null',
        ', "ingested_at": 1740830400',
        ', "ingested_at": "2025-03-01T12:00:00"',
    ]
    for row in decode(
        spark, [f'{{"velocity": 7{field}}}' for field in timestamp_fields]
    ):
        assert (row["status"], row["velocity"], row["ingested_at"]) == (
            "bad_time",
            7.0,
            None,
        )


COERCIONS = {
    "velocity": {
        "12.5": 12.5,
        '"12.5"': 12.5,
        "-3": -3.0,
        "1e2": 100.0,
        '"-1.5E-1"': -0.15,
    }
    | dict.fromkeys(
        [
            "null",
            "NaN",
            '"NaN"',
            '"Infinity"',
            "1e999",
            '""',
            '"n/a"',
            '"12d"',
            "true",
            "[1]",
            "{}",
        ]
    ),
    "position_source": {
        "17": 17,
        "17.0": 17,
        '"17"': 17,
        '"17.0"': 17,
        "1.7e1": 17,
        str(2**63 - 1): 2**63 - 1,
    }
    | dict.fromkeys(["4.6", '"4.6"', str(2**63), "1e30", "NaN", '""', '"x"', "false"]),
    "on_ground": {"true": True, '"true"': True, "false": False, '"false"': False}
    | dict.fromkeys(["1", "0", '"yes"', '""', "null"]),
    "squawk": {
        '" 12 "': " 12 ",
        '""': "",
        "1200": "1200",
        "1200.0": "1200.0",
        "true": "true",
        "null": None,
    },
}


@pytest.mark.parametrize("field", COERCIONS)
@pytest.mark.parametrize(
    "neighbour", ["1.5", '"1.5"'], ids=["alone", "beside_a_quoted_number"]
)
def test_value_is_coerced_or_nulled_without_affecting_other_fields(
    spark, field, neighbour
):
    rows = decode(
        spark,
        [
            f'{{"{field}": {raw_value}, "latitude": {neighbour}, {INGESTED_AT_JSON}}}'
            for raw_value in COERCIONS[field]
        ],
    )
    assert dict(zip(COERCIONS[field], (row[field] for row in rows))) == COERCIONS[field]
    assert {(row["status"], row["latitude"]) for row in rows} == {("ok", 1.5)}


def test_coercion_losses_count_only_parseable_messages(spark):
    payloads = [
        '{"velocity": 1}',
        '{"velocity": "2"}',
        '{"velocity": NaN}',
        '{"velocity": null}',
        "{}",
        '{"velocity": 1',
    ]
    losses_df = count_coercion_losses(
        make_message_df(spark, map(text_message, payloads))
    )
    counts = {
        row["field"]: (row["absent_count"], row["kept_count"], row["lost_count"])
        for row in collect_dicts(losses_df)
    }
    assert counts.pop("velocity") == (2, 2, 1)
    assert list(counts.values()) == [(5, 0, 0)] * 12


def test_encode_decode_round_trip(spark):
    vectors = [
        make_state_vector(
            callsign='a"b\\c\t',
            origin_country="Türkiye \u2028😀",
            sensors=[12, 7],
            velocity=1e-7,
        ),
        make_state_vector(baro_altitude=1.2345678901234567e30, time_position=2**62),
        [None] * 17,
    ]
    reports_df = parse_snapshots(
        make_snapshot_df(
            spark, [response(vectors), response(vectors, received=0.00006)]
        )
    )
    messages_df = encode_messages(reports_df)
    expected_df = reports_df.toDF(
        "source_offset", "source_index", *REPORT_FIELDS, "ingested_at"
    )
    assert_same_rows(get_valid_reports(decode_messages(messages_df)), expected_df)
    for payload in values(messages_df, "msg_value"):
        assert list(json.loads(payload)) == [*REPORT_FIELDS, "ingested_at"]


def test_message_key_is_unknown_only_for_null_or_empty_address(spark):
    vectors = [
        make_state_vector(icao24=address) for address in (None, "", " ", "ABC123")
    ]
    messages_df = encode_messages(
        parse_snapshots(make_snapshot_df(spark, [response(vectors)]))
    )
    assert [row["msg_key"] for row in collect_dicts(messages_df, "source_index")] == [
        "unknown",
        "unknown",
        " ",
        "ABC123",
    ]


def test_kafka_record_round_trip(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_records(
        make_df(spark, [(b"abc123", '{"x": "é"}'.encode(), 2, 40, NOON)], schema)
    )
    assert_same_rows(
        messages_df, make_message_df(spark, [(40, 2, "abc123", '{"x": "é"}', NOON)])
    )
    assert collect_dicts(to_records(messages_df)) == [
        {"key": "abc123", "value": '{"x": "é"}'}
    ]
