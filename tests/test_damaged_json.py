"""Fuzz-test JSON parsing against Python's json module using randomly corrupted synthetic documents."""

import json
import math
import random
from collections.abc import Iterator

from pyspark.sql.types import DoubleType

from glidepath.schemas import VECTOR_FIELDS
from glidepath.sources.messages import decode_messages
from glidepath.sources.snapshots import compute_vector_metrics
from tests.builders import (
    make_message,
    make_message_df,
    make_report,
    response,
    make_snapshot_df,
    text_message,
    make_state_vector,
)
from tests.compare import collect_dicts

JSON_FRAGMENTS = [
    *'{}[],:"\\ \t\n.-+e0x',
    "",
    "",
    "",
    "null",
    "NaN",
    "\\u12",
    '""',
    "[]",
    "{}",
]
DOUBLE_FIELDS = [
    name for name, data_type in VECTOR_FIELDS.items() if data_type == DoubleType()
]


def generate_corrupted_json(document: str, count: int = 20_000) -> Iterator[str]:
    rng = random.Random(8)
    for _ in range(count):
        text = document
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(JSON_FRAGMENTS)
                + text[position + rng.choice([0, 1, 1, 5]) :]
            )
        yield text


def try_parse_object(text: str) -> dict | None:
    try:
        parsed = json.loads(text)
    except json.JSONDecodeError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_message_decoding_matches_python_json_parser(spark):
    payloads = generate_corrupted_json(
        make_message(make_report(sensors="[1, 2]"))["msg_value"]
    )
    for row in collect_dicts(
        decode_messages(make_message_df(spark, map(text_message, payloads)))
    ):
        parsed = try_parse_object(row["msg_value"])
        assert (row["status"] == "bad_json") == (parsed is None), row["msg_value"]
        for name in DOUBLE_FIELDS if parsed else ():
            if isinstance(value := parsed.get(name), float):
                assert row[name] == (value if math.isfinite(value) else None), row[
                    "msg_value"
                ]


def test_vector_metrics_match_python_json_parser(spark):
    bodies = list(
        generate_corrupted_json(
            response([make_state_vector(sensors=[1, 2]), None, make_state_vector()])[
                "body"
            ]
        )
    )
    snapshot_metrics = collect_dicts(
        compute_vector_metrics(make_snapshot_df(spark, map(response, bodies))),
        "snapshot_id",
    )
    for body, metrics in zip(bodies, snapshot_metrics, strict=True):
        document = try_parse_object(body)
        states = (
            document["states"]
            if isinstance((document or {}).get("states"), list)
            else []
        )
        expected = (
            document is None,
            len(states),
            sum(isinstance(vector, list) and len(vector) >= 17 for vector in states),
        )
        assert (
            metrics["status"] == "unreadable",
            metrics["vector_count"],
            metrics["total_records"],
        ) == expected, body
