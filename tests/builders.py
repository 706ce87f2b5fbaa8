"""Builders for small test inputs. All aircraft, flights and malformed documents in the tests are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glidepath import schemas
from glidepath.models.staging import stage
from glidepath.settings import DEFAULTS
from tests.compare import collect_dicts

# A Saturday. Test times are offsets in seconds from this timestamp.
NOON = datetime(2025, 3, 1, 12)
TODAY = NOON.date()
MINUTE, HOUR, DAY = 60, 3600, 86400
MIDNIGHT_OFFSET = 12 * HOUR

KM_PER_DEGREE = 111.19510
NAN = float("nan")

_offsets = count(1)


def timestamp_at(second: float) -> datetime:
    """Return the naive UTC timestamp `second` seconds after `NOON`."""
    return NOON + timedelta(seconds=second)


def epoch_seconds_at(second: int) -> int:
    return int(timestamp_at(second).replace(tzinfo=UTC).timestamp())


def epoch_hour_at(second: int) -> int:
    """Return the whole hours since the Unix epoch at `second` seconds after `NOON`."""
    return epoch_seconds_at(second) // HOUR


def day(offset_days: int):
    return TODAY + timedelta(days=offset_days)


def place(north_km: float = 0, east_km: float = 0) -> dict:
    """Return the latitude and longitude at the given offset from the airport."""
    return {
        "latitude": DEFAULTS.airport_latitude + north_km / KM_PER_DEGREE,
        "longitude": DEFAULTS.airport_longitude + east_km / KM_PER_DEGREE,
    }


def make_report(second: int = 0, sent: float | None = None, **overrides) -> dict:
    """Build a raw row for an aircraft holding 20 km from the airport, polled at `second` and published at `sent`."""
    return {
        "source_offset": next(_offsets),
        "icao24": "abc123",
        "callsign": "TST100  ",
        "origin_country": "Kenya",
        "time_position": epoch_seconds_at(second) - 2,
        "last_contact": epoch_seconds_at(second) - 1,
        **place(north_km=20),
        "baro_altitude": 2000.0,
        "on_ground": False,
        "velocity": 100.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "sensors": None,
        "geo_altitude": 2100.0,
        "squawk": "1200",
        "spi": False,
        "position_source": 0,
        "poll_timestamp": epoch_seconds_at(second),
        "ingested_at": timestamp_at(second if sent is None else sent),
    } | overrides


def make_messy_reports(seed: int, size: int = 400) -> list[dict]:
    """Generate dense traffic around three midnights, with duplicates, late resends and missing values."""
    rng = random.Random(seed)
    rows = []
    while len(rows) < size:
        second = (
            rng.choice([0, 1, 7]) * DAY
            + MIDNIGHT_OFFSET
            + MINUTE * rng.randint(-25, 25)
        )
        row = make_report(
            second,
            sent=second + rng.choice([1, 1, 1, 2.5, 700, 20 * HOUR, 30 * HOUR]),
            icao24=rng.choice(
                ["000001"] * 4 + ["aaa111", "AAA111", "bbb222", "", None]
            ),
            callsign=rng.choice(["TST1  "] * 4 + ["\u00a0TST2\t", "  ", None]),
            origin_country=rng.choice(["Kenya"] * 4 + [" Côte d'Ivoire", "", None]),
            baro_altitude=rng.choice([1000.0, 1500.5, 1600.0, 2999.9, 3000.0, None]),
            on_ground=rng.choice([False] * 6 + [True, None]),
            velocity=rng.choice([80.0, 120.25, 128.6, None]),
            true_track=rng.choice([0.5, 100.0, 200.0, 359.5, -10.0, None]),
            vertical_rate=rng.choice([0.0, 0.33, -1.99, 2.0, None]),
            **place(rng.choice([3, 8, 25, 55, 150]), rng.choice([0, 4])),
        )
        if rng.random() < 0.05:
            row["latitude"] = rng.choice([None, 91.0])
        rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def make_message(row: dict, delay: float = 1) -> dict:
    """Build the message for a raw row, appended to the log `delay` seconds after it was published."""
    payload = {name: row[name] for name in schemas.REPORT_FIELDS}
    return {
        "source_offset": row["source_offset"],
        "msg_key": row["icao24"] or "unknown",
        "msg_value": json.dumps(
            payload | {"ingested_at": row["ingested_at"].isoformat() + "Z"}
        ),
        "appended_at": row["ingested_at"] + timedelta(seconds=delay),
    }


def text_message(value: str | None, second: float = 0) -> dict:
    return {
        "source_offset": next(_offsets),
        "msg_key": "unknown",
        "msg_value": value,
        "appended_at": timestamp_at(second),
    }


def make_state_vector(**overrides) -> list:
    """Build a state vector in the feed's array format."""
    row = make_report(**overrides)
    return [row[name] for name in schemas.VECTOR_FIELDS]


def response(
    body: list | str | None, second: int = 0, received: float | None = None
) -> dict:
    """Build a poll response from a list of state vectors or a raw body string."""
    return {
        "snapshot_id": next(_offsets),
        "poll_timestamp": epoch_seconds_at(second),
        "received_at": timestamp_at(second + 1 if received is None else received),
        "body": (
            json.dumps({"time": epoch_seconds_at(second), "states": body})
            if isinstance(body, list)
            else body
        ),
    }


def lake_row(
    row: dict, filed: float | None = None, file: str = "batch_1.parquet", **overrides
) -> dict:
    """Convert a raw row to a lake row, partitioned by its ingestion hour or by the hour of `filed` if given."""
    partition_time = row["ingested_at"] if filed is None else timestamp_at(filed)
    object_name = (
        f"raw/aircraft_states/{partition_time:year=%Y/month=%m/day=%d/hour=%H}/{file}"
    )
    return (
        row
        | {
            "ingested_at": row["ingested_at"].isoformat() + "+00:00",
            "object_name": object_name,
        }
        | overrides
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Naive timestamps are treated as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_SCHEMA)


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage(make_raw_df(spark, rows))


def make_message_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.MESSAGE_SCHEMA)


def make_snapshot_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.SNAPSHOT_SCHEMA)


def make_lake_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.LAKE_EXPORT_SCHEMA)


def evaluate_expression(
    spark: SparkSession, expression: Column, input_schema: str, inputs: Iterable
) -> list:
    """Evaluate an expression for each input, preserving order. Use tuples for multi-column inputs."""
    rows = (
        (index, *(value if isinstance(value, tuple) else [value]))
        for index, value in enumerate(inputs)
    )
    result_df = make_df(spark, rows, f"number int, {input_schema}").select(
        "number", expression.alias("result")
    )
    return [
        row["result"]
        for row in sorted(collect_dicts(result_df), key=lambda row: row["number"])
    ]
