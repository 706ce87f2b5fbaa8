"""Encode and decode messages (one JSON report each, keyed by aircraft) in batch or streaming mode."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from glidepath.functions import utc
from glidepath.functions.coercion import coerce, parse_json_lenient, parse_json_strict
from glidepath.functions.numbers import non_finite_to_null
from glidepath.functions.text import empty_to_null
from glidepath.operators.rows import evaluate_once
from glidepath.schemas import REPORT_FIELDS, SOURCE_POSITION

UNKNOWN_KEY = "unknown"


def encode_messages(reports: DataFrame) -> DataFrame:
    """Serialise the output of `parse_snapshots` to messages, timestamped with their response's arrival time.

    The source position is the snapshot ID and the index within that snapshot, so it is the same regardless
    of when or how often the response is processed.
    """
    payload = F.to_json(
        F.struct(*REPORT_FIELDS, "ingested_at"), {"ignoreNullFields": "false"}
    )
    return reports.withColumn("ingested_at", utc.format_iso("received_at")).select(
        F.col("snapshot_id").alias("source_offset"),
        F.col("state_index").alias("source_index"),
        F.coalesce(empty_to_null("icao24"), F.lit(UNKNOWN_KEY)).alias("msg_key"),
        payload.alias("msg_value"),
        F.col("received_at").alias("appended_at"),
    )


@cache
def _parse_report() -> Column:
    return parse_json_lenient(
        F.col("msg_value"), REPORT_FIELDS | {"ingested_at": StringType()}
    )


@cache
def _decoded_columns() -> tuple[Column, ...]:
    status = (
        F.when(F.isnull("report"), "bad_json")
        .when(F.isnull("stamp"), "bad_time")
        .otherwise("ok")
    )
    fields = {name: F.col(f"report.{name}") for name in REPORT_FIELDS}
    fields |= {
        name: non_finite_to_null(fields[name])
        for name, data_type in REPORT_FIELDS.items()
        if data_type == DoubleType()
    }
    time_fields = {
        "ingested_at": F.col("stamp"),
        "ingested_text": F.col("report.ingested_at"),
    }
    return tuple(
        column.alias(name)
        for name, column in {"status": status, **fields, **time_fields}.items()
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the typed report fields, `ingested_at`, its unparsed value `ingested_text`, and a `status`.

    `status` is 'bad_json' if the payload is not a single complete JSON object, 'bad_time' if `ingested_at`
    is missing or unparseable, and 'ok' otherwise. No messages are dropped.
    """
    parsed_df = evaluate_once(messages, "report", _parse_report())
    timestamped_df = evaluate_once(
        parsed_df, "stamp", utc.parse_iso(F.col("report.ingested_at"))
    )
    return timestamped_df.select(*messages.columns, *_decoded_columns())


def source_position_columns(df: DataFrame) -> list[str]:
    """Return the `SOURCE_POSITION` columns present in `df`."""
    return [name for name in SOURCE_POSITION if name in df.columns]


def get_valid_reports(decoded_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return decoded messages with status 'ok' as raw table rows, plus any extra columns."""
    valid_df = decoded_df.where("status = 'ok'")
    return valid_df.select(
        *source_position_columns(decoded_df),
        *REPORT_FIELDS,
        "ingested_at",
        *extra_columns,
    )


def get_invalid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return messages that failed decoding, with their original payload and their status."""
    invalid_df = decoded_df.where("status != 'ok'")
    return invalid_df.select(
        *source_position_columns(decoded_df),
        "msg_key",
        "msg_value",
        "appended_at",
        "status",
    )


def clear_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Keep `msg_value` only where decoding failed, which halves the size of a cached batch."""
    return decoded_df.withColumn(
        "msg_value", F.when(F.col("status") != "ok", F.col("msg_value"))
    )


def count_coercion_losses(messages: DataFrame) -> DataFrame:
    """Count missing, coerced and uncoercible values for each non-string field across parseable messages."""
    field_counts = []
    for name, data_type in REPORT_FIELDS.items():
        if data_type != StringType():
            raw_value = F.col(f"texts.{name}")
            non_null_count = F.count(raw_value)
            coerced_count = F.count(coerce(raw_value, data_type))
            field_counts.append(
                F.struct(
                    F.lit(name).alias("field"),
                    F.lit(data_type.simpleString()).alias("target_type"),
                    (F.count("*") - non_null_count).alias("absent_count"),
                    coerced_count.alias("kept_count"),
                    (non_null_count - coerced_count).alias("lost_count"),
                )
            )
    raw_fields = parse_json_strict(
        F.col("msg_value"), dict.fromkeys(REPORT_FIELDS, StringType())
    )
    parsed_df = evaluate_once(messages, "texts", raw_fields).where("texts IS NOT NULL")
    return parsed_df.agg(F.array(*field_counts).alias("tallies")).select(
        F.inline("tallies")
    )
