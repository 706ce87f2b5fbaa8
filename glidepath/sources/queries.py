"""Queries that run the parsing and decoding steps on a captured dataset."""

from pyspark.sql import DataFrame, SparkSession

from glidepath.functions.geo import in_bounding_box
from glidepath.schemas import REPORT_FIELDS
from glidepath.settings import MONITORED_BOX, PROBE_BOX, Box
from glidepath.sources.capture import Capture
from glidepath.sources.lake import LakeExport
from glidepath.sources.messages import count_coercion_losses, decode_messages
from glidepath.sources.snapshots import (
    compute_vector_metrics,
    parse_snapshots,
    probe_coverage,
)


def snapshot_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the state vectors of all poll responses into reports with named, typed columns."""
    return parse_snapshots(Capture(spark, data_dir).snapshots()).drop("received_at")


def bounding_box_filter(
    spark: SparkSession, data_dir: str, box: Box = MONITORED_BOX
) -> DataFrame:
    """Return the polled reports located inside a bounding box."""
    reports = snapshot_parse(spark, data_dir).where(in_bounding_box(box))
    return reports.select(
        "snapshot_id",
        "state_index",
        "icao24",
        "poll_timestamp",
        "latitude",
        "longitude",
        "baro_altitude",
    )


def coverage_probe(
    spark: SparkSession, data_dir: str, box: Box = PROBE_BOX
) -> DataFrame:
    """Count the aircraft inside the bounding box for each response, with the first three as a sample."""
    return probe_coverage(Capture(spark, data_dir).snapshots(), box)


def produce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vectors received, dropped and converted to messages for each response."""
    return compute_vector_metrics(Capture(spark, data_dir).snapshots())


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into a typed report, with a status that flags invalid messages."""
    decoded_df = decode_messages(Capture(spark, data_dir).messages())
    return decoded_df.select("source_offset", "status", *REPORT_FIELDS, "ingested_at")


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that fail type coercion for each non-string field."""
    return count_coercion_losses(Capture(spark, data_dir).messages())


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake's data files as one table, with a status that flags rows a load would reject."""
    return LakeExport(Capture(spark, data_dir).lake_rows()).scan()
