"""Raw table audits: duplicates, domain violations, staging funnel, receiver coverage, outages and ingestion lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.geo import has_invalid_position
from glidepath.functions.numbers import sum_or_zero
from glidepath.models.staging import is_near_airport, is_valid, stage
from glidepath.operators.percentiles import compute_exact_percentiles
from glidepath.operators.rows import evaluate_once, union_by_name
from glidepath.operators.sequences import find_gap_starts
from glidepath.schemas import REPORT_KEY
from glidepath.settings import DEFAULTS, WORLD, Settings
from glidepath.sources.messages import source_position_columns
from glidepath.storage.scratch import materialise
from glidepath.storage.tables import PartitionedTable

REQUIRED_COLUMNS = ("icao24", "longitude", "latitude", "poll_timestamp")
LAG_PERCENTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99, "lag_max": 1.0}


def find_duplicates(raw_df: DataFrame) -> DataFrame:
    """Find duplicate reports and classify them by `kind`.

    'redelivered' is a single message read more than once, 'same_stamp' is multiple messages with the same
    ingestion timestamp, and 'sent_again' is multiple messages with different timestamps.
    """
    first_ingested_at = F.col("first_ingested_at")
    last_ingested_at = F.col("last_ingested_at")
    kind = F.when(F.col("message_count") == 1, "redelivered").when(
        first_ingested_at == last_ingested_at, "same_stamp"
    )
    return (
        raw_df.where("icao24 IS NOT NULL AND poll_timestamp IS NOT NULL")
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*source_position_columns(raw_df))).alias(
                "message_count"
            ),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where("row_count > 1")
        .withColumn(
            "crosses_midnight",
            utc.date_of(first_ingested_at) != utc.date_of(last_ingested_at),
        )
        .withColumn("kind", kind.otherwise("sent_again"))
    )


def _domain_checks() -> dict[str, Column]:
    """Return a predicate per column that checks its value against the feed's documented domain."""
    return {
        "icao24": F.col("icao24").rlike(r"\A[0-9a-fA-F]{6}\z"),
        "squawk": F.col("squawk").rlike(r"\A[0-7]{4}\z"),
        "position_source": F.col("position_source").isin(0, 1, 2),
        "longitude": F.col("longitude").between(WORLD.west, WORLD.east),
        "latitude": F.col("latitude").between(WORLD.south, WORLD.north),
        "true_track": F.col("true_track").between(0, 360),
    }


def quarantine_violations(raw_df: DataFrame, quarantine: PartitionedTable) -> DataFrame:
    """Quarantine the full rows that fail a not-null or domain check, and return one row per message and violation."""
    failure_conditions = {
        (name, "not_null"): F.isnull(name) for name in REQUIRED_COLUMNS
    }
    failure_conditions |= {
        (name, "accepted_values"): ~is_accepted
        for name, is_accepted in _domain_checks().items()
    }
    violations = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("column_name"), F.lit(test_name).alias("test_name")
            ),
        )
        for (name, test_name), condition in failure_conditions.items()
    ]
    quarantine.replace_all(
        raw_df.where(F.coalesce(*violations).isNotNull()).withColumns(
            {
                "violations": F.array_compact(F.array(*violations)),
                "ingested_date": utc.date_of("ingested_at"),
            }
        )
    )
    return (
        quarantine.read()
        .select(
            *source_position_columns(raw_df), F.inline("violations"), "ingested_date"
        )
        .groupBy(
            *source_position_columns(raw_df),
            "column_name",
            "test_name",
            "ingested_date"
        )
        .agg(F.count("*").alias("copies"))
    )


def compute_staging_funnel(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the raw rows dropped at each staging step per day, computed as differences between daily counts."""
    dated_df = raw_df.withColumn("ingested_date", utc.date_of("ingested_at"))
    raw_counts_df = dated_df.groupBy("ingested_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.isnull("icao24")).alias("no_address"),
        F.count_if(F.isnotnull("icao24") & has_invalid_position()).alias(
            "bad_position"
        ),
    )
    message_counts_df = (
        dated_df.where(is_valid())
        .groupBy("ingested_date")
        .agg(
            F.count_distinct(F.struct(*source_position_columns(raw_df))).alias(
                "messages"
            )
        )
    )
    staged_counts_df = (
        stage(raw_df, settings)
        .groupBy("ingested_date")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if(is_near_airport(settings)).alias("within_radius"),
        )
    )
    counts_df = union_by_name([raw_counts_df, message_counts_df, staged_counts_df])
    return (
        counts_df.groupBy("ingested_date")
        .agg(*(sum_or_zero(name).alias(name) for name in counts_df.columns[1:]))
        .selectExpr(
            "ingested_date",
            "raw_rows",
            "no_address",
            "bad_position",
            "raw_rows - no_address - bad_position - messages AS redelivered",
            "messages - staged_rows AS superseded",
            "staged_rows",
            "within_radius",
        )
    )


def compute_receiver_coverage(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate staged reports per ground receiver. `sole_reports` counts those that list no other receiver."""
    receivers = F.array_distinct(
        F.array_compact(F.from_json("sensors", "array<bigint>"))
    )
    sensor_reports_df = stage(raw_df, settings, keep=("sensors",)).where(
        "sensors IS NOT NULL"
    )
    return (
        evaluate_once(sensor_reports_df, "receivers", receivers)
        .withColumn("is_sole", F.size("receivers") == 1)
        .withColumn("receiver", F.explode("receivers"))
        .groupBy("receiver")
        .agg(
            F.count("*").alias("report_count"),
            F.count_if("is_sole").alias("sole_reports"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.count_if(is_near_airport(settings)).alias("within_radius"),
            F.min("ingested_at").alias("first_heard_at"),
            F.max("ingested_at").alias("last_heard_at"),
        )
    )


def find_feed_gaps(raw_df: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive polls, with aircraft counts before and after.

    Gaps are detected on distinct poll timestamps. Aircraft are only counted for the few polls adjacent to a gap.
    """
    poll_timestamp = F.col("poll_timestamp")
    polls_df = (
        raw_df.where(utc.from_epoch(poll_timestamp).isNotNull())
        .select(poll_timestamp.alias("paused"))
        .distinct()
    )
    gaps_df = find_gap_starts(polls_df, [], "paused", threshold_seconds).where(
        "resumed IS NOT NULL"
    )
    gap_boundaries_df = materialise(
        gaps_df.withColumn("poll_timestamp", F.explode(F.array("paused", "resumed")))
    )
    return (
        raw_df.select(*REPORT_KEY)
        .join(gap_boundaries_df, "poll_timestamp")
        .distinct()
        .groupBy(
            F.timestamp_seconds("paused").alias("gap_start"),
            F.timestamp_seconds("resumed").alias("gap_end"),
        )
        .agg(
            F.max(F.col("resumed") - F.col("paused")).alias("gap_seconds"),
            F.count(F.when(poll_timestamp == F.col("paused"), F.col("icao24"))).alias(
                "aircraft_before"
            ),
            F.count(F.when(poll_timestamp == F.col("resumed"), F.col("icao24"))).alias(
                "aircraft_after"
            ),
        )
    )


def measure_ingest_lag(raw_df: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Compute exact percentiles of poll-to-publication lag in seconds per poll date, over deduplicated messages."""
    lag_counts_df = (
        raw_df.withColumn("polled_at", utc.from_epoch(F.col("poll_timestamp")))
        .where("polled_at IS NOT NULL")
        .select(*source_position_columns(raw_df), "polled_at", "ingested_at")
        .distinct()
        .withColumn(
            "lag",
            utc.micros_between("polled_at", "ingested_at") / utc.MICROS_PER_SECOND,
        )
        .groupBy(utc.date_of("polled_at").alias("poll_date"), "lag")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_count"),
            F.count_if(utc.date_of("ingested_at") > utc.date_of("polled_at")).alias(
                "next_day_count"
            ),
        )
    )
    return compute_exact_percentiles(
        lag_counts_df, ["poll_date"], "lag", LAG_PERCENTILES
    ).select(
        "poll_date",
        F.col("count").alias("message_count"),
        *LAG_PERCENTILES,
        "late_count",
        "next_day_count"
    )
