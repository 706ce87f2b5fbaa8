"""Small-file compaction into a new lake, moving misplaced rows to the correct partitions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.numbers import sum_or_zero
from glidepath.operators.rows import with_optional_column
from glidepath.session import run_concurrently
from glidepath.sources.lake import Lake, folder_start, with_folder_columns
from glidepath.storage.scratch import materialise
from glidepath.storage.tables import PartitionedTable

ROWS_PER_FILE = 5_000_000

_COMPACTION_MARKER = "_refiled.json"


def _claim_target(target: Lake) -> None:
    """Write the compaction marker. Reject a non-empty target without one, which also protects the source lake."""
    if target.folder.count("*") and not target.folder.count(_COMPACTION_MARKER):
        raise FileExistsError(
            f"{target.folder.path} holds a lake that was not made by refiling"
        )
    target.folder.write_note(_COMPACTION_MARKER, True)


def compact_lake(
    scanned_df: DataFrame,
    target: Lake,
    quarantine: PartitionedTable,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write a lake scan to `target`, partitioned by ingestion hour, recording each row's `source_object`.

    The file count for an hour is based on `rows_per_file` and capped at its source file count. Rows without a
    parseable timestamp are quarantined. The source lake is not modified, and reruns are idempotent.
    """
    _claim_target(target)
    timestamped_df = scanned_df.where("status != 'bad_time'").withColumn(
        "lake_hour", utc.floor_to("ingested_at", utc.HOUR)
    )
    file_count = F.least(
        F.ceil(F.count("*") / rows_per_file), F.count_distinct("object_name")
    )
    multi_file_hours_df = materialise(
        timestamped_df.groupBy("lake_hour")
        .agg(file_count.alias("files"))
        .where("files > 1")
    )
    file_index = F.pmod(
        F.xxhash64("object_name", "source_offset"), F.coalesce("files", F.lit(1))
    )
    repartitioned_df = (
        with_folder_columns(
            timestamped_df.join(multi_file_hours_df, "lake_hour", "left").repartition(
                "lake_hour", file_index
            ),
            "lake_hour",
        )
        .withColumns(
            {
                "ingested_at": utc.format_iso("ingested_at"),
                "source_object": F.col("object_name"),
            }
        )
        .drop(
            "lake_hour", "files", "object_name", "folder_date", "folder_hour", "status"
        )
    )
    run_concurrently(
        target.spark,
        partial(target.replace_hours, repartitioned_df),
        partial(quarantine.replace_all, scanned_df.where("status = 'bad_time'")),
    )


def describe_compacted_lake(lake: Lake) -> DataFrame:
    """Count the rows, rows moved from other partitions, and files in each hourly partition of a compacted lake."""
    source_hour = folder_start(F.col("source_object"))
    lake_hour = F.timestamp_seconds(
        (F.unix_date("folder_date") * 24 + F.col("folder_hour")) * utc.HOUR
    )
    has_moved = source_hour != F.col("lake_hour")
    has_changed_day = utc.date_of(source_hour) != utc.date_of("lake_hour")
    return (
        with_optional_column(lake.scan(), "source_object", "string")
        .groupBy(lake_hour.alias("lake_hour"), "source_object", "object_name")
        .count()
        .groupBy("lake_hour")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(F.when(has_moved, F.col("count"))).alias("moved_in"),
            sum_or_zero(F.when(has_changed_day, F.col("count"))).alias(
                "moved_across_days"
            ),
            F.count_distinct("source_object").alias("source_files"),
            F.count_distinct("object_name").alias("files_written"),
        )
    )
