"""The raw table, which stores every ingested report, including duplicates."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.storage.folders import Folder
from glidepath.storage.tables import PartitionedTable


def raw_table(folder: Folder) -> PartitionedTable:
    """Return the raw table at `folder`, partitioned by ingestion date and then by poll date.

    All duplicates of a report share its poll date, so partition pruning on the second level finds them
    no matter how many days apart they were ingested.
    """
    return PartitionedTable(folder, "ingested_date", "poll_date", sort_by="poll_hour")


def with_partition_columns(reports: DataFrame) -> DataFrame:
    """Add the raw table's partition columns, plus epoch hours for Parquet data skipping within a day."""
    polled_at = utc.from_epoch(F.col("poll_timestamp"))
    return reports.withColumns(
        {
            "ingested_hour": utc.epoch_hour("ingested_at"),
            "poll_hour": utc.epoch_hour(polled_at),
            "ingested_date": utc.date_of("ingested_at"),
            "poll_date": utc.date_of(polled_at),
        }
    )


def filter_by_ingest_hours(
    table: PartitionedTable, hours: Collection[int]
) -> DataFrame:
    """Read the raw records ingested in the given epoch hours."""
    return table.read(ingested_date=utc.epoch_hours_to_dates(hours)).where(
        utc.isin_periods("ingested_hour", hours)
    )


def filter_by_poll_hours(
    table: PartitionedTable, hours: Collection[int | None]
) -> DataFrame:
    """Read the raw records polled in the given epoch hours, including all duplicates."""
    return table.read(poll_date=utc.epoch_hours_to_dates(hours)).where(
        utc.isin_periods("poll_hour", hours)
    )
