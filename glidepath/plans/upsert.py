"""A persisted staging table that supports incremental upserts of reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.models.staging import version_order_columns, stage
from glidepath.operators.rows import with_optional_column
from glidepath.schemas import REPORT_KEY
from glidepath.settings import DEFAULTS, Settings
from glidepath.sources.raw import with_partition_columns
from glidepath.storage.folders import Folder
from glidepath.storage.scratch import cached
from glidepath.storage.tables import (
    PartitionedTable,
    Partition,
    collect_partition_values,
)

MERGE_COLUMNS = ("merge_action", "previous_date")

DAILY_PARTITIONING = ("ingested_date", "poll_date")
POLL_HOUR_PARTITIONING = ("poll_hour",)


class StagedTable:
    """Staging table with one row per report.

    Use `DAILY_PARTITIONING` to match the raw table, or `POLL_HOUR_PARTITIONING` for frequent small merges.

    `merge_action` records whether a row is 'unchanged', 'updated' or 'inserted' since the last `rebuild`.
    For updated rows, `previous_date` holds the `ingested_date` as of that rebuild.
    """

    def __init__(
        self,
        folder: Folder,
        settings: Settings = DEFAULTS,
        partition_by: tuple[str, ...] = DAILY_PARTITIONING,
    ):
        self.table = PartitionedTable(folder, *partition_by)
        self._by_poll = partition_by[-1]
        self.settings = settings

    def read(self) -> DataFrame:
        """Read the staged rows with their `MERGE_COLUMNS`."""
        return self.table.read().drop("source_index", "poll_date", "poll_hour")

    def rebuild(self, raw_df: DataFrame) -> None:
        """Run a full refresh of the table from raw rows."""
        self.table.replace_all(self._stage(raw_df, "unchanged"))

    def insert_new_hours(self, reports_df: DataFrame) -> DataFrame:
        """Insert the reports for poll hours not yet in the table, and return the remaining reports for `merge`.

        Requires `POLL_HOUR_PARTITIONING`. A new partition has no existing rows to compare or overwrite, so it
        needs no join or backup. `reports_df` is read several times and should be cached or materialised.
        """
        self.table.declare(self._stage(reports_df, "inserted").schema)
        self.table.recover()
        incoming_df = with_partition_columns(reports_df)
        incoming_hours = collect_partition_values(incoming_df, "poll_hour")
        existing_hours = {
            hour for (hour,) in self.table.partitions(poll_hour=incoming_hours)
        }
        if new_hours := incoming_hours - existing_hours:
            self.table.replace_days(
                self._stage(
                    incoming_df.where(utc.isin_periods("poll_hour", new_hours)),
                    "inserted",
                ),
                new_hours,
            )
        return incoming_df.where(utc.isin_periods("poll_hour", existing_hours)).select(
            *reports_df.columns
        )

    def merge(self, reports_df: DataFrame) -> set[Partition]:
        """Upsert reports, keeping the latest version of each, and return the partitions with rows added or removed.

        Only the partitions matching the incoming polls are scanned, and only the returned ones are rewritten.
        The merge is idempotent, and the result does not depend on how the reports are batched or ordered.
        """
        incoming_df = self._stage(reports_df, "inserted")
        self.table.declare(incoming_df.schema)
        self.table.recover()
        with cached(incoming_df), cached(self._winners(incoming_df)) as upserts_df:
            changed_partitions = self._changed_by(upserts_df)
            self.table.upsert(
                upserts_df.drop("stored"),
                REPORT_KEY,
                changed_partitions,
                upserts_df.where("stored IS NOT NULL"),
            )
        return changed_partitions

    def _changed_by(self, upserts_df: DataFrame) -> set[Partition]:
        """Collect the affected partitions in one pass, since two passes would both compute the unpopulated cache."""
        new_partition = F.struct(*self.table.partition_by)
        old_partition = F.when(
            F.isnotnull("stored"),
            F.struct(*(f"stored.{name}" for name in self.table.partition_by)),
        )
        partitions_df = upserts_df.select(
            F.explode(F.array(new_partition, old_partition)).alias("partition")
        )
        return {
            tuple(values)
            for values in collect_partition_values(partitions_df, "partition") - {None}
        }

    def _stage(self, raw_df: DataFrame, merge_action: str) -> DataFrame:
        return stage(
            with_optional_column(raw_df, "source_index", "bigint"),
            self.settings,
            keep=("source_index",),
        ).withColumns(
            {
                "merge_action": F.lit(merge_action),
                "previous_date": F.lit(None).cast("date"),
                "poll_date": utc.date_of("polled_at_ts"),
                "poll_hour": utc.epoch_hour("polled_at_ts"),
            }
        )

    def _winners(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming rows that are new or supersede their `stored` row, carrying over its merge history."""
        version_cols = version_order_columns(incoming_df)
        stored_df = self.table.read(
            **{self._by_poll: collect_partition_values(incoming_df, self._by_poll)}
        ).select(
            F.struct(
                *REPORT_KEY,
                *version_cols,
                *DAILY_PARTITIONING,
                *POLL_HOUR_PARTITIONING,
                *MERGE_COLUMNS,
            ).alias("stored")
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"stored.{name}")) for name in REPORT_KEY
        ]
        is_newer = F.struct(*version_cols) > F.struct(
            *(f"stored.{name}" for name in version_cols)
        )
        is_first_update = F.col("stored.merge_action") == "unchanged"
        merge_action = F.coalesce(
            F.when(is_first_update, "updated"), "stored.merge_action", "merge_action"
        )
        previous_date = F.coalesce(
            F.when(is_first_update, F.col("stored.ingested_date")),
            "stored.previous_date",
        )
        return (
            incoming_df.join(stored_df, join_condition, "left")
            .where(F.isnull("stored") | is_newer)
            .withColumns({"merge_action": merge_action, "previous_date": previous_date})
        )
