"""Streaming jobs that deduplicate and process reports arriving within the replay horizon.

A newer version can replace a report and invalidate results that were already written. Spark's state store
cannot propagate retractions through a second stateful operator, and it silently drops late rows, so these jobs
store their reports in tables instead. Each batch reads only its own poll hours and recomputes only the hours
it changes.
"""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.models.hourly import compute_hourly_metrics
from glidepath.models.staging import is_valid
from glidepath.plans.restage import Restager, replace_hours
from glidepath.plans.upsert import POLL_HOUR_PARTITIONING, MERGE_COLUMNS, StagedTable
from glidepath.session import run_concurrently
from glidepath.settings import DEFAULTS, Settings
from glidepath.sources.messages import get_valid_reports
from glidepath.sources.raw import raw_table
from glidepath.storage.folders import Folder
from glidepath.storage.tables import PartitionedTable
from glidepath.streaming.job import MessageJob, SideOutputTable


class LateDataRoutingJob(MessageJob):
    """Routes reports to the `late` side output if their delay from poll to log exceeds the replay horizon.

    Lateness depends on the message alone, not on a watermark, so batch sizes cannot change the result.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.late = SideOutputTable(folder / "late")

    @abstractmethod
    def accept(self, reports_df: DataFrame) -> None:
        """Process a batch's valid, on-time reports."""

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        deadline_micros = (
            F.col("poll_timestamp").cast("double")
            + self.settings.replay_horizon_seconds
        ) * utc.MICROS_PER_SECOND
        is_late = F.coalesce(
            F.unix_micros("appended_at") > deadline_micros, F.lit(False)
        )
        return get_valid_reports(decoded_df, "appended_at", is_late.alias("is_late"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the cache first, or both writes would read and decode the batch on different executors.
        batch_df.select("is_late").write.format("noop").mode("overwrite").save()
        run_concurrently(
            self.spark,
            partial(
                self.accept,
                batch_df.where(~F.col("is_late") & is_valid()).drop(
                    "appended_at", "is_late"
                ),
            ),
            partial(
                self.late.write, batch_df.where("is_late").drop("is_late"), batch_id
            ),
        )


class StagingStream(LateDataRoutingJob):
    """Maintains a table with the latest version of each report."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self._staged = StagedTable(folder / "staged", settings, POLL_HOUR_PARTITIONING)

    def accept(self, reports_df: DataFrame) -> None:
        self._staged.merge(self._staged.insert_new_hours(reports_df))

    def read(self) -> DataFrame:
        """Return the reports staged so far."""
        return self._staged.read().drop(*MERGE_COLUMNS)


class HourlyStream(LateDataRoutingJob):
    """Maintains hourly metrics, including exact distinct counts. A resent report moves to its new ingestion hour."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self._reports = Restager(
            raw_table(folder / "reports"), folder / "increments", settings
        )
        self._figures = PartitionedTable(folder / "figures", "ingested_date")

    def accept(self, reports_df: DataFrame) -> None:
        affected_hours = self._reports.append(reports_df)
        replace_hours(
            self._figures,
            compute_hourly_metrics(self._reports.stage(affected_hours), self.settings),
            affected_hours,
        )
        self._reports.finish()

    def read(self) -> DataFrame:
        """Return the metrics so far, including the current partial hour."""
        return self._figures.read()
