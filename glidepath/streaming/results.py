"""Incremental refresh of the raw table and the daily result tables as messages arrive."""

from functools import partial

from pyspark.sql import DataFrame

from glidepath.plans.refresh import DailyTables, apply_increment
from glidepath.session import run_concurrently
from glidepath.settings import DEFAULTS, Settings
from glidepath.sources.messages import (
    clear_valid_payloads,
    get_invalid_messages,
    get_valid_reports,
)
from glidepath.sources.raw import raw_table
from glidepath.storage.folders import Folder
from glidepath.streaming.job import MessageJob, SideOutputTable


class ResultRefreshStream(MessageJob):
    """Refreshes the hourly, country and holding tables to match a full rebuild after each batch.

    Late data is always accepted.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.raw = raw_table(folder / "raw")
        self.results = DailyTables(folder, settings)
        self.quarantine = SideOutputTable(folder / "quarantine")

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        return clear_valid_payloads(decoded_df).drop("ingested_text")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(
                apply_increment, get_valid_reports(batch_df), self.raw, self.results
            ),
            partial(self.quarantine.write, get_invalid_messages(batch_df), batch_id),
        )
