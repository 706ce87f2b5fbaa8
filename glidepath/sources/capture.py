"""Readers for a capture: a folder with an export of every ingestion stage, used to run jobs outside production."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from glidepath import schemas

# Default reference times and dates for jobs that run on a capture. Callers can override them.
CLOCK = datetime(2025, 4, 10, 16, tzinfo=UTC)
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = CLOCK.date()
RELOAD_DAY = date(2025, 3, 1)
SINK_RESTART = datetime(2025, 4, 9, tzinfo=UTC)
LEDGER_SPLIT = datetime(2025, 4, 10, 0, 5, tzinfo=UTC)
EXPIRY_RUNS = (
    datetime(2025, 4, 3, 11, 5, tzinfo=UTC),
    datetime(2025, 4, 10, 18, tzinfo=UTC),
)
HOLD_OUT_FROM = datetime(2025, 4, 4, tzinfo=UTC)


@dataclass(frozen=True)
class Capture:
    """Reads the Parquet tables of a capture with their declared schemas."""

    spark: SparkSession
    path: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{table_name}.parquet"
        )

    def snapshots(self) -> DataFrame:
        """Read the landed API poll responses."""
        return self._read("api_snapshots", schemas.SNAPSHOT_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the message log."""
        return self._read("state_messages", schemas.MESSAGE_SCHEMA)

    def lake_rows(self) -> DataFrame:
        """Read the lake export, including each row's source file name."""
        return self._read("lake_states", schemas.LAKE_EXPORT_SCHEMA)

    def lake_listing(self) -> DataFrame:
        """Read the object listing of the lake's bucket."""
        return self._read("lake_objects", schemas.LISTING_SCHEMA)

    def raw(self) -> DataFrame:
        """Read the raw table."""
        return self._read("aircraft_states", schemas.RAW_SCHEMA)

    def recovered(self) -> DataFrame:
        """Read the reports recovered for days missing from the raw table."""
        return self._read("recovered_states", schemas.RAW_SCHEMA)
