"""Base class and side output table shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from glidepath.settings import DEFAULTS, Settings
from glidepath.sources.messages import decode_messages
from glidepath.storage.folders import Folder
from glidepath.storage.scratch import cached


class MessageJob(ABC):
    """Base class for jobs that consume a message stream and store their checkpoint and tables in one folder.

    Spark commits a micro-batch only after `write_batch` returns, and replays an uncommitted batch on
    restart, so every job's writes must be idempotent.
    """

    output_mode = "append"

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        self.folder = folder
        self.spark = folder.spark
        self.settings = settings

    @abstractmethod
    def transform(self, decoded_df: DataFrame) -> DataFrame:
        """Transform the stream of decoded messages into the rows passed to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. The batch is cached for the duration of the call."""

    def start(self, messages_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with a trigger such as `processingTime="1 minute"`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.write_batch(batch_df, batch_id)

        return (
            self.transform(decode_messages(messages_df))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def drain(self, messages_df: DataFrame) -> None:
        """Process all messages available since the checkpoint, including the last partial batch, then stop."""
        self.start(messages_df, availableNow=True).awaitTermination()


class SideOutputTable:
    """A job's side output, stored in one folder per batch so that a replayed batch overwrites its own output."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        batch_df.write.mode("overwrite").parquet(
            (self.folder / f"batch={batch_id}").path
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.folder.spark.read.parquet(self.folder.path).drop("batch")
