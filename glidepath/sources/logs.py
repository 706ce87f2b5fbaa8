"""The message log between the poller and the lake: a Kafka topic, or a folder of Parquet files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from glidepath.schemas import MESSAGE_SCHEMA
from glidepath.storage.folders import Folder

# A write succeeds only after all in-sync replicas acknowledge it.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.compression.type": "lz4",
}


class MessageLog(Protocol):
    """An append-only log of rows matching `MESSAGE_SCHEMA`."""

    @property
    def name(self) -> str:
        """The log's location, used in run reports."""

    def stream(self) -> DataFrame:
        """Read the log as a stream, starting from the earliest message."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends messages. The caller sets the trigger and checkpoint location."""


@dataclass(frozen=True)
class FolderLog:
    """A file-based message log with exactly-once writes. Requires no broker."""

    folder: Folder
    files_per_batch: int | None = None

    @property
    def name(self) -> str:
        return self.folder.uri()

    def stream(self) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        reader = self.folder.spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
        return reader.parquet(self.folder.create().path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", self.folder.path)


def from_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages."""
    return records.select(
        F.col("offset").alias("source_offset"),
        F.col("partition").cast("bigint").alias("source_index"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("appended_at"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic with at-least-once writes. Requires Spark's `spark-sql-kafka-0-10` package."""

    spark: SparkSession
    servers: str
    topic: str
    messages_per_batch: int | None = None

    @property
    def name(self) -> str:
        return f"kafka://{self.servers}/{self.topic}"

    def stream(self) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return from_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **PRODUCER_OPTIONS,
        }
        return to_records(messages).writeStream.format("kafka").options(**options)
