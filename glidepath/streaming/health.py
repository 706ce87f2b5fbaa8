"""Monitoring of the message stream for malformed, incomplete and late messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.geo import has_invalid_position
from glidepath.settings import DEFAULTS, Settings
from glidepath.storage.folders import Folder
from glidepath.storage.tables import PartitionedTable, collect_partition_values
from glidepath.streaming.job import MessageJob

LATE_AFTER_SECONDS = 600


class FeedHealthStream(MessageJob):
    """Maintains one row of data quality metrics per arrival hour, regardless of message order.

    There is no watermark, so late messages are never dropped. The state grows by 24 rows a day.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self._hours = PartitionedTable(folder / "hours", "arrival_date")

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        status = F.col("status")
        delay_micros = utc.micros_between("ingested_at", "appended_at")
        return (
            decoded_df.select(
                "appended_at",
                "ingested_at",
                "status",
                "icao24",
                "latitude",
                "longitude",
            )
            .groupBy(utc.floor_to("appended_at", utc.HOUR).alias("arrival_hour"))
            .agg(
                F.count("*").alias("message_count"),
                F.count_if(status == "bad_json").alias("bad_json"),
                F.count_if(status == "bad_time").alias("bad_time"),
                F.count_if((status == "ok") & F.isnull("icao24")).alias("no_address"),
                F.count_if((status == "ok") & has_invalid_position()).alias(
                    "bad_position"
                ),
                F.count_if(
                    delay_micros > LATE_AFTER_SECONDS * utc.MICROS_PER_SECOND
                ).alias("late_count"),
                F.floor(F.max(delay_micros).cast("decimal(20)") / 1000)
                .cast("bigint")
                .alias("max_delay_ms"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("arrival_date", utc.date_of("arrival_hour"))
        self._hours.upsert(
            dated_df,
            ["arrival_hour"],
            {(day,) for day in collect_partition_values(dated_df, "arrival_date")},
        )

    def read(self) -> DataFrame:
        """Return the metrics so far, including the current partial hour."""
        return self._hours.read().drop("arrival_date")
