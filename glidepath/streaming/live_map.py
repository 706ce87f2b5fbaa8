"""Streaming jobs for the live map: latest aircraft positions and active aircraft counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.models.active import active_aircraft, active_days
from glidepath.models.staging import is_valid, version_order_columns
from glidepath.operators.rows import semi_join, union_by_name
from glidepath.settings import DEFAULTS, Settings
from glidepath.sources.messages import get_valid_reports
from glidepath.storage.folders import Folder
from glidepath.storage.tables import PartitionedTable, collect_partition_values
from glidepath.streaming.job import MessageJob


class PositionStream(MessageJob):
    """Maintains a table with the latest valid report for each aircraft, regardless of message order.

    The state holds one row per transponder address, so it is bounded by the 24-bit address space. Pass `until`
    to ignore later reports when replaying the map as of a past time.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        settings: Settings = DEFAULTS,
        until: datetime | None = None,
    ):
        super().__init__(folder, settings)
        self.until = until
        self.positions = PartitionedTable(folder / "positions", "ingested_date")

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        reports_df = get_valid_reports(decoded_df).where(is_valid()).drop("sensors")
        if self.until:
            reports_df = reports_df.where(
                F.col("ingested_at") <= utc.timestamp_literal(self.until)
            )
        latest_report = F.max_by(
            F.struct("*"), F.struct(*version_order_columns(reports_df))
        )
        latest_df = (
            reports_df.groupBy("icao24")
            .agg(latest_report.alias("newest"))
            .select("newest.*")
        )
        return latest_df.withColumn("ingested_date", utc.date_of("ingested_at"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.positions.declare(batch_df.schema)
        self.positions.recover()
        affected_dates = collect_partition_values(
            union_by_name(
                [batch_df, semi_join(self.positions.read(), batch_df, ["icao24"])]
            ),
            "ingested_date",
        )
        self.positions.upsert(batch_df, ["icao24"], {(day,) for day in affected_dates})

    def serve(self, as_of: datetime) -> DataFrame:
        """Return the aircraft active at `as_of`, which must not precede the latest processed report."""
        recent_df = self.positions.read(ingested_date=active_days(as_of, self.settings))
        return active_aircraft(recent_df, as_of, self.settings)


class ActiveCountStream(MessageJob):
    """Maintains exact counts of active and airborne aircraft over a sliding window with a one-minute slide.

    Reports are aggregated to one sighting per aircraft per minute. Each batch appends its sightings and recomputes
    only the windows around them. Reports that reach the log after the replay horizon are dropped.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self._sightings = PartitionedTable(
            folder / "sightings", "window_date", sort_by="slot"
        )
        self._counts = PartitionedTable(folder / "counts", "window_date")

    def transform(self, decoded_df: DataFrame) -> DataFrame:
        delay_micros = utc.micros_between("ingested_at", "appended_at")
        on_time_df = decoded_df.where(
            is_valid()
            & (
                delay_micros
                <= self.settings.replay_horizon_seconds * utc.MICROS_PER_SECOND
            )
        )
        minute = utc.floor_to("ingested_at", utc.MINUTE)
        return on_time_df.select(
            "icao24", minute.alias("minute"), (~F.col("on_ground")).alias("airborne")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window_seconds = self.settings.active_seconds
        # A sighting just after midnight also falls in the previous day's windows, so write it to both partitions.
        earliest_window_start = F.timestamp_seconds(
            F.unix_seconds("minute") - (window_seconds - utc.MINUTE)
        )
        window_dates = F.array_distinct(
            F.array(utc.date_of(earliest_window_start), utc.date_of("minute"))
        )
        dated_df = batch_df.withColumn("window_date", F.explode(window_dates))
        any_airborne = F.max("airborne").alias("airborne")
        slot = F.floor(F.unix_seconds("minute") / window_seconds).alias("slot")
        self._sightings.recover()
        affected_partitions = self._sightings.append(
            dated_df.groupBy("icao24", "minute", slot, "window_date").agg(any_airborne)
        )
        self._sightings.compact(affected_partitions)

        # Slots and windows have the same duration, so a sighting's windows start in its own slot or the previous one.
        affected_dates = {day for (day,) in affected_partitions}
        start_slots = {
            slot_id - offset
            for slot_id in collect_partition_values(batch_df.select(slot), "slot")
            for offset in (0, 1)
        }
        is_affected_window = utc.isin_periods(
            f"floor(unix_seconds(window_start) / {window_seconds})", start_slots
        )
        counts_df = (
            self._sightings.read(window_date=affected_dates)
            .where(
                utc.isin_periods(
                    "slot", start_slots | {slot_id + 1 for slot_id in start_slots}
                )
            )
            .withColumn(
                "window", F.window("minute", f"{window_seconds} seconds", "1 minute")
            )
            .where(utc.date_of("window.start") == F.col("window_date"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .where(is_affected_window)
            .groupBy("window_start", "window_end", "window_date", "icao24")
            .agg(any_airborne)
            .groupBy("window_start", "window_end", "window_date")
            .agg(
                F.count("*").alias("active_count"),
                F.count_if("airborne").alias("airborne_count"),
            )
        )
        self._counts.replace_where(counts_df, affected_dates, is_affected_window)

    def read(self) -> DataFrame:
        """Return the counts so far, including windows that are still open."""
        return self._counts.read().drop("window_date")
