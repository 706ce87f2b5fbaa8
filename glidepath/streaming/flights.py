"""Streaming jobs that process each aircraft's reports in poll order to detect holding and lost contact."""

from abc import abstractmethod
from collections.abc import Set
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glidepath.analytics.holds import (
    build_partial_sessions,
    build_hold_session_spec,
    merge_partial_sessions,
)
from glidepath.functions import utc
from glidepath.models.staging import stage
from glidepath.operators.rows import union_by_name
from glidepath.operators.sequences import find_gap_starts
from glidepath.settings import DEFAULTS, Settings
from glidepath.sources.raw import filter_by_poll_hours, with_partition_columns
from glidepath.storage.folders import Folder
from glidepath.storage.tables import PartitionedTable, collect_partition_values
from glidepath.streaming.horizon import LateDataRoutingJob

ALERT_RADIUS_KM = 60


class _PollHourSummaryJob(LateDataRoutingJob):
    """Base job that stores reports with a poll timestamp and maintains a much smaller `summary` per poll hour."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self._reports = PartitionedTable(
            folder / "reports", "poll_date", sort_by="poll_hour"
        )
        self._summaries = PartitionedTable(folder / "summaries", "poll_date")

    @abstractmethod
    def summary(self, staged_df: DataFrame) -> DataFrame:
        """Return summary rows with a `poll_hour` column. Each row must depend only on that hour's staged reports."""

    def _summarise_anew(self, reports_df: DataFrame) -> set[date]:
        """Append reports, recompute the summaries for their poll hours, and return the affected dates.

        Safe to retry, because staging deduplicates the reports.
        """
        polled_df = with_partition_columns(reports_df).where("poll_date IS NOT NULL")
        self._reports.recover()
        self._reports.compact(self._reports.append(polled_df))
        hours = collect_partition_values(polled_df, "poll_hour")
        summary_df = self.summary(
            stage(
                filter_by_poll_hours(self._reports, hours),
                self.settings,
                keep=("poll_hour",),
            )
        )
        dated_df = summary_df.withColumn(
            "poll_date", utc.date_of(F.timestamp_seconds(F.col("poll_hour") * utc.HOUR))
        )
        self._summaries.replace_where(
            dated_df,
            utc.epoch_hours_to_dates(hours),
            utc.isin_periods("poll_hour", hours),
        )
        return utc.epoch_hours_to_dates(hours)


class HoldingStream(_PollHourSummaryJob):
    """Maintains holding sessions. A late report can extend or merge sessions, and a resent report can split one.

    Partial sessions are recomputed for the hours affected by each batch. The stored partial sessions for
    those dates and the surrounding dates are then merged into full sessions.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self._runs = build_hold_session_spec(settings, slab_seconds=utc.HOUR)
        self._sessions = PartitionedTable(folder / "sessions", "start_date")

    def summary(self, staged_df: DataFrame) -> DataFrame:
        return build_partial_sessions(
            staged_df, self._runs, self.settings
        ).withColumnRenamed("slab", "poll_hour")

    def accept(self, reports_df: DataFrame) -> None:
        start_dates = self._within_reach(self._summarise_anew(reports_df))
        sessions_df = (
            merge_partial_sessions(
                self._summaries.read(poll_date=self._within_reach(start_dates)),
                self._runs,
                self.settings,
            )
            .withColumn("start_date", utc.date_of("session_start"))
            .where(utc.isin_periods("start_date", start_dates))
        )
        self._sessions.replace_days(sessions_df, start_dates)

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self._sessions.read().drop("start_date")

    def _within_reach(self, dates: Set[date]) -> set[date]:
        """Return the dates that could share a session with `dates`.

        Adds the adjacent dates, and keeps expanding past any date on which a hold may last all day.
        """
        max_gap = self._runs.max_gap
        may_last_all_day = (
            F.sum(F.col("piece_end") - F.col("piece_start") + max_gap)
            >= utc.DAY - max_gap
        )
        reachable_dates, frontier = set(dates), dates
        while new_dates := utc.with_adjacent_days(frontier) - reachable_dates:
            reachable_dates |= new_dates
            per_aircraft = self._summaries.read(poll_date=new_dates).groupBy(
                "poll_date", "icao24"
            )
            frontier = collect_partition_values(
                per_aircraft.agg(may_last_all_day.alias("bridges")).where("bridges"),
                "poll_date",
            )
        return reachable_dates


class LostContactStream(_PollHourSummaryJob):
    """Raises an alert when an airborne aircraft near the airport stops reporting for longer than `active_seconds`.

    Each hourly summary holds only the reports that start or end a period of continuous contact. Alerts are
    partitioned by the date contact resumed. Alerts that ended before a batch's earliest poll date are final. The
    rest are recomputed from the summaries, so a late report that closes a gap retracts its alert.
    """

    _DETAILS = (
        "callsign_clean",
        "latitude",
        "longitude",
        "baro_altitude",
        "distance_km",
    )

    def __init__(
        self,
        folder: Folder,
        settings: Settings = DEFAULTS,
        radius_km: float = ALERT_RADIUS_KM,
    ):
        super().__init__(folder, settings)
        self.radius_km = radius_km
        self._alerts = PartitionedTable(folder / "alerts", "resumed_date")

    def summary(self, staged_df: DataFrame) -> DataFrame:
        poll_time = F.col("poll_timestamp")
        hour_window = Window.partitionBy("icao24", "poll_hour").orderBy(
            "poll_timestamp"
        )
        is_contact_start, is_contact_end = (
            F.coalesce(
                F.abs(poll_time - offset_fn(poll_time).over(hour_window))
                > self.settings.active_seconds,
                F.lit(True),
            )
            for offset_fn in (F.lag, F.lead)
        )
        is_near = F.col("distance_km") <= self.radius_km
        is_watched = (F.col("ends") & ~F.col("on_ground") & is_near).alias("is_watched")
        return (
            staged_df.withColumns({"begins": is_contact_start, "ends": is_contact_end})
            .where("begins OR ends")
            .select(
                "icao24",
                F.col("polled_at_ts").alias("last_polled_at"),
                *self._DETAILS,
                is_watched,
                "poll_hour",
            )
        )

    def accept(self, reports_df: DataFrame) -> None:
        earliest_date = min(self._summarise_anew(reports_df), default=date.max)
        poll_dates = {
            day for (day,) in self._summaries.partitions() if day >= earliest_date
        }
        sightings_df = self._summaries.read(poll_date=poll_dates).drop(
            "poll_hour", "poll_date"
        )
        latest_poll_time = sightings_df.agg(
            F.unix_seconds(F.max("last_polled_at"))
        ).first()[0]
        self._alerts.declare(self._silences(sightings_df, latest_poll_time).schema)
        self._alerts.recover()
        if poll_dates:
            dates_to_rewrite = {*poll_dates, None}
            prior_alerts_df = self._alerts.read(resumed_date=dates_to_rewrite).where(
                utc.date_of("last_polled_at") < earliest_date
            )
            prior_sightings_df = prior_alerts_df.withColumn(
                "is_watched", F.lit(True)
            ).select(*sightings_df.columns)
            alerts_df = self._silences(
                union_by_name([sightings_df, prior_sightings_df]), latest_poll_time
            )
            self._alerts.rewrite(alerts_df, [(day,) for day in dates_to_rewrite])

    def read(self) -> DataFrame:
        """Return the confirmed alerts so far, excluding gaps that have not yet exceeded the threshold."""
        return (
            self._alerts.read()
            .where("is_confirmed")
            .drop("is_confirmed", "resumed_date")
        )

    def _silences(
        self, sightings_df: DataFrame, latest_poll_time: int | None
    ) -> DataFrame:
        max_gap = self.settings.active_seconds
        with_seconds_df = sightings_df.withColumn(
            "second", F.unix_seconds("last_polled_at")
        )
        resumed_at = F.timestamp_seconds("resumed")
        return (
            find_gap_starts(with_seconds_df, ["icao24"], "second", max_gap)
            .where("is_watched")
            .select(
                "icao24",
                "last_polled_at",
                *self._DETAILS,
                resumed_at.alias("resumed_at"),
                (
                    F.coalesce("resumed", F.lit(latest_poll_time)) - F.col("second")
                    > max_gap
                ).alias("is_confirmed"),
                utc.date_of(resumed_at).alias("resumed_date"),
            )
        )
