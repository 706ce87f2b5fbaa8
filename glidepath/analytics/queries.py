"""Analytics queries over the raw table of a capture."""

from pyspark.sql import DataFrame, SparkSession

from glidepath.analytics import (
    aircraft,
    airspace,
    arrivals,
    congestion,
    countries,
    estimates,
    go_arounds,
    holds,
    movements,
    separation,
    tracks,
    traffic,
)
from glidepath.models.queries import country_distribution, hourly_traffic, staged_states
from glidepath.models.staging import stage
from glidepath.sources.capture import Capture
from glidepath.storage.scratch import new_scratch_folder
from glidepath.storage.tables import PartitionedTable


def peak_wave_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical traffic by weekday and hour, for comparison with the fixed peak periods."""
    return traffic.compute_weekly_profile(hourly_traffic(spark, data_dir))


def traffic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed traffic waves: consecutive hours with traffic above that day's mean."""
    return traffic.find_waves(hourly_traffic(spark, data_dir))


def hourly_traffic_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled hourly series, with a five-hour moving average and the count from a week earlier."""
    return traffic.fill_missing_hours(hourly_traffic(spark, data_dir))


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft by month and country, with subtotals. These cannot be summed from daily counts."""
    return countries.roll_up_by_month_and_country(staged_states(spark, data_dir))


def country_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten countries and their day-over-day rank changes."""
    return countries.compute_rank_changes(country_distribution(spark, data_dir))


def aircraft_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's activity, most frequent callsign and holding totals over the full history."""
    return aircraft.profile_aircraft(staged_states(spark, data_dir))


def position_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic heat-map cells at three zoom levels."""
    return airspace.build_density_grid(staged_states(spark, data_dir))


def altitude_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return altitude percentiles by distance from the airport, for climbs, descents and level flight."""
    return airspace.compute_altitude_profile(staged_states(spark, data_dir))


def holding_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holding zones as connected components of dense grid cells."""
    return airspace.find_holding_zones(staged_states(spark, data_dir))


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, elapsed time and climb between each aircraft's consecutive positions."""
    return tracks.compute_leg_metrics(staged_states(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses whose positions imply an implausible speed, by day."""
    return tracks.find_position_jumps(track_legs(spark, data_dir))


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous tracks, classified as arrivals, departures or passing traffic."""
    return tracks.summarise_tracks(staged_states(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to draw it on a map."""
    return tracks.simplify_tracks(staged_states(spark, data_dir))


def runway_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landings and take-offs at the airport."""
    return movements.detect_movements(staged_states(spark, data_dir))


def ground_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing with the aircraft's next take-off and its turnaround time."""
    return movements.pair_turnarounds(runway_movements(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival's delay over its last 40 nautical miles, relative to the unimpeded transit time."""
    return arrivals.with_extra_time(
        arrivals.compute_arrival_times(staged_states(spark, data_dir))
    )


def broken_off_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every go-around in the raw and recovered reports, and whether the aircraft then landed or diverted."""
    capture = Capture(spark, data_dir)
    return go_arounds.find_go_arounds(stage(capture.raw().union(capture.recovered())))


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters of two airborne aircraft within three nautical miles laterally and 300 metres vertically."""
    return separation.find_close_approaches(staged_states(spark, data_dir))


def holding_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous holding sessions with their orbit counts."""
    return holds.build_holding_sessions(staged_states(spark, data_dir))


def holding_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of holding events to the ceiling, speed limit and radius."""
    return holds.sweep_thresholds(staged_states(spark, data_dir))


def daily_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delay metrics."""
    return holds.summarise_delays(staged_states(spark, data_dir))


def holding_by_traffic_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holding time, peak queue length and traffic for each hour."""
    return congestion.aggregate_holding_by_hour(staged_states(spark, data_dir))


def holding_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holding stack metrics for each session."""
    return congestion.compute_stack_metrics(holding_sessions(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group holds that overlap in space and time into congestion episodes."""
    return congestion.find_episodes(holding_sessions(spark, data_dir))


def approx_unique_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct aircraft over rolling 1-, 7- and 30-day windows."""
    sketch_table = PartitionedTable(
        new_scratch_folder(spark, "sketches"), "ingested_date"
    )
    sketch_table.append(estimates.build_daily_sketches(staged_states(spark, data_dir)))
    return estimates.estimate_rolling_unique_aircraft(sketch_table.read())


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and distance percentiles per altitude band, for threshold tuning."""
    return estimates.estimate_band_quantiles(staged_states(spark, data_dir))


def approx_frequent_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter addresses in the feed, such as a transponder's factory default."""
    return estimates.find_frequent_addresses(Capture(spark, data_dir).raw())
