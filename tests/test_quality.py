"""Tests for data quality checks and raw table audits. The invalid rows are synthetic."""

import pytest
from glidepath.quality import raw_audit
from glidepath.storage.tables import PartitionedTable
from tests.builders import (
    DAY,
    HOUR,
    MIDNIGHT_OFFSET,
    NAN,
    timestamp_at,
    day,
    place,
    make_raw_df,
    make_report,
)
from tests.compare import values


def failures(results) -> list[tuple]:
    return [(result.model, result.failures) for result in results if not result.passed]


def test_duplicates_are_classified_by_kind(spark):
    rows = [make_report(icao24="a")] * 3 + [
        make_report(icao24="b"),
        make_report(icao24="b"),
        make_report(icao24="c"),
    ]
    rows += [
        make_report(sent=MIDNIGHT_OFFSET, icao24="c", latitude=None),
        make_report(icao24="d"),
        *[make_report(icao24=None)] * 2,
    ]
    duplicates_df = raw_audit.find_duplicates(make_raw_df(spark, rows))
    assert values(
        duplicates_df,
        "icao24",
        "row_count",
        "message_count",
        "crosses_midnight",
        "kind",
    ) == [
        ("a", 3, 1, False, "redelivered"),
        ("b", 2, 2, False, "same_stamp"),
        ("c", 2, 2, True, "sent_again"),
    ]


def test_constraint_violations_quarantine_entire_rows(spark, folder):
    valid_row = make_report(icao24="ABCdef", squawk=None, true_track=360.0)
    invalid_rows = [
        make_report(icao24="abc123\n", squawk="1280"),
        *[make_report(true_track=NAN, poll_timestamp=None)] * 2,
    ]
    quarantine = PartitionedTable(folder, "ingested_date")
    violations_df = raw_audit.quarantine_violations(
        make_raw_df(spark, [valid_row, *invalid_rows]), quarantine
    )
    assert values(violations_df, "column_name", "test_name", "copies") == [
        ("icao24", "accepted_values", 1),
        ("poll_timestamp", "not_null", 2),
        ("squawk", "accepted_values", 1),
        ("true_track", "accepted_values", 2),
    ]
    assert values(quarantine.read(), "squawk") == ["1200", "1200", "1280"]


def test_staging_funnel_counts_each_row_once_by_ingestion_date(spark):
    rows = [
        make_report(icao24=None, latitude=None),
        make_report(1, latitude=NAN),
        *[make_report(2)] * 3,
        make_report(2, sent=DAY),
    ]
    funnel_df = raw_audit.compute_staging_funnel(
        make_raw_df(spark, [*rows, make_report(3, **place(200))])
    )
    assert values(funnel_df, *funnel_df.columns) == [
        (day(0), 6, 1, 1, 2, 1, 1, 0),
        (day(1), 1, 0, 0, 0, 0, 1, 1),
    ]


def test_receiver_coverage_counts_each_staged_report_once(spark):
    sensor_values = ["[1, 2]", "[1, 1, null]", "[]", "7", "[1", None]
    rows = [
        make_report(sensors="[3]"),
        *(
            make_report(second, sensors=sensors)
            for second, sensors in enumerate(sensor_values)
        ),
    ]
    coverage_df = raw_audit.compute_receiver_coverage(make_raw_df(spark, rows))
    assert values(coverage_df, "receiver", "report_count", "sole_reports") == [
        (1, 2, 1),
        (2, 1, 0),
    ]


def test_feed_gaps_span_days_without_polls(spark):
    polls = [(0, "a"), (600, "a"), (600, "a"), (600, "A"), (1201, None), (9 * DAY, "a")]
    gaps_df = raw_audit.find_feed_gaps(
        make_raw_df(
            spark, [make_report(second, icao24=address) for second, address in polls]
        )
    )
    assert values(gaps_df, *gaps_df.columns) == [
        (timestamp_at(600), timestamp_at(1201), 601, 2, 0),
        (timestamp_at(1201), timestamp_at(9 * DAY), 9 * DAY - 1201, 0, 1),
    ]


def test_ingest_lag_counts_each_message_once(spark):
    rows = [
        make_report(sent=-1.5),
        make_report(sent=600),
        *[make_report(sent=MIDNIGHT_OFFSET)] * 5,
        make_report(poll_timestamp=None),
    ]
    lag_df = raw_audit.measure_ingest_lag(make_raw_df(spark, rows))
    columns = ("message_count", "lag_p50", "lag_max", "late_count", "next_day_count")
    assert values(lag_df, *columns) == [(3, 600, MIDNIGHT_OFFSET, 1, 1)]
