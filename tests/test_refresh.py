"""Test that incremental updates match a full rebuild, write only changes and can be retried after interruption."""

import pytest
from glidepath.operators.rows import not_matching
from glidepath.plans.upsert import MERGE_COLUMNS, StagedTable
from glidepath.storage import tables
from glidepath.storage.tables import PartitionedTable
from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    day,
    make_messy_reports,
    make_raw_df,
    make_report,
    make_staged_df,
)
from tests.compare import assert_same_rows, list_parquet_files, values


def test_merge_records_action_for_each_row(spark, folder):
    table = StagedTable(folder)
    tied_row = make_report(2 * DAY, icao24="tied")
    table.rebuild(
        make_raw_df(
            spark,
            [
                make_report(icao24="resent"),
                make_report(icao24="no_poll", poll_timestamp=None),
                tied_row,
            ],
        )
    )
    unchanged_files = list_parquet_files(folder / f"ingested_date={day(2)}")

    for sent_at in (DAY, 5 * DAY, 3 * DAY):
        batch = [
            make_report(sent=sent_at, icao24=address) for address in ("resent", "new")
        ]
        batch.append(make_report(sent_at, icao24="no_poll", poll_timestamp=None))
        table.merge(make_raw_df(spark, [*batch, tied_row | {"squawk": "7700"}]))
    assert values(
        table.read(), "icao24", "squawk", "ingested_date", *MERGE_COLUMNS
    ) == [
        ("new", "1200", day(5), "inserted", None),
        ("no_poll", "1200", day(5), "updated", day(0)),
        ("resent", "1200", day(5), "updated", day(0)),
        ("tied", "1200", day(2), "unchanged", None),
    ]
    assert unchanged_files and unchanged_files <= list_parquet_files(folder)


def test_merge_anti_joins_only_on_superseded_keys(spark, folder, monkeypatch):
    table = StagedTable(folder)
    duplicate_row = make_report(2 * DAY)
    existing_rows = [
        make_report(0),
        make_report(1),
        make_report(DAY, icao24="", poll_timestamp=None),
        duplicate_row,
    ]
    table.rebuild(make_raw_df(spark, existing_rows))
    updates = [
        make_report(0, sent=3 * DAY, callsign=None),
        make_report(3 * DAY, icao24="", poll_timestamp=None),
    ]
    batch = [
        *updates,
        *updates,
        duplicate_row,
        make_report(2, icao24=None),
        *(make_report(icao24=str(i)) for i in range(9)),
    ]

    joined_addresses = []

    def spy_anti_join(left_df, right_df, key):
        joined_addresses.extend(values(right_df, "icao24"))
        return not_matching(left_df, right_df, key)

    monkeypatch.setattr(tables, "not_matching", spy_anti_join)
    assert table.merge(make_raw_df(spark, batch)) == {
        (day(0), day(0)),
        (day(3), day(0)),
        (day(1), None),
        (day(3), None),
    }
    assert joined_addresses == ["", "abc123"]
    assert table.merge(make_raw_df(spark, [])) == set()
    assert_same_rows(
        table.read().drop(*MERGE_COLUMNS), make_staged_df(spark, existing_rows + batch)
    )


def test_source_index_breaks_offset_ties_across_batches(spark, folder):
    table, row = StagedTable(folder), make_report()
    for index in (1, 2, 0):
        table.merge(
            make_raw_df(spark, [row | {"squawk": str(index)}]).selectExpr(
                "*", f"{index}L AS source_index"
            )
        )
    assert values(table.read(), "squawk") == ["2"]


def test_incremental_merge_matches_full_rebuild_after_interruption(
    spark, folder, stopped_at
):
    table = StagedTable(folder)
    rows = make_messy_reports(seed=5)
    table.merge(make_raw_df(spark, rows[:150]))
    with stopped_at(PartitionedTable, "_replace"):
        table.merge(make_raw_df(spark, rows[150:]))
    assert table.merge(make_raw_df(spark, rows[100:])) == set()
    assert_same_rows(table.read().drop(*MERGE_COLUMNS), make_staged_df(spark, rows))
