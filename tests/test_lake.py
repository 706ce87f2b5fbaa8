"""Tests for lake scans, schema evolution, compaction and reconciliation."""

from pathlib import Path

import pytest
from glidepath.plans.refile import describe_compacted_lake, compact_lake
from glidepath.quality.lake_audit import (
    audit_schema_evolution,
    reconcile,
    build_inventory,
)
from glidepath.schemas import LISTING_SCHEMA
from glidepath.sources.lake import Lake, LakeExport
from glidepath.storage.tables import PartitionedTable
from tests.builders import (
    DAY,
    HOUR,
    MIDNIGHT_OFFSET,
    NAN,
    timestamp_at,
    day,
    make_df,
    make_lake_df,
    lake_row,
    make_raw_df,
    make_report,
)
from tests.compare import assert_same_rows, collect_dicts, values

PARTITION_PATH = "raw/aircraft_states/year=2025/month=03/day=01/hour=12"


def make_lake_export(spark, rows) -> LakeExport:
    return LakeExport(make_lake_df(spark, rows))


@pytest.fixture
def lake(folder) -> Lake:
    return Lake(folder / "my bucket")


def test_scan_reads_only_parquet_files_in_valid_hour_partitions(spark):
    ignored_paths = [
        f"{PARTITION_PATH}/batch_1.parquet.tmp",
        f"{PARTITION_PATH}/batch_1.PARQUET",
        f"trial/{PARTITION_PATH}/batch_1.parquet",
        f"{PARTITION_PATH}.parquet",
        *(
            f"{PARTITION_PATH.replace(*replacement)}/batch_1.parquet"
            for replacement in [
                ("hour=12", "hour=24"),
                ("03/day=01", "02/day=30"),
                ("=03", "=3"),
                ("raw", "RAW"),
            ]
        ),
    ]
    valid_paths = [
        f"{PARTITION_PATH}/batch_1.parquet",
        f"{PARTITION_PATH}/restored/batch_2.parquet",
    ]
    scanned_df = make_lake_export(
        spark,
        [
            lake_row(make_report(), object_name=name)
            for name in ignored_paths + valid_paths
        ],
    ).scan()
    assert values(scanned_df, "object_name", "folder_date", "folder_hour") == [
        (name, day(0), 12) for name in valid_paths
    ]


def test_scan_normalises_rows_and_validates_partition_date(spark):
    rows = [
        lake_row(make_report(sensors="", squawk=""), filed=5 * HOUR),
        lake_row(
            make_report(sensors=" ", squawk=" "),
            ingested_at="2025-03-02T02:59:59+03:00",
        ),
        lake_row(make_report(MIDNIGHT_OFFSET - 1), filed=MIDNIGHT_OFFSET),
        lake_row(make_report(), ingested_at="noon"),
    ]
    assert [
        row[1:]
        for row in values(
            make_lake_export(spark, rows).scan(),
            "source_offset",
            "status",
            "sensors",
            "squawk",
        )
    ] == [
        ("ok", None, None),
        ("ok", " ", " "),
        ("wrong_day", None, "1200"),
        ("bad_time", None, "1200"),
    ]


def test_restored_lake_matches_export_and_prunes_partitions(spark, lake):
    seconds = (0, MIDNIGHT_OFFSET - 1, DAY, 9 * DAY)
    lake_export = make_lake_export(
        spark, [lake_row(make_report(second), filed=second + 60) for second in seconds]
    )
    lake_export.restore(lake)
    Path(lake.bucket.path, PARTITION_PATH, "upload.parquet.tmp").write_text(
        "unfinished"
    )
    for days in (None, [day(0), day(1), day(5)], [day(5)]):
        assert_same_rows(
            *(
                source.scan(days).drop("object_name", "category")
                for source in (lake, lake_export)
            )
        )
    assert len(lake.scan([day(0)]).inputFiles()) == 1


def test_schema_evolution_audit_merges_old_and_new_schemas(spark, folder):
    old_dir = folder / "old files"
    new_dir = folder / "old files, widened"
    schema = "folder_date date, icao24 string, baro_altitude double"
    make_df(
        spark, [(day(0), "a", 5.0)] * 2 + [(day(1), None, NAN)], schema
    ).write.parquet(old_dir.path)
    evolved_df = make_df(
        spark,
        [(day(0), "b", 9.0, None), (day(0), "a", None, 3)],
        f"{schema}, category bigint",
    )
    evolved_df.select(*reversed(evolved_df.columns)).write.parquet(new_dir.path)
    audit_df = audit_schema_evolution(old_dir, new_dir, "category")
    assert values(audit_df, *audit_df.columns) == [
        (day(0), None, 3, 2, 2, 9.0),
        (day(0), 3, 1, 0, 1, None),
        (day(1), None, 1, 1, 0, None),
    ]


def test_compaction_repartitions_by_ingestion_hour_and_merges_files(
    spark, folder, lake
):
    rows = [
        lake_row(make_report(second), file=f"batch_{second}.parquet")
        for second in range(5)
    ]
    rows += [lake_row(make_report(10), filed=HOUR)] * 2 + [
        lake_row(make_report(MIDNIGHT_OFFSET - 1), filed=MIDNIGHT_OFFSET)
    ]
    scanned_df = make_lake_export(
        spark, [*rows, lake_row(make_report(icao24="untimed"), ingested_at=None)]
    ).scan()
    quarantine = PartitionedTable(folder / "quarantine", "folder_date")
    for _ in range(2):
        compact_lake(scanned_df, lake, quarantine)
    summary_df = describe_compacted_lake(lake)
    assert values(summary_df, *summary_df.columns) == [
        (timestamp_at(0), 7, 2, 0, 6, 1),
        (timestamp_at(MIDNIGHT_OFFSET - HOUR), 1, 1, 1, 1, 1),
    ]
    assert values(quarantine.read(), "icao24") == ["untimed"]


def test_compaction_handles_empty_lake(spark, folder, lake):
    compact_lake(
        make_lake_export(spark, []).scan(),
        lake,
        PartitionedTable(folder / "quarantine", "folder_date"),
    )
    assert describe_compacted_lake(lake).isEmpty()


@pytest.mark.usefixtures("many_tasks")
def test_compaction_splits_large_partition_across_tasks(spark, folder, lake):
    rows = [
        lake_row(make_report(second), file=f"batch_{second % 6}.parquet")
        for second in range(200)
    ]
    compact_lake(
        make_lake_export(spark, rows).scan(),
        lake,
        PartitionedTable(folder / "quarantine", "folder_date"),
        rows_per_file=10,
    )
    [hour_stats] = collect_dicts(describe_compacted_lake(lake))
    assert (
        hour_stats["row_count"] == 200
        and 1 < hour_stats["files_written"] <= hour_stats["source_files"] == 6
    )


def test_reconciliation_reports_reload_impact_per_day(spark):
    shared_rows = [make_report(i * DAY) for i in range(3)]
    lake_rows = [*shared_rows, shared_rows[0], make_report(DAY), make_report(2 * DAY)]
    raw_rows = [
        *shared_rows,
        shared_rows[0],
        make_report(2 * DAY),
        make_report(3 * DAY),
    ]
    result_df = reconcile(
        make_lake_export(spark, map(lake_row, lake_rows)).scan(),
        make_raw_df(spark, raw_rows),
    )
    assert values(result_df, *result_df.columns) == [
        (day(0), 1, 0, 0, "in_step"),
        (day(1), 1, 1, 0, "needs_reload"),
        (day(2), 1, 1, 1, "reload_loses_rows"),
        (day(3), 0, 0, 1, "no_lake_data"),
    ]
