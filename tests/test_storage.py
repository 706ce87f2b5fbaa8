"""Tests for date-partitioned tables and the shared scratch folder for intermediate results."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from glidepath.storage import folders, tables
from glidepath.storage.scratch import SHARED_FOLDER_SETTING, new_scratch_folder, spilled
from glidepath.storage.tables import PartitionedTable
from tests.builders import day, make_df
from tests.compare import list_parquet_files, values

SCHEMA = "id bigint, name string, day date"
ROWS = [(1, "a", day(0)), (2, "b", day(1)), (3, "c", day(2)), (4, "d", None)]


@pytest.fixture
def table(spark, folder) -> PartitionedTable:
    table = PartitionedTable(folder / "odd name, 100% é", "day")
    table.append(make_df(spark, ROWS, SCHEMA))
    return table


def content(table: PartitionedTable, **partition_filters) -> list[tuple]:
    return values(table.read(**partition_filters), "id", "name", "day")


def test_read_prunes_partitions(table):
    assert content(table) == ROWS
    assert content(table, day=[day(1), None, day(9)]) == [ROWS[1], ROWS[3]]
    assert content(table, day=[]) == []
    assert len(table.read(day=[day(1)]).inputFiles()) == 1


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, table):
    untouched_files = list_parquet_files(table.folder / f"day={day(0)}")
    for _ in range(2):
        table.replace_days(make_df(spark, [(5, "e", day(1))], SCHEMA), [day(1), day(2)])
    assert content(table) == [ROWS[0], ROWS[3], (5, "e", day(1))]
    assert untouched_files and untouched_files <= list_parquet_files(table.folder)


@pytest.mark.parametrize("is_inherited", [False, True])
def test_empty_partition_is_dropped_but_preexisting_folder_is_kept(
    spark, table, monkeypatch, is_inherited
):
    if is_inherited:
        monkeypatch.setattr(folders, "_made_here", set())
        with pytest.raises(PermissionError):
            table.folder.remove(f"day={day(2)}")
    table.replace_days(make_df(spark, [], SCHEMA), [day(2)])
    assert (
        table.partitions() == {(day(0),), (day(1),), (None,)}
        and len(content(table)) == 3
    )
    assert table.folder.count(
        f"day={day(2)}"
    ) == is_inherited and not list_parquet_files(table.folder / f"day={day(2)}")
    table.append(make_df(spark, ROWS[2:3], SCHEMA))
    assert len(table.partitions()) == 4 and content(table) == ROWS


def test_partition_is_compacted_after_exceeding_max_appends(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDS", 2)
    file_counts = []
    for _ in range(3):
        table.compact(table.append(make_df(spark, ROWS[:1], SCHEMA)))
        file_counts.append(len(list_parquet_files(table.folder / f"day={day(0)}")))
    assert file_counts == [2, 1, 2] and content(table) == ROWS[:1] * 3 + ROWS


def test_replace_all_with_empty_dataframe_truncates_table(spark, table):
    table.replace_all(make_df(spark, ROWS, SCHEMA).repartition(2).where(F.rand() > 2))
    assert content(table) == []


def test_table_is_readable_as_plain_parquet(spark, folder):
    table = PartitionedTable(folder, "day")
    table.append(make_df(spark, ROWS, SCHEMA))
    table.upsert(
        make_df(spark, [(1, "moved", day(1))], SCHEMA), ["id"], [(day(0),), (day(1),)]
    )
    assert values(spark.read.parquet(folder.path), "id", "name", "day") == [
        (1, "moved", day(1)),
        *ROWS[1:],
    ]


def test_added_column_is_null_in_older_files(spark, table):
    table.append(make_df(spark, [(day(0), 7, 5)], "day date, category int, id bigint"))
    assert values(table.read(day=[day(0)]), "id", "name", "category") == [
        (1, "a", None),
        (5, None, 7),
    ]


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="name"):
        table.append(
            make_df(spark, [(5, 1.5, day(0))], "id bigint, name double, day date")
        )
    assert content(table) == ROWS


def test_interrupted_upsert_recovers_without_data_loss(spark, table, stopped_at):
    with stopped_at(PartitionedTable, "_replace"):
        table.upsert(make_df(spark, [(5, "e", day(1))], SCHEMA), ["id"], [(day(1),)])
    # Simulate the worst case: the old partition data is deleted, but the new data isn't in place yet.
    make_df(spark, [], "id bigint, name string").write.parquet(
        (table.folder / f"day={day(1)}").path, "overwrite"
    )
    table.recover()
    assert content(table) == [*ROWS, (5, "e", day(1))]


def test_read_raises_on_missing_table_or_unknown_partition_column(folder, table):
    with pytest.raises(FileNotFoundError):
        PartitionedTable(folder / "missing", "day").read()
    with pytest.raises(ValueError, match="month"):
        table.read(month=[day(0)])


def test_replace_all_does_not_overwrite_unmanaged_data(spark, folder):
    make_df(spark, ROWS, SCHEMA).write.partitionBy("day").parquet(
        (folder / "theirs").path
    )
    original_files = list_parquet_files(folder)
    with pytest.raises(FileExistsError):
        PartitionedTable(folder / "theirs", "day").replace_all(
            make_df(spark, ROWS[:1], SCHEMA)
        )
    assert list_parquet_files(folder) == original_files


def test_path_with_glob_characters_is_rejected(folder):
    with pytest.raises(ValueError, match="pattern"):
        PartitionedTable(folder / "with [brackets]", "day")


def test_truncated_metadata_file_is_treated_as_missing(folder):
    Path(folder.path, "note.json").write_text('{"next": ')
    assert folder.read_note("note.json") is None


def test_spill_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "not_ours").touch()
    with patch.object(type(spark.conf), "get", return_value=str(tmp_path)), spilled(
        spark.range(3)
    ) as spilled_df:
        assert all(str(tmp_path) in file_path for file_path in spilled_df.inputFiles())
        assert spilled_df.count() == 3
    assert (tmp_path / "not_ours").exists() and not list(tmp_path.glob("glidepath-*"))


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_folder(spark, "test")
