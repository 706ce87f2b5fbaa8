"""Parquet tables partitioned by day or hour, with partition-level updates."""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glidepath.operators.rows import create_empty_df, not_matching, union_by_name
from glidepath.schemas import merge_schemas
from glidepath.storage.folders import Folder

# A date, or an integer such as an epoch hour.
PartitionValue = date | int | None

# The values of a table's partition columns. A shorter tuple matches all partitions with that prefix.
Partition = tuple[PartitionValue, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMAS_FOLDER = "_schemas"
_DATA_FILE_GLOB = "part-*.parquet"

# A partition is compacted once it holds files from more than this many writes.
MAX_APPENDS = 256


def collect_partition_values(df: DataFrame, column: str) -> set[PartitionValue]:
    """Collect a column's distinct dates or hours. The result size depends on the time range, not the row count."""
    return {value for (value,) in df.select(column).distinct().collect()}


def _format_partition_value(day: PartitionValue) -> str:
    return _NULL_PARTITION if day is None else str(day)


def _parse_partition_value(text: str) -> PartitionValue:
    if text == _NULL_PARTITION:
        return None
    return int(text) if text.lstrip("-").isdecimal() else date.fromisoformat(text)


class PartitionedTable:
    """A plain Parquet table partitioned by date or integer columns. Concurrent writers are not supported.

    Partitions are replaced using Spark's dynamic partition overwrite. The schema is stored alongside the data,
    so columns can be added and reads never have to open files outside the requested partitions.
    """

    def __init__(self, folder: Folder, *partition_by: str, sort_by: str | None = None):
        self.folder = folder
        self.spark = folder.spark
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._schemas = folder / _SCHEMAS_FOLDER
        self._pending = folder / "_pending"

    def schema(self) -> StructType | None:
        """Return the latest schema, covering all columns written so far, or None if the table doesn't exist."""
        versions = map(self._schemas.read_note, reversed(self._schemas.find("*.json")))
        return next(
            (
                StructType.fromJson(schema_json)
                for schema_json in versions
                if schema_json
            ),
            None,
        )

    def declare(self, schema: StructType) -> None:
        """Create the table with the given schema, or add any missing columns to the existing table.

        Creation fails if the folder contains unrelated files, so overwrites only ever affect the table's own data.
        """
        current_schema = self.schema()
        if current_schema is None and set(self.folder.create().find("*")) - {
            _SCHEMAS_FOLDER
        }:
            raise FileExistsError(
                f"{self.folder.path} holds files that were not written as this table"
            )
        merged_schema = merge_schemas(current_schema or StructType(), schema)
        if merged_schema != current_schema:
            self._schemas.write_note(
                f"{self._schemas.count('*.json'):06d}.json", merged_schema.jsonValue()
            )

    def partitions(self, **days: Collection[PartitionValue]) -> set[Partition]:
        """Return the non-empty partitions, optionally filtered by partition column values."""
        pattern = self._pattern(days)
        truncated = (
            marker.rpartition("/")[0]
            for marker in self.folder.find(f"{pattern}/_SUCCESS")
        )
        empty_paths = {
            path
            for path in truncated
            if not self.folder.count(f"{path}/{_DATA_FILE_GLOB}")
        }
        paths = set(self.folder.find(pattern)) - empty_paths
        return {
            tuple(
                _parse_partition_value(part.partition("=")[2])
                for part in path.split("/")
            )
            for path in paths
        }

    def read(self, **days: Collection[PartitionValue]) -> DataFrame:
        """The table, or as in `read(ingested_date=days)` some days of it. Other days aren't listed."""
        pattern = self._pattern(days)
        if not self.folder.count(pattern):
            return self._read([])
        return self._read([self.folder.below(pattern) if days else self.folder.path])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read only the given partitions, which must exist."""
        return self._read(
            [self.folder.below(self._name_of(partition)) for partition in partitions]
        )

    def append(self, df: DataFrame) -> set[Partition]:
        """Append `df` as new files and return the partitions written to."""
        return self._write(df, "append")

    def replace_days(self, df: DataFrame, days: Iterable[PartitionValue]) -> None:
        """Overwrite the given days with `df`, which must not read from this table."""
        self._replace(df, {(day,) for day in days})

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, which must not read from this table."""
        self._replace(df, {()})

    def rewrite(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        """Overwrite the given partitions, and any others present in `df`, with data derived from this table.

        The data is staged before anything is overwritten, so an interrupted run cannot destroy the
        only copy. Call `recover` before reading the table for a rewrite.
        """
        self.declare(df.schema)
        df.write.mode("overwrite").parquet((self._pending / "rows").path)
        self._pending.write_note(
            "partitions.json",
            [list(map(_format_partition_value, values)) for values in partitions],
        )
        self.recover()

    def recover(self) -> None:
        """Complete a rewrite that was staged but not applied, if there is one."""
        pending_partitions = self._pending.read_note("partitions.json")
        if pending_partitions is not None:
            staged_df = self.spark.read.schema(self.schema()).parquet(
                (self._pending / "rows").path
            )
            self._replace(
                staged_df,
                {
                    tuple(map(_parse_partition_value, values))
                    for values in pending_partitions
                },
            )
            self._pending.write_note("partitions.json", None)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        partitions: Collection[Partition],
        matched_df: DataFrame | None = None,
    ) -> None:
        """Upsert `df` by `key`. `partitions` must include every partition that gains or loses a row.

        If the rows that match an existing key are known, pass them as `matched_df` to limit the join to them.
        """
        self._merge(
            df,
            partitions,
            lambda target_df: not_matching(
                target_df, df if matched_df is None else matched_df, key
            ),
        )

    def replace_where(
        self, df: DataFrame, days: Iterable[PartitionValue], condition: Column
    ) -> None:
        """Replace the rows matching `condition` in the given days with `df`."""
        self._merge(
            df, {(day,) for day in days}, lambda target_df: target_df.where(~condition)
        )

    def compact(self, partitions: Iterable[Partition]) -> None:
        """Compact any of the given partitions that hold files from more than `MAX_APPENDS` writes."""

        def is_fragmented(partition: Partition) -> bool:
            pattern = f"{self._name_of(partition)}/{_DATA_FILE_GLOB}"
            if self.folder.count(pattern) <= MAX_APPENDS:
                return False
            # Count distinct writes using Spark's file naming: part-<task>-<write ID>.
            return (
                len(
                    {
                        path.rpartition("/")[2].split("-")[2]
                        for path in self.folder.find(pattern)
                    }
                )
                > MAX_APPENDS
            )

        if fragmented := list(filter(is_fragmented, partitions)):
            self.rewrite(self.read_partitions(fragmented), fragmented)

    def _merge(
        self, df: DataFrame, partitions: Collection[Partition], keep: Callable
    ) -> None:
        self.declare(df.schema)
        self.recover()
        if existing := self._existing(partitions):
            self.rewrite(
                union_by_name([keep(self.read_partitions(existing)), df]), partitions
            )
        else:
            self._write(df, "overwrite")

    def _pattern(self, days: dict[str, Collection[PartitionValue]]) -> str:
        if unknown_columns := days.keys() - set(self.partition_by):
            raise ValueError(
                f"{self.folder.path} is not partitioned by {sorted(unknown_columns)}"
            )
        globs = {
            name: "{"
            + ",".join(sorted(map(_format_partition_value, set(days[name]))))
            + "}"
            for name in days
        }
        return "/".join(f"{name}={globs.get(name, '*')}" for name in self.partition_by)

    def _name_of(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={_format_partition_value(value)}"
            for name, value in zip(self.partition_by, partition)
        )

    def _existing(self, scope: Collection[Partition]) -> set[Partition]:
        if () in scope:
            return self.partitions()
        candidates = self.partitions(
            **{self.partition_by[0]: {prefix[0] for prefix in scope}}
        )
        return {
            values
            for values in candidates
            if any(values[: i + 1] in scope for i in range(len(values)))
        }

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def _write(self, df: DataFrame, mode: str) -> set[Partition]:
        """Write `df` and return the partitions written to.

        Rows are rebalanced to avoid small files, and sorted by `sort_by` or the first column.
        """
        self.declare(df.schema)
        observation = Observation()
        (
            df.hint("rebalance", *self.partition_by)
            .sortWithinPartitions(*self.partition_by, self.sort_by or df.columns[0])
            .observe(
                observation,
                F.collect_set(F.struct(*self.partition_by)).alias("partitions"),
            )
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
            .parquet(self.folder.path)
        )
        partitions = set(map(tuple, observation.get["partitions"]))
        if self.folder.is_made_here():
            self.folder.record_made(
                self._name_of(values[: i + 1])
                for values in partitions
                for i in range(len(values))
            )
        return partitions

    def _replace(self, df: DataFrame, scope: Collection[Partition]) -> None:
        existing = self._existing(scope)
        # Dynamic partition overwrite skips partitions that receive no rows, so clear those explicitly.
        for stale_partition in existing - self._write(df, "overwrite"):
            self._vacate(stale_partition)

    def _vacate(self, partition: Partition) -> None:
        """Delete a partition's folder if this process created it; otherwise truncate it with an empty overwrite."""
        path = self._name_of(partition)
        if self.folder.is_made_here(path):
            self.folder.remove(path)
            if (parent := partition[:-1]) and not self.folder.count(
                f"{self._name_of(parent)}/*"
            ):
                self._vacate(parent)
        else:
            empty_writer = create_empty_df(self.spark, self.schema()).write.partitionBy(
                *self.partition_by
            )
            empty_writer.option("partitionOverwriteMode", "static").parquet(
                self.folder.below(path), "overwrite"
            )
