"""Data lake of reports, stored as Snappy Parquet and partitioned by `year=YYYY/month=MM/day=DD/hour=HH`."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from glidepath.functions import utc
from glidepath.functions.text import empty_to_null
from glidepath.operators.rows import evaluate_once, create_empty_df
from glidepath.schemas import LAKE_SCHEMA, merge_schemas
from glidepath.storage.folders import Folder

# The lake's prefix within its bucket, and its partition columns.
LAKE_PREFIX = "raw/aircraft_states"
FOLDER_COLUMNS = ("year", "month", "day", "hour")

_HOUR_FOLDER_PATTERN = (
    LAKE_PREFIX + r"/year=(?!0000)(\d{4})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/"
)
_DAY_FOLDER_GLOB = "year=*/month=*/day=*"
_DATA_FILE_GLOB = "[!._]*.parquet"


def folder_start(object_name: Column) -> Column:
    """Return the start of an object's hourly partition, or null if its path has no valid partition."""
    iso_timestamp = F.regexp_replace(
        object_name, rf"(?s)\A(?:{_HOUR_FOLDER_PATTERN})?.*", "$1-$2-$3T$4:00:00Z"
    )
    return iso_timestamp.try_cast("timestamp")


def with_folder_columns(df: DataFrame, timestamp: Column | str) -> DataFrame:
    """Add the partition columns (`FOLDER_COLUMNS`) for the UTC hour of a timestamp."""
    day = utc.date_of(timestamp)
    parts = (
        (F.year(day), 4),
        (F.month(day), 2),
        (F.day(day), 2),
        (utc.hour_of(timestamp), 2),
    )
    padded = (F.lpad(part.cast("string"), width, "0") for part, width in parts)
    return df.withColumns(dict(zip(FOLDER_COLUMNS, padded)))


def filter_data_files(df: DataFrame) -> DataFrame:
    """Keep rows whose `object_name` is a lake data file, and add that file's `folder_start`."""
    object_name = F.col("object_name")
    parquet_df = evaluate_once(
        df.where(object_name.endswith(".parquet")),
        "folder_start",
        folder_start(object_name),
    )
    return parquet_df.where("folder_start IS NOT NULL")


def normalise(df: DataFrame) -> DataFrame:
    """Normalise lake rows for the raw table and validate them against their partition date.

    `status` is 'bad_time' if `ingested_at` is missing or unparseable, 'wrong_day' if its date differs from the
    partition date, and 'ok' otherwise. Rows from non-data files, such as incomplete uploads, are dropped.
    """
    folder_date = utc.date_of("folder_start")
    status = (
        F.when(F.isnull("stamp"), "bad_time")
        .when(utc.date_of("stamp") != folder_date, "wrong_day")
        .otherwise("ok")
    )
    return (
        evaluate_once(
            filter_data_files(df), "stamp", utc.parse_iso(F.col("ingested_at"))
        )
        .withColumns(
            {
                "sensors": empty_to_null("sensors"),
                "squawk": empty_to_null("squawk"),
                "ingested_at": F.col("stamp"),
                "folder_date": folder_date,
                "folder_hour": utc.hour_of("folder_start"),
                "status": status,
            }
        )
        .drop("stamp", "folder_start")
    )


def read_with_merged_schema(
    folders: Sequence[Folder], base_schema: StructType
) -> DataFrame:
    """Read the Parquet files under the given folders in a single scan, matching columns by name.

    Columns not in `base_schema` are preserved, and are null for files that lack them.
    """
    spark = folders[0].spark
    paths = [folder.path for folder in folders]
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    inferred_schema = spark.read.parquet(*paths, mergeSchema=True, **options).schema
    return spark.read.schema(merge_schemas(base_schema, inferred_schema)).parquet(
        *paths, **options
    )


def _day_folder(day: date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


class Lake:
    """Reads and writes the data lake in a bucket or folder."""

    def __init__(self, bucket: Folder):
        self.spark = bucket.spark
        self.bucket = bucket
        self.folder = bucket / LAKE_PREFIX

    def append(self, df: DataFrame) -> None:
        """Append rows that have `FOLDER_COLUMNS`, writing one file per hour, or several for large partitions."""
        self._writer(df.hint("rebalance", *FOLDER_COLUMNS)).mode("append").save(
            self.folder.path
        )

    def replace_hours(self, df: DataFrame) -> None:
        """Overwrite the hourly partitions present in `df`. Each task writes one file per hour in its data."""
        writer = (
            self._writer(df)
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", 0)
        )
        writer.mode("overwrite").save(self.folder.path)

    def files(self, hours: Collection[int]) -> set[str]:
        """Return the bucket-relative paths of the data files for the given epoch hours."""
        folders = sorted(
            f"{_day_folder(*utc.epoch_hours_to_dates([hour]))}/hour={hour % 24:02d}"
            for hour in hours
        )
        return {
            path
            for folder in folders
            for path in self.bucket.find(f"{LAKE_PREFIX}/{folder}/{_DATA_FILE_GLOB}")
        }

    def read(self) -> DataFrame:
        """Read the lake using `LAKE_SCHEMA` plus the partition columns as integers."""
        schema = StructType(
            [
                *LAKE_SCHEMA,
                *(StructField(name, IntegerType()) for name in FOLDER_COLUMNS),
            ]
        )
        if not self.folder.count(_DAY_FOLDER_GLOB):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.folder.path, pathGlobFilter="*.parquet"
        )

    def scan(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default) with `read_with_merged_schema` and apply `normalise`."""
        day_paths = (
            self.folder.find(_DAY_FOLDER_GLOB)
            if days is None
            else sorted(map(_day_folder, set(days)))
        )
        folders = [
            self.folder / path
            for path in day_paths
            if self.folder.count(f"{path}/hour=*/{_DATA_FILE_GLOB}")
        ]
        if not folders:
            return normalise(
                create_empty_df(self.spark, LAKE_SCHEMA).withColumn(
                    "object_name", F.lit("")
                )
            )

        df = read_with_merged_schema(folders, LAKE_SCHEMA)
        relative_path = F.substring_index("_metadata.file_path", f"/{LAKE_PREFIX}/", -1)
        return normalise(
            df.withColumn(
                "object_name", F.concat(F.lit(f"{LAKE_PREFIX}/"), relative_path)
            )
        )

    @staticmethod
    def _writer(df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format("parquet")
            .option("compression", "snappy")
            .partitionBy(*FOLDER_COLUMNS)
        )


class LakeExport:
    """A lake exported as a single table, with each row's source file in `object_name`."""

    def __init__(self, df: DataFrame):
        self.rows = df

    def scan(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the equivalent of `Lake.scan` for the exported lake."""
        if days is None:
            return normalise(self.rows)
        # Object names sort by date, so a range filter can be pushed down to the Parquet scan.
        lower_bound = f"{LAKE_PREFIX}/{_day_folder(min(days, default=date.max))}"
        upper_bound = f"{LAKE_PREFIX}/{_day_folder(max(days, default=date.min))}~"
        in_range_df = self.rows.where(
            F.col("object_name").between(lower_bound, upper_bound)
        )
        return normalise(in_range_df).where(utc.isin_periods("folder_date", days))

    def restore(self, lake: Lake) -> None:
        """Append the rows from exported data files to `lake`, in their original hourly partitions."""
        df = with_folder_columns(filter_data_files(self.rows), "folder_start")
        lake.append(df.drop("object_name", "folder_start"))
