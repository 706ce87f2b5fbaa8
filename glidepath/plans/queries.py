"""Batch jobs that run on a capture. Each writes to a new shared scratch folder and returns the stored result."""

from dataclasses import astuple
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.numbers import sum_or_zero
from glidepath.models import COUNTRIES, HOLDING, HOURLY
from glidepath.models.daily import build_daily_models, compute_daily_totals
from glidepath.models.staging import stage
from glidepath.operators.rows import (
    create_literal_df,
    semi_join,
    create_empty_df,
    union_by_name,
    with_optional_column,
)
from glidepath.plans.refile import describe_compacted_lake, compact_lake
from glidepath.plans.upsert import StagedTable
from glidepath.schemas import RAW_SCHEMA
from glidepath.session import run_concurrently
from glidepath.sources.capture import (
    CLOCK,
    EXPIRY_RUNS,
    FIRST_DAY,
    LAST_DAY,
    LEDGER_SPLIT,
    RELOAD_DAY,
    Capture,
)
from glidepath.sources.lake import Lake, LakeExport
from glidepath.sources.messages import decode_messages, get_valid_reports
from glidepath.sources.raw import raw_table, with_partition_columns
from glidepath.storage.scratch import (
    cached,
    checkpoint,
    new_scratch_folder,
    materialise,
)
from glidepath.storage.tables import PartitionedTable


def _count_by(df: DataFrame, group_col: str, name: str) -> DataFrame:
    return df.groupBy(group_col).agg(F.count("*").alias(name))


def staged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from raw data, upsert the messages, and return the rows with their merge actions."""
    capture = Capture(spark, data_dir)
    table = StagedTable(new_scratch_folder(spark, "staged"))
    table.rebuild(capture.raw())
    table.merge(get_valid_reports(decode_messages(capture.messages())))
    return table.read()


def lake_refile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into a new one partitioned by ingestion hour, and return per-partition statistics."""
    root = new_scratch_folder(spark, "refiled")
    lake = Lake(root)
    scanned_df = LakeExport(Capture(spark, data_dir).lake_rows()).scan()
    compact_lake(scanned_df, lake, PartitionedTable(root / "quarantine", "folder_date"))
    return describe_compacted_lake(lake)
