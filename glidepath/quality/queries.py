"""Data quality checks and audits that run on a capture."""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from glidepath.operators.rows import create_literal_df
from glidepath.quality import lake_audit, raw_audit
from glidepath.quality.report import check_models
from glidepath.sources.capture import CLOCK, Capture
from glidepath.sources.lake import LakeExport
from glidepath.storage.scratch import new_scratch_folder
from glidepath.storage.tables import PartitionedTable


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports in the raw table and classify them by cause."""
    return raw_audit.find_duplicates(Capture(spark, data_dir).raw())


def raw_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with missing or invalid values, and return their violations."""
    quarantine = PartitionedTable(
        new_scratch_folder(spark, "violations"), "ingested_date"
    )
    return raw_audit.quarantine_violations(Capture(spark, data_dir).raw(), quarantine)


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped at each staging step, per day."""
    return raw_audit.compute_staging_funnel(Capture(spark, data_dir).raw())


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ground receiver's total reports, exclusive reports and last-seen time."""
    return raw_audit.compute_receiver_coverage(Capture(spark, data_dir).raw())


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages so that they are not mistaken for periods of low traffic."""
    return raw_audit.find_feed_gaps(Capture(spark, data_dir).raw())


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily lag from poll to publication, for use in tuning the replay horizon."""
    return raw_audit.measure_ingest_lag(Capture(spark, data_dir).raw())


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bucket's data files, non-data objects and missing hours by day."""
    return lake_audit.build_inventory(Capture(spark, data_dir).lake_listing())


def lake_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which days of the raw table need a reload from the lake, and which would lose rows if reloaded."""
    capture = Capture(spark, data_dir)
    return lake_audit.reconcile(LakeExport(capture.lake_rows()).scan(), capture.raw())
