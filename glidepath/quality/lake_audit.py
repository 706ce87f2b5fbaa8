"""Lake audits: bucket inventory, reconciliation with the raw table, and schema evolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glidepath.functions import utc
from glidepath.functions.numbers import nan_to_null, sum_or_zero
from glidepath.operators.rows import union_by_name
from glidepath.sources.lake import folder_start, read_with_merged_schema
from glidepath.sources.messages import source_position_columns
from glidepath.storage.folders import Folder


def build_inventory(listing_df: DataFrame) -> DataFrame:
    """Summarize data files, other objects and missing hours per date. Objects outside a partition get a null date."""
    is_data_file = F.isnotnull("folder_start") & F.col("object_name").endswith(
        ".parquet"
    )
    size = F.col("size_bytes")
    hours_with_data = F.collect_set(
        F.when(is_data_file, utc.hour_of("folder_start").cast("int"))
    )
    missing_hours = F.array_except(F.lit(list(range(24))), hours_with_data)
    return (
        listing_df.withColumn("folder_start", folder_start(F.col("object_name")))
        .withColumn("folder_date", utc.date_of("folder_start"))
        .groupBy("folder_date")
        .agg(
            F.count_if(is_data_file).alias("data_files"),
            sum_or_zero(F.when(is_data_file, size)).alias("data_bytes"),
            F.count_if(~is_data_file).alias("other_objects"),
            sum_or_zero(F.when(~is_data_file, size)).alias("other_bytes"),
            F.when(F.isnotnull("folder_date"), missing_hours).alias("missing_hours"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def reconcile(scanned_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count each day's messages in the lake only, the raw table only, or both, and classify the effect of a reload."""
    combined_df = union_by_name(
        df.select(
            utc.date_of("ingested_at").alias("ingested_date"),
            *source_position_columns(df),
            F.lit(True).alias(flag_col),
        )
        for flag_col, df in {
            "in_lake": scanned_df.where("status = 'ok'"),
            "in_raw": raw_df,
        }.items()
    )
    verdict = (
        F.when(F.col("in_both") + F.col("lake_only") == 0, "no_lake_data")
        .when(F.col("raw_only") > 0, "reload_loses_rows")
        .when(F.col("lake_only") > 0, "needs_reload")
        .otherwise("in_step")
    )
    return (
        combined_df.groupBy("ingested_date", *source_position_columns(combined_df))
        .agg(F.max("in_lake").alias("in_lake"), F.max("in_raw").alias("in_raw"))
        .groupBy("ingested_date")
        .agg(
            F.count_if(F.col("in_lake") & F.col("in_raw")).alias("in_both"),
            F.count_if(F.isnull("in_raw")).alias("lake_only"),
            F.count_if(F.isnull("in_lake")).alias("raw_only"),
        )
        .withColumn("verdict", verdict)
    )


def audit_schema_evolution(
    old_folder: Folder, new_folder: Folder, added_col: str
) -> DataFrame:
    """Read old and new stored scans with a merged schema, and summarize them by date and value of `added_col`."""
    old_path = old_folder.locate()[1].toUri().getRawPath()
    return (
        read_with_merged_schema([old_folder, new_folder], StructType())
        .withColumn("is_old", F.col("_metadata.file_path").contains(f"{old_path}/"))
        .groupBy("folder_date", added_col)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_old").alias("old_layout_rows"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.max(nan_to_null("baro_altitude")).alias("max_baro_altitude"),
        )
    )
