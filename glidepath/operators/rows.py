"""DataFrame helpers for creation, deduplication, unions and null-safe joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).limit(0).selectExpr(*columns)


def create_literal_df(
    spark: SparkSession, values: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, that can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    arrays = list(zip(*values))
    return (
        spark.createDataFrame(pa.table(arrays, schema.names), schema)
        if arrays
        else create_empty_df(spark, schema)
    )


def latest(rows: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Null is a valid key value.

    Spark also applies the window group limit before the shuffle, so each map task shuffles one row per key
    regardless of the number of duplicates.
    """
    # Lead with a hash of the key: the sort only compares full rows when the first column ties, which is rare for a hash.
    latest_first_window = Window.partitionBy(F.hash(*key), *key).orderBy(
        *map(F.desc, order_by)
    )
    return (
        rows.withColumn("_rank", F.row_number().over(latest_first_window))
        .where("_rank = 1")
        .drop("_rank")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_optional_column(rows: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add the column as a typed null if it is missing, as when none of the source files contain it."""
    return (
        rows
        if name in rows.columns
        else rows.withColumn(name, F.lit(None).cast(data_type))
    )


def semi_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`, using a null-safe left semi join."""
    return _null_safe_join(rows, other_df, key, "left_semi")


def not_matching(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`, using a null-safe left anti join."""
    return _null_safe_join(rows, other_df, key, "left_anti")


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    # AQE can only split skewed keys on the left side of semi and anti joins, so deduplicate the right side.
    keys_df = other_df.select(
        *(F.col(name).alias(f"_other_{name}") for name in key)
    ).distinct()
    return rows.join(
        keys_df, [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key], how
    )


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the metrics of a completed action, or an empty dict if Spark pruned the observed step as empty."""
    try:
        return observation.get
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return {}


def evaluate_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that downstream filters reuse it instead of inlining it."""
    return rows.withColumn(name, F.explode(F.array(expr)))
