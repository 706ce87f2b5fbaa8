"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from glidepath.storage.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _shared_path(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it if needed. Only local mode defaults to a temp directory."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="glidepath-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named scratch folder under the shared checkpoint directory."""
    return (
        Folder(spark, _shared_path(spark)) / f"glidepath-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Use for results that are read in full more than once."""
    _shared_path(df.sparkSession)
    return df.checkpoint()


def _round_trip_parquet(
    df: DataFrame, folder: Folder, compression: str | None = None
) -> DataFrame:
    df.write.parquet(folder.path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating its lineage like `checkpoint`.

    This enables column pruning and gives Spark accurate size statistics, so a join broadcasts the result
    when it is under the session's broadcast threshold and shuffles it otherwise.
    """
    return _round_trip_parquet(
        df, new_scratch_folder(df.sparkSession, "spill"), compression
    )


@contextmanager
def spilled(df: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of `materialise` that deletes the scratch folder on exit."""
    folder = new_scratch_folder(df.sparkSession, "spill")
    try:
        yield _round_trip_parquet(df, folder)
    finally:
        file_system, path = folder.locate()
        file_system.delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
