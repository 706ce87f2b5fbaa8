"""Direct file I/O from tasks, in a folder shared by all executors.

Each task attempt writes to unique file names. Spark then commits a manifest listing the files of successful
attempts, so readers never see duplicate rows or a partial file left by a lost executor.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from glidepath.storage.folders import Folder

MANIFEST = "manifest"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is unescaped and may use `s3a` or `s3n`."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(
    folder_uri: str, stem: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file unique to this task attempt, and yield its name and output stream."""
    name = f"{stem}-{uuid.uuid4().hex[:16]}{suffix}"
    file_system, path = _resolve_filesystem(folder_uri)
    with file_system.open_output_stream(
        posixpath.join(path, name), compression=None, buffer_size=2**20
    ) as stream:
        yield name, stream


def commit_manifest(manifest_df: DataFrame, folder: Folder) -> None:
    """Run the file-writing tasks and save their output rows as the manifest. Fails if the folder already has one."""
    manifest_df.write.parquet((folder.create() / MANIFEST).path)


def read_manifest(folder: Folder) -> DataFrame:
    """Read the manifest written by `commit_manifest`."""
    return folder.spark.read.parquet((folder / MANIFEST).path)
