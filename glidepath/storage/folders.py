"""A thin wrapper around a directory on any Hadoop-compatible file system."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("*?[]{}")

# Paths created by this process. Only these may be deleted.
_made_here: set[str] = set()


@lru_cache(maxsize=8)
def _get_hadoop_handles(spark: SparkSession) -> tuple[Any, Any]:
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )


@dataclass(frozen=True)
class Folder:
    """A directory path bound to a Spark session. Only deletes paths created by this process."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if set(self.path) & _GLOB_CHARACTERS:
            raise ValueError(f"Spark would read {self.path} as a pattern")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.below(name))

    def below(self, pattern: str) -> str:
        """Join a name or glob pattern onto the folder's path."""
        return f"{self.path.rstrip('/')}/{pattern}"

    def locate(self, pattern: str = "") -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` for the folder, or for `pattern` within it."""
        path_class, hadoop_conf = _get_hadoop_handles(self.spark)
        path = path_class(self.below(pattern))
        return path.getFileSystem(hadoop_conf), path

    def uri(self) -> str:
        """Return the folder's normalised, fully qualified URI."""
        file_system, path = self.locate()
        return file_system.makeQualified(path).toString().rstrip("/")

    def _glob(self, pattern: str) -> Any:
        file_system, path = self.locate(pattern)
        return file_system.globStatus(path) or []

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        file_system, path = self.locate()
        if not file_system.exists(path) and file_system.mkdirs(path):
            self.record_made([""])
        return self

    def record_made(self, names: Iterable[str]) -> None:
        """Register the given relative paths as created by this process."""
        uri = self.uri()
        _made_here.update(f"{uri}/{name}" for name in names)

    def is_made_here(self, name: str = "") -> bool:
        """Return whether this process created the folder, or the path `name` within it."""
        return f"{self.uri()}/{name}" in _made_here

    def remove(self, name: str) -> None:
        """Recursively delete a path in the folder. Raise `PermissionError` if this process did not create it."""
        if not name or not self.is_made_here(name):
            raise PermissionError(f"{self.below(name)} was not made by this process")
        file_system, path = self.locate(name)
        file_system.delete(path, True)
        _made_here.discard(f"{self.uri()}/{name}")

    def count(self, pattern: str) -> int:
        """Count the paths under the folder that match a glob pattern."""
        return len(self._glob(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON metadata file to the folder."""
        file_system, path = self.locate(name)
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file. Return None if it is missing or was truncated by an interrupted write."""
        file_system, path = self.locate(name)
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()
