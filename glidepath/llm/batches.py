"""Run NumPy code on Arrow batches in slices of bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from glidepath.llm.columns import quoted_col
from glidepath.storage.scratch import new_scratch_folder

# NumPy temporaries take about 10x a slice's size, or about 40x when hashing every word or character.
# A row that exceeds the limit gets its own slice.
MAX_SLICE_VALUES = 8 * 2**20
SMALL_SLICE_VALUES = 2 * 2**20
MAX_SLICE_ROWS = 4096

# Several copies of each batch are held off-heap, so a batch should be no larger than a slice.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_PACKAGE_DIR = Path(__file__).parents[1]
_applications_with_package: set[str] = set()
_ship_package_lock = threading.Lock()


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Reinterpret the bytes of a string or binary column as `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list(cls, column: pa.Array) -> "Ragged":
        """Convert a numeric list column with no null elements. Null lists become empty rows."""
        return cls.from_lengths(
            column.flatten().to_numpy(),
            pc.list_value_length(column).fill_null(0).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by `mask`, preserving all rows."""
        selected_indices = np.flatnonzero(mask)
        return Ragged(
            self.values[selected_indices],
            np.searchsorted(selected_indices, self.offsets),
        )

    def to_binary(self) -> pa.Array:
        """Return the rows as a zero-copy Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def iter_slices(
    column: pa.Array, max_values: int = MAX_SLICE_VALUES
) -> Iterator[slice]:
    """Split a string, binary or list column into slices of at most `MAX_SLICE_ROWS` rows and `max_values` values."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = np.concatenate(
        [[0], np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(column):
        end_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        end = min(max(end_by_size, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, end)
        start = end


def _store_package(spark: SparkSession) -> str:
    """Zip the package into the shared scratch folder and return the file's URI."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = new_scratch_folder(spark, "code")
    name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    file_system, path = folder.locate(name)
    stream = file_system.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    return f"{folder.uri()}/{name}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, so workers can cache vocabularies across tasks."""
    spark_context = spark.sparkContext
    with _ship_package_lock:
        if (
            spark_context.applicationId not in _applications_with_package
            and _PACKAGE_DIR.is_dir()
        ):
            spark_context.addPyFile(_store_package(spark))
            _applications_with_package.add(spark_context.applicationId)


def map_batches(
    df: DataFrame, function: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow` with a function from this package. Lowers `BATCH_BYTES_SETTING` unless it is already set."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    column: Column,
    function: Callable[[pa.Array], Sequence],
    added_ddl: str,
    passthrough_columns: Sequence[str],
    max_slice_values: int = SMALL_SLICE_VALUES,
) -> DataFrame:
    """Apply `function` to slices of `column` and return `passthrough_columns` plus the new columns in `added_ddl`.

    A new column replaces a passthrough column with the same name. All other columns are pruned.
    """
    added_schema = StructType.fromDDL(added_ddl)
    input_df = df.select(
        *(
            quoted_col(name)
            for name in passthrough_columns
            if name.lower() not in added_schema.names
        ),
        column,
    )
    output_schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.columns[-1], max_slice_values):
                *passthrough_arrays, values = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *function(values)], output_schema.names
                )

    return map_batches(
        input_df.toDF(*(f"c{index}" for index in range(len(input_df.columns)))),
        add_columns,
        output_schema,
    )
