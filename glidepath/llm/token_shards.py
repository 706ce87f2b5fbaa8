"""Write documents as token ID matrices for training, without splitting any document that fits in one sequence.

Documents are hash-partitioned into shards. Each shard is packed with best-fit decreasing (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024) and written as one file readable by `numpy.load`:

    input_ids     rows x sequence length, padded with the end-of-document token
    position_ids  same shape; restarts at 0 in each segment, and is 0 in the padding
    cu_seqlens    0 followed by the cumulative segment lengths of each row, concatenated across rows
    segment_counts  the number of segments in each row
    doc_ids, has_doc_id, starts  for each segment, its source document and its token offset in that document
"""

import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import MAX_SLICE_VALUES, Ragged, map_batches, iter_slices
from glidepath.llm.columns import quoted_col, utf8_text_col
from glidepath.llm.files import commit_manifest, new_file, open_file, read_manifest
from glidepath.llm.tokens import DocumentTokenizer
from glidepath.storage.folders import Folder
from glidepath.storage.scratch import materialise

SEQUENCE_LENGTH = 2048
SHARD_BYTES = 32 * 2**20

# Per-document memory overhead in a task, excluding the text.
_DOCUMENT_BYTES = 128

# Duplicates of a row are spread across shards if their total size exceeds this fraction of a shard.
_SKEW_THRESHOLD = 1 / 8

_MANIFEST_SCHEMA = (
    "shard bigint, file string, sequences bigint, segments bigint, tokens bigint"
)
_SEQUENCE_COLUMNS = {
    "shard": "bigint",
    "row": "bigint",
    "input_ids": "binary",
    "position_ids": "binary",
    "cu_seqlens": "array<int>",
    "doc_ids": "array<bigint>",
    "starts": "array<bigint>",
}


class CapacityTree:
    """Segment tree that indexes rows by remaining capacity, for best-fit lookups in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, remaining: int) -> None:
        """Add a row with the given remaining capacity."""
        self._rows[remaining].append(row)
        self._update(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting row for `length` and return it with its remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._update(remaining)
        return row, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._rows[remaining] else 0
        while node and self._most_room[node] != max_remaining:
            self._most_room[node] = max_remaining
            node, max_remaining = node // 2, max(
                max_remaining, self._most_room[node ^ 1]
            )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of length 1 to `capacity` and return the item indices in each row. Ties keep their input order."""
    tree = CapacityTree(capacity)
    rows: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        row, remaining = tree.take(lengths[item]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.add(row, remaining - lengths[item])
    return rows


def _pack_shard(
    documents: Sequence[tuple[int | None, np.ndarray]], length: int, pad_id: np.generic
) -> dict:
    """Pack tokenized documents into fixed-length sequences and return the shard's arrays by name."""
    segments = [
        (doc_id, start, ids[start : start + length])
        for doc_id, ids in documents
        for start in range(0, len(ids), length)
    ]
    rows = best_fit_decreasing([len(ids) for _, _, ids in segments], length)
    positions = np.arange(length, dtype="<u2" if length <= 2**16 else "<u4")
    input_ids = np.full((len(rows), length), pad_id)
    position_ids = np.zeros((len(rows), length), positions.dtype)
    cu_seqlens, doc_ids, starts = [], [], []
    for row, segment_indices in enumerate(rows):
        cu_seqlens.append(0)
        for doc_id, start, ids in map(segments.__getitem__, segment_indices):
            span = slice(cu_seqlens[-1], cu_seqlens[-1] + len(ids))
            input_ids[row, span], position_ids[row, span] = ids, positions[: len(ids)]
            cu_seqlens.append(span.stop)
            doc_ids.append(doc_id)
            starts.append(start)
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": np.array(cu_seqlens, np.int32),
        "segment_counts": np.array(list(map(len, rows)), np.int32),
        "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids], np.int64),
        "has_doc_id": np.array([doc_id is not None for doc_id in doc_ids], bool),
        "starts": np.array(starts, np.int64),
    }


def _save_npz(arrays: dict[str, np.ndarray], stream: pa.NativeFile) -> None:
    """Write an NPZ file. `input_ids` is uncompressed so that loaders can memory-map it; the rest is deflated."""
    with zipfile.ZipFile(stream, "w", compresslevel=1) as archive:
        for name, array in arrays.items():
            archive.compression = (
                zipfile.ZIP_STORED if name == "input_ids" else zipfile.ZIP_DEFLATED
            )
            with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                np.lib.format.write_array(member, array)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    tokenizer: DocumentTokenizer,
    length: int,
) -> Iterator[pa.RecordBatch]:
    shard, documents = None, []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            shard = batch["shard"][0].as_py()
            encoded = zip(
                batch["doc_id"][row_slice].to_pylist(),
                tokenizer.encode(batch["text"][row_slice]),
            )
            documents += chain.from_iterable(
                map(repeat, encoded, batch["copies"][row_slice].to_pylist())
            )
    if documents:
        arrays = _pack_shard(documents, length, tokenizer.dtype.type(tokenizer.end_id))
        with new_file(folder_uri, f"shard-{shard:07d}", ".npz") as (name, stream):
            _save_npz(arrays, stream)
        counts = {
            "sequences": len(arrays["input_ids"]),
            "segments": len(arrays["starts"]),
        }
        num_tokens = sum(len(ids) for _, ids in documents)
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "file": name, **counts, "tokens": num_tokens}]
        )


def _partition_by_shard(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Repartition into one partition per `shard`, with `copies` giving the number of input rows each row represents.

    To avoid skew, heavily duplicated rows are aggregated before the shuffle and their count is split across shards.
    """
    hashed_df = df.withColumn("lot", F.xxhash64("doc_id", "text"))
    total_bytes = F.sum(F.octet_length("text") + _DOCUMENT_BYTES)
    stats_df = materialise(
        hashed_df.groupBy("lot").agg(
            total_bytes.alias("bytes"), F.count("*").alias("count")
        )
    )
    num_shards = (stats_df.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes + 1
    hot_keys_df = materialise(
        stats_df.where(
            (F.col("count") > 1) & (F.col("bytes") > shard_bytes * _SKEW_THRESHOLD)
        ).select("lot")
    )
    salted_df = (
        hashed_df.join(hot_keys_df, "lot", "left_semi")
        .groupBy(*hashed_df.columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0L, least(count, {num_shards}) - 1)) AS turn"
        )
        .selectExpr(
            *hashed_df.columns,
            "turn",
            f"(count - turn - 1) div {num_shards} + 1 AS copies",
        )
    )
    return (
        hashed_df.join(hot_keys_df, "lot", "left_anti")
        .selectExpr(*hashed_df.columns, "0L AS turn", "1L AS copies")
        .union(salted_df)
        .selectExpr(
            "doc_id",
            "text",
            "copies",
            f"int((pmod(lot, {num_shards}) + turn) % {num_shards}) AS shard",
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("doc_id", "text")
    )


def write_token_shards(
    documents: DataFrame,
    folder: Folder,
    tokenizer: DocumentTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all documents to a new folder, with about `shard_bytes` of text per shard, and return the manifest.

    A document longer than `sequence_length` is split into full sequences and a remainder, which is packed like any
    other segment; no tokens are dropped. Null and empty text produce only the end-of-document token. Every input row
    is written, including rows with a null ID and all duplicates. Segments of equal length are packed in document ID
    order, so the output is independent of the input partitioning. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    if min(sequence_length, shard_bytes) < 1:
        raise ValueError("sequences and shards must have a positive size")
    input_df = documents.select(
        quoted_col(id_col).cast("bigint").alias("doc_id"),
        utf8_text_col(text_col).alias("text"),
    )
    write = partial(
        _write_shard,
        folder_uri=folder.uri(),
        tokenizer=tokenizer,
        length=sequence_length,
    )
    commit_manifest(
        map_batches(
            _partition_by_shard(input_df, shard_bytes), write, _MANIFEST_SCHEMA
        ),
        folder,
    )
    return read_manifest(folder)


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder_uri}/{entry['file']}") as stream, np.load(
            stream
        ) as npz:
            arrays = dict(npz)
        num_rows, length = arrays["input_ids"].shape
        counts = arrays["segment_counts"]
        widths = np.full(num_rows, length)
        columns = [
            np.full(num_rows, entry["shard"]),
            np.arange(num_rows),
            Ragged.from_lengths(arrays["input_ids"].ravel(), widths).to_binary(),
            Ragged.from_lengths(arrays["position_ids"].ravel(), widths).to_binary(),
            Ragged.from_lengths(arrays["cu_seqlens"], counts + 1).to_list(),
            Ragged.from_lengths(
                np.ma.array(arrays["doc_ids"], mask=~arrays["has_doc_id"]), counts
            ).to_list(),
            Ragged.from_lengths(arrays["starts"], counts).to_list(),
        ]
        yield from pa.table(columns, list(_SEQUENCE_COLUMNS)).to_batches(
            MAX_SLICE_VALUES // (4 * length) + 1
        )


def read_token_shards(folder: Folder) -> DataFrame:
    """Read token shards into a DataFrame with one row per sequence.

    The columns are `shard`, `row`, `input_ids` and `position_ids` (both binary), `cu_seqlens`, `doc_ids` and `starts`.
    """
    manifest_df = read_manifest(folder).select("shard", "file")
    partitioned_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), F.col("shard").cast("int")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SEQUENCE_COLUMNS.items()
    )
    return map_batches(
        partitioned_df, partial(_read_shards, folder_uri=folder.uri()), schema
    )
