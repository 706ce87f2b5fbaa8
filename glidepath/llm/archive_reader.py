"""Read WARC records from ZIP-packaged web archives, such as WACZ files, without extracting them.

`locate_records` reads only the directories and indexes, and returns a filterable DataFrame of byte ranges.
`read_records` distributes those ranges across the cluster, so one large archive is read by many tasks. Corrupt data
doesn't fail the job: an unreadable archive, index line or record produces a row with the reason in `error`.
"""

import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from glidepath.llm import warc
from glidepath.llm.batches import MAX_SLICE_ROWS, MAX_SLICE_VALUES, map_batches
from glidepath.llm.files import MANIFEST, open_file, read_manifest
from glidepath.llm.zip_directory import (
    GZIP_WBITS,
    STORED,
    CorruptArchiveError,
    Member,
    inflate,
    read_directory,
    read_range,
)
from glidepath.storage.folders import Folder
from glidepath.storage.scratch import materialise

# Records that start in the same block of this size go to one task. Reads separated by small gaps are coalesced.
MAX_READ_BYTES = 4 * 2**20
_MAX_GAP_BYTES = 64 * 2**10

_CORRUPTION_ERRORS = (CorruptArchiveError, zlib.error)
_IS_WARC = re.compile(r".*\.warc(\.gz)?").fullmatch
_IS_INDEX = re.compile(r".*\.cdxj?(\.gz)?").fullmatch

_LOCATION_FIELDS = {
    "archive": pa.string(),
    "member": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
}
_LOCATION_SCHEMA = pa.schema(
    _LOCATION_FIELDS | dict.fromkeys(["url", "mime", "error"], pa.string())
)
_WARC_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(
        [*_WARC_HEADER_FIELDS, "http_header", "payload_digest", "error"], pa.string()
    )
    | {"payload": pa.binary()}
)


def list_archives(folder: Folder) -> DataFrame:
    """Return an `archive` column of the files in the folder's manifest, or else all WACZ and ZIP files under it."""
    if folder.count(MANIFEST):
        return read_manifest(folder).select(
            F.concat(F.lit(f"{folder.uri()}/"), "file").alias("archive")
        )
    files_df = folder.spark.read.load(
        folder.path,
        "binaryFile",
        pathGlobFilter="*.{wacz,zip}",
        recursiveFileLookup=True,
    )
    return files_df.select(F.col("path").alias("archive"))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) >= MAX_SLICE_ROWS or buffered_bytes >= MAX_SLICE_VALUES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    """Yield the entries of a CDXJ index, skipping header lines and legacy CDX lines without JSON."""
    chunks, remainder = index.content(file), b""
    for chunk in chain(
        inflate(chunks, GZIP_WBITS) if index.name.endswith(".gz") else chunks, [b"\n"]
    ):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from (
            line for line in lines if b" {" in line and not line.startswith(b"!")
        )


def _iter_record_locations(file: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(file)
    data_offsets = {}
    for member in filter(lambda member: _IS_WARC(member.name), members):
        if member.method == STORED:
            data_offsets[member] = member.data_offset(file)
        else:
            yield {
                "member": member.name,
                "error": "the member is not stored, so it has no ranges to read",
            }
    by_name = {
        name: member
        for member in data_offsets
        for name in (posixpath.basename(member.name), member.name)
    }

    unindexed = dict(data_offsets)
    for index in filter(lambda member: _IS_INDEX(member.name), members):
        for line in _read_index_lines(file, index):
            try:
                entry = json.loads(line[line.index(b" {") :])
                member, offset, length = (
                    by_name[entry["filename"]],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if not 0 <= offset < offset + length <= member.size:
                    raise CorruptArchiveError("the range lies outside its member")
            except (KeyError, TypeError, ValueError) as error:
                yield {"member": index.name, "error": f"unusable index line: {error!r}"}
                continue
            unindexed.pop(member, None)
            metadata = {
                name: str(entry[name]) for name in ("url", "mime") if name in entry
            }
            yield {
                "member": member.name,
                "offset": data_offsets[member] + offset,
                "length": length,
                **metadata,
            }

    for member, offset in unindexed.items():
        end = offset + member.size
        for length in (
            warc.gzip_lengths if member.name.endswith(".gz") else warc.plain_lengths
        )(member.content(file)):
            yield {
                "member": member.name,
                "offset": offset,
                "length": min(length, end - offset),
            }
            offset += length


def _locate_archive_records(archive: str) -> Iterator[dict]:
    with open_file(archive) as file:
        try:
            yield from (
                {"archive": archive, **location}
                for location in _iter_record_locations(file)
            )
        except _CORRUPTION_ERRORS as error:
            yield {"archive": archive, "error": str(error)}


def _choose_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count to prevent AQE coalescing, as these rows are tiny but costly to process."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def locate_records(archives_df: DataFrame) -> DataFrame:
    """Return the `member`, `offset` and `length` of every record in each distinct, non-null `archive`.

    Indexes also provide `url` and `mime`. A WARC member that no index references is scanned for records instead.
    """

    def locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["archive"].to_pylist())
        return _to_record_batches(
            chain.from_iterable(map(_locate_archive_records, uris)), _LOCATION_SCHEMA
        )

    partitioned_df = (
        archives_df.select("archive")
        .dropna()
        .repartition(_choose_partition_count(archives_df), "archive")
        .distinct()
    )
    return map_batches(
        partitioned_df, locate_partition, from_arrow_schema(_LOCATION_SCHEMA)
    )


def _group_nearby_locations(locations: Iterable[dict]) -> Iterator[list[dict]]:
    """Group locations, already sorted by offset, so that each group can be fetched with one range read."""
    group, end = [], 0
    for location in locations:
        if group and (
            location["offset"] - end > _MAX_GAP_BYTES
            or location["offset"] - group[0]["offset"] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(location)
        end = location["offset"] + location["length"]
    yield group


def _parse_record(raw_record: bytes) -> dict:
    try:
        record = warc.Record.parse(raw_record)
    except _CORRUPTION_ERRORS as error:
        return {"error": str(error)}
    row = {
        column: record.fields.get(name) for column, name in _WARC_HEADER_FIELDS.items()
    }
    row["http_header"], payload = record.http_parts()
    if row["record_type"] != "revisit":
        row |= {"payload": payload, "payload_digest": warc.compute_digest(payload)}
        declared_sha1 = re.fullmatch(
            r"sha1:([A-Z2-7]{32})", row["declared_digest"] or ""
        )
        if declared_sha1 and declared_sha1[1] != row["payload_digest"]:
            row["error"] = "the payload doesn't match its digest"
    return row


def _read(locations: Iterable[dict]) -> Iterator[dict]:
    for (archive, error), archive_locations in groupby(
        locations, itemgetter("archive", "error")
    ):
        if error is not None:
            yield from archive_locations
            continue
        with open_file(archive) as file:
            for group in _group_nearby_locations(archive_locations):
                start = group[0]["offset"]
                data = read_range(
                    file,
                    start,
                    max(location["offset"] + location["length"] for location in group)
                    - start,
                )
                for location in group:
                    relative_offset = location["offset"] - start
                    yield location | _parse_record(
                        data[relative_offset : relative_offset + location["length"]]
                    )


def read_records(locations_df: DataFrame) -> DataFrame:
    """Read the record for each row from `locate_records`, including duplicates, with its main fields as columns.

    `payload_digest` is computed from `payload`; both are null for revisit records. Extra input columns are ignored.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _read(location for batch in batches for location in batch.to_pylist()),
            _RECORD_SCHEMA,
        )

    is_incomplete = F.isnull("archive") | F.isnull("offset") | F.isnull("length")
    error = F.coalesce("error", F.when(is_incomplete, "the row has no range"))
    ranges_df = locations_df.select(*_LOCATION_FIELDS, error.alias("error"))
    partitioned_df = ranges_df.repartition(
        _choose_partition_count(ranges_df),
        "archive",
        F.expr(f"offset div {MAX_READ_BYTES}"),
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("archive", "error", "offset"),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def describe_captures(records_df: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `url`, `record_type` and `error`, plus the size and digest of its full payload.

    A revisit record gets its size and digest from the response it references, in any archive, and `refers_to` is
    set to that response's `page_id`. All three are null if the response is missing from the input.
    """
    columns = [
        "record_id",
        "refers_to",
        "record_type",
        "page_id",
        "url",
        "error",
        "payload_digest",
    ]
    metadata_df = materialise(
        records_df.select(
            *columns, F.octet_length("payload").cast("bigint").alias("payload_bytes")
        )
    )
    response = F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
        "response"
    )
    responses_df = (
        metadata_df.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(response)
    )
    base_columns = ["page_id", "url", "record_type", "error"]
    revisits_df = metadata_df.where("record_type = 'revisit'").join(
        materialise(responses_df), "refers_to", "left"
    )
    return (
        metadata_df.where("NOT record_type <=> 'revisit'")
        .selectExpr(
            *base_columns,
            "string(NULL) AS refers_to",
            "payload_bytes",
            "payload_digest",
        )
        .union(revisits_df.select(*base_columns, "response.*"))
    )
