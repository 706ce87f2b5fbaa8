"""Write pages as WACZ web archives: ZIP files containing a WARC file (as a stored member) and its CDXJ index."""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.batches import map_batches, iter_slices
from glidepath.llm.columns import quoted_col
from glidepath.llm.files import commit_manifest, new_file, read_manifest
from glidepath.llm.warc import Record, compute_digest
from glidepath.storage.folders import Folder
from glidepath.storage.scratch import materialise

MAX_ARCHIVE_BYTES = 2**30

# The index is sorted in memory, so also roll over to a new archive when the index reaches this size.
_MAX_INDEX_BYTES = 32 * 2**20

_WARC_NAME = "data.warc.gz"
_GZIP_LEVEL = 1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PATTERN = re.compile(r"[a-z]+://(?:www\.)?([^/?#]*)([^#]*)")
_UNPRINTABLE_PATTERN = re.compile(r"[^!-~]+")


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _sort_key(url: str) -> str:
    """Return the SURT-style index lookup key: the URL with its host labels reversed."""
    match = _URL_PATTERN.match(url.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"
        if match
        else url.lower()
    )


def _serialise_records(
    pages: Iterator[_Page], captured_at: datetime, limit: int, index_lines: list[bytes]
) -> Iterator[bytes]:
    """Serialise pages as WARC records until the archive is full, appending their CDXJ entries to `index_lines`."""
    warc_date, cdx_timestamp = map(
        captured_at.astimezone(UTC).strftime, ("%Y-%m-%dT%H:%M:%SZ", "%Y%m%d%H%M%S")
    )
    offset = index_bytes = 0
    for page in pages:
        url = (
            _UNPRINTABLE_PATTERN.sub(lambda match: quote(match[0]), page.url)
            if page.url
            else f"urn:page:{page.page_id}"
        )
        digest = compute_digest(page.payload)
        is_revisit = page.original_id is not None
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page.page_id, digest),
            "WARC-Date": warc_date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page.page_id is not None:
            fields["WARC-Page-ID"] = str(page.page_id)
        if is_revisit:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(page.original_id, digest),
            }
        block = _HTTP_HEADER % len(page.payload) + (b"" if is_revisit else page.payload)
        yield (record := Record(fields, block).compressed(_GZIP_LEVEL))

        entry = {
            "url": url,
            "mime": "warc/revisit" if is_revisit else "text/html",
            "status": 200,
        }
        entry |= {
            "digest": f"sha1:{digest}",
            "offset": offset,
            "length": len(record),
            "filename": _WARC_NAME,
        }
        index_lines.append(
            f"{_sort_key(url)} {cdx_timestamp} {json.dumps(entry)}\n".encode()
        )
        offset = offset + len(record)
        index_bytes = index_bytes + len(index_lines[-1])
        if offset >= limit or index_bytes >= _MAX_INDEX_BYTES:
            return


def _add_member(
    archive: zipfile.ZipFile, path: str, compression: int, chunks: Iterable[bytes]
) -> dict:
    """Write one ZIP member and return its resource entry for `datapackage.json`."""
    archive.compression, digest = compression, hashlib.sha256()
    with archive.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    size = archive.getinfo(path).file_size
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    captured_at: datetime,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice].to_pydict().values()
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    pages = chain.from_iterable(map(_Page, *columns) for columns in slices)
    for first_page in pages:
        index_lines: list[bytes] = []
        with new_file(folder_uri, "pages", ".wacz") as (name, stream), zipfile.ZipFile(
            stream, "w"
        ) as archive:
            records = _serialise_records(
                chain([first_page], pages), captured_at, limit, index_lines
            )
            resources = [
                _add_member(
                    archive, f"archive/{_WARC_NAME}", zipfile.ZIP_STORED, records
                ),
                _add_member(
                    archive,
                    "indexes/index.cdxj",
                    zipfile.ZIP_DEFLATED,
                    [b"".join(sorted(index_lines))],
                ),
            ]
            package = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(
                archive,
                "datapackage.json",
                zipfile.ZIP_DEFLATED,
                [json.dumps(package).encode()],
            )
        yield pa.record_batch({"file": [name], "records": [len(index_lines)]})


def write_archives(
    pages_df: DataFrame,
    folder: Folder,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder and return the manifest (`file`, `records`).

    Payloads of at least `min_revisit_bytes` are deduplicated across archives: the page with the lowest id is written
    as a response and the rest as revisit records that reference it. Null HTML becomes an empty payload, and pages are
    never split across records. A null or empty URL becomes `urn:page:<id>`. Rows with a null id are written without
    one, and duplicate rows are retained. Other columns are ignored, and empty input produces an empty manifest.
    """
    payload = F.coalesce(quoted_col(html_col).cast("binary"), F.lit(b""))
    input_df = pages_df.select(
        quoted_col(page_id_col).cast("bigint"),
        F.make_valid_utf8(quoted_col(url_col)),
        payload,
        F.sha2(payload, 256),
    )
    input_df = input_df.toDF("page_id", "url", "payload", "digest")
    # Join back only duplicated payloads. AQE handles the skew when a large share of pages have the same payload.
    duplicates_df = materialise(
        input_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    original_id = F.nullif(F.col("first_id"), F.col("page_id"))
    records_df = input_df.join(duplicates_df, "digest", "left").select(
        "page_id", "url", "payload", original_id.alias("original_id")
    )
    write_partition = partial(
        _write_archives,
        folder_uri=folder.uri(),
        captured_at=captured_at,
        limit=archive_bytes,
    )
    commit_manifest(
        map_batches(records_df, write_partition, "file string, records bigint"), folder
    )
    return read_manifest(folder)
