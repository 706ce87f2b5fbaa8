"""Round-trip tests for web archives, and ZIP parser tests using Python's zipfile as the reference."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from glidepath.llm import queries, warc
from glidepath.llm.archive_reader import (
    describe_captures,
    list_archives,
    locate_records,
    read_records,
)
from glidepath.llm.archive_writer import write_archives
from glidepath.llm.zip_directory import CorruptArchiveError, read_directory
from glidepath.operators.rows import create_literal_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOW = datetime(2025, 4, 10, tzinfo=UTC)


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (method, data) in members.items():
            archive.writestr(name, data, method)
    return buffer.getvalue()


def _make_warc_resource(payload):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(payload), payload)
    )


def _read(folder):
    return read_records(locate_records(list_archives(folder)))


@pytest.mark.parametrize("is_zip64", [False, True])
def test_read_directory_returns_all_members(monkeypatch, is_zip64):
    if is_zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    members = {
        "a": (0, b"stored " * 9),
        "zwölf/ß": (8, b"deflated " * 400_000),
        "b": (0, b"x"),
        "c": (8, b""),
    }
    content = _make_zip(
        members, comment=b"a comment with PK\x05\x06 in it, and enough after that"
    )
    assert (b"PK\x06\x06" in content) == is_zip64
    file = pa.BufferReader(content)
    assert {
        entry.name: (entry.method, b"".join(entry.content(file)))
        for entry in read_directory(file)
    } == members


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as stream:
        stream.seek(5 * 2**30)
        with zipfile.ZipFile(stream, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_directory(file)
        assert (member.header_offset, b"".join(member.content(file))) == (
            5 * 2**30,
            b"away",
        )


def test_truncated_zip_raises_corrupt_archive_error():
    content = _make_zip({"a": (0, b"abc")})
    for size in range(len(content)):
        with pytest.raises(CorruptArchiveError):
            read_directory(pa.BufferReader(content[:size]))


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_finds_unindexed_records_for_any_chunk_size(chunk_size):
    uncompressed = [
        _make_warc_resource(payload)
        for payload in (b"", b"\r\n\r\nWARC/1.0\r\n", b"x" * 500)
    ]
    for records, scan_lengths in (
        (uncompressed, warc.plain_lengths),
        (list(map(gzip.compress, uncompressed)), warc.gzip_lengths),
    ):
        data = b"".join(records)
        chunks = (
            data[start : start + chunk_size]
            for start in range(0, len(data), chunk_size)
        )
        assert list(scan_lengths(chunks)) == list(map(len, records))


def test_pages_round_trip_with_revisits_across_archives(spark, folder, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (9, "http://a.example/ü x\r\nWARC-Type: forged", warc_like_html),
        (4, None, warc_like_html),
        (5, "", None),
        (6, "u", ""),
    ]
    pages += [
        (7, "u", "long " * 400_000),
        (7, "u", "long " * 400_000),
        (None, "u", warc_like_html),
        (None, "u", "alone"),
    ]
    pages_df = create_literal_df(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS digest"
    )
    manifest = write_archives(pages_df, folder, NOW, archive_bytes=1).collect()
    (tmp_path / "pages-lost.wacz").write_bytes(b"what a lost executor left")

    assert len(manifest) == len(pages)
    captures_df = describe_captures(_read(folder))
    captures_df = captures_df.select(
        "page_id", "refers_to", "payload_bytes", "payload_digest", "error"
    )
    original_ids = ["4", None, None, "5", None, None, "4", None]
    expected = [
        (
            page_id and str(page_id),
            original_id,
            len((html or "").encode()),
            _digest(html),
            None,
        )
        for (page_id, _, html), original_id in zip(pages, original_ids)
    ]
    assert sorted(map(tuple, captures_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert (
        _read(folder).where("page_id = '4'").first()["payload"]
        == warc_like_html.encode()
    )


def test_archives_conform_to_formats_and_support_random_access(spark, folder):
    pages_df = create_literal_df(
        spark,
        [(n, f"https://www.b.example/{n}", "abc"[n % 3]) for n in range(30)],
        PAGE_SCHEMA,
    )
    (entry,) = write_archives(
        pages_df.coalesce(1), folder, NOW, min_revisit_bytes=2
    ).collect()
    with zipfile.ZipFile(folder.below(entry.file)) as archive:
        assert archive.testzip() is None
        assert (
            gzip.decompress(archive.read("archive/data.warc.gz")).count(
                b"WARC-Type: response"
            )
            == 30
        )
        assert archive.read("indexes/index.cdxj").startswith(
            b"example,b)/0 20250410000000 {"
        )
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == "sha256:"
                + hashlib.sha256(archive.read(resource["path"])).hexdigest()
            )
    location_df = locate_records(list_archives(folder)).where(
        "url = 'https://www.b.example/17'"
    )
    assert [
        (row.page_id, row.payload) for row in read_records(location_df).collect()
    ] == [("17", b"c")]


def test_reads_third_party_archives_and_reports_corruption(spark, folder, tmp_path):
    # The corruption below is synthetic.
    valid_record = _make_warc_resource(b"indexed")
    bad_digest_record = _make_warc_resource(b"x").replace(
        b"WARC-Type", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nX"
    )
    byte_ranges = [
        (0, len(valid_record)),
        (len(valid_record), len(bad_digest_record)),
        (3, 20),
        (0, 10**9),
    ]
    index_lines = [
        f'key 0 {{"filename": "a.warc", "offset": "{offset}", "length": "{size}"}}'
        for offset, size in byte_ranges
    ]
    members = {
        "archive/a.warc": (0, valid_record + bad_digest_record),
        "archive/b.warc.gz": (
            0,
            gzip.compress(_make_warc_resource(b"scanned"))
            + gzip.compress(_make_warc_resource(b"too")),
        ),
        "archive/c.warc": (8, valid_record),
        "indexes/index.cdx.gz": (
            0,
            b"".join(gzip.compress(f"{line}\n".encode()) for line in index_lines),
        ),
    }
    (tmp_path / "deep folder").mkdir()
    (tmp_path / "deep folder" / "other.wacz").write_bytes(_make_zip(members))
    (tmp_path / "broken.zip").write_bytes(b"not a ZIP file")
    rows = _read(folder).collect()
    assert sorted(row.payload for row in rows if row.error is None) == [
        b"indexed",
        b"scanned",
        b"too",
    ]
    errors = " ".join(row.error for row in rows if row.error)
    assert len(rows) == 8
    assert all(
        message in errors
        for message in (
            "digest",
            "no WARC header",
            "outside",
            "not stored",
            "no ZIP directory",
        )
    )


def test_empty_input_produces_no_records(spark, folder):
    write_archives(create_literal_df(spark, [], PAGE_SCHEMA), folder, NOW)
    assert describe_captures(_read(folder)).collect() == []


def test_archived_pages_query_matches_source_digests(spark, data_dir):
    pages = queries.read_table(spark, data_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            len(page.html.encode()),
            _digest(page.html),
            "response",
            None,
            None,
        )
        for page in pages
    ]
    assert sorted(
        map(tuple, queries.archived_pages(spark, data_dir).collect())
    ) == sorted(expected)
