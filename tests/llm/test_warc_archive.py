import gzip
import zlib
from base64 import b32encode
from dataclasses import replace
from hashlib import sha1, sha256

import pyarrow as pa
import pytest
from pyarrow.fs import SubTreeFileSystem

from landloom.llm import warc_archive
from landloom.llm.warc_archive import (
    ArchiveSettings,
    read_archive,
    read_manifest,
    restore_pages,
    write_archive,
)
from landloom.llm.task_storage import to_arrow_uri, open_storage
from tests.llm.corpus import make_df, generate_text, records, with_conflicting_columns

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
SETTINGS = ArchiveSettings(file_bytes=6000, min_ranges=3)

# Synthetic test data: a page that mimics a WARC record, and a URL that attempts header injection.
FAKE_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    (n, f"http://a.test/{n}", generate_text(80, n if n % 3 else "hot"))
    for n in range(10, 130)
]
ROWS += [
    (1, None, None),
    (2, "", ""),
    (3, "http://é.test/a b\r\nWARC-Type: x", FAKE_WARC_RECORD),
]
ROWS += [(4, "u", "twice"), (4, "u", "twice"), (4, "v", "other"), (None, "w", "other")]
ROWS += [(-5, "long", generate_text(40_000, "long"))]


def read_archive_files(archive_dir) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_conflicting_columns(make_df(spark, PAGES, ROWS), "payload", "shard")
    write_archive(pages_df, str(archive_dir), SETTINGS)
    return archive_dir


def test_round_trips_pages_and_deduplicates_payloads(spark, archive):
    warc_records = records(read_archive(spark, str(archive)))
    responses = {
        row["record_id"]: row
        for row in warc_records
        if row["record_type"] == "response"
    }
    pages = []
    for row in warc_records:
        original = responses[row["refers_to_record"] or row["record_id"]]
        payload = original["payload"]
        assert row["refers_to"] == (None if row is original else original["page_id"])
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == b32encode(sha1(payload).digest()).decode()
        pages.append((row["page_id"], payload.decode()))
    assert sorted(pages, key=str) == sorted(
        ((page_id, html or "") for page_id, _, html in ROWS), key=str
    )
    assert len({row["record_id"] for row in warc_records}) == len(ROWS)
    assert len(responses) == len({html for _, html in pages})
    for row in responses.values():
        matching_ids = [
            page_id
            for page_id, html in pages
            if page_id and html.encode() == row["payload"]
        ]
        assert row["page_id"] == min(matching_ids)
    urls = {row["url"] for row in warc_records}
    assert {"about:blank", "http://%C3%A9.test/a%20b%0D%0AWARC-Type:%20x"} < urls


def test_restore_pages_resolves_html_for_revisit_records(spark, archive):
    pages = [
        (row["page_id"], row["html"])
        for row in records(restore_pages(spark, str(archive)))
    ]
    assert sorted(pages, key=str) == sorted(
        ((page_id, html or "") for page_id, _, html in ROWS), key=str
    )


def test_files_roll_over_by_compressed_size_in_page_order(spark, archive):
    manifest = sorted(
        records(read_manifest(spark, str(archive))), key=lambda row: row["file"]
    )
    files = read_archive_files(archive)
    assert [row["file"] for row in manifest] == list(files) and len(files) > 9
    assert len({name[:11] for name in files}) > 1 and not list(archive.glob("_drafts*"))
    bounds = [
        row[column] for row in manifest for column in ("first_page_id", "last_page_id")
    ]
    assert bounds[-1] is None and list(filter(None, bounds)) == sorted(
        filter(None, bounds)
    )
    for row in manifest:
        content, n_members = files[row["file"]], 0
        assert (len(content), sha256(content).hexdigest()) == (
            row["bytes"],
            row["sha256"],
        )
        assert len(content) <= SETTINGS.file_bytes or row["records"] == 1
        while content:
            decompressor = zlib.decompressobj(31)
            assert decompressor.decompress(content).startswith(
                b"WARC/1.1\r\nWARC-Type: "
            )
            content = decompressor.unused_data
            n_members = n_members + 1
        assert n_members == row["records"] + 1


def test_interrupted_write_is_unreadable_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch, nothing_fits
):
    pages_df = make_df(spark, PAGES, ROWS[::-1]).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warc_archive.Location, "mark_complete", None)
        write_archive(pages_df, str(tmp_path), SETTINGS)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(pages_df, str(tmp_path), SETTINGS)
    assert read_archive_files(tmp_path) == read_archive_files(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), SETTINGS)


def test_small_payloads_skip_deduplication_and_corruption_is_detected(spark, tmp_path):
    pages_df = make_df(spark, PAGES, [(1, "a", "tiny"), (2, "b", "tiny")])
    write_archive(
        pages_df, str(tmp_path), replace(SETTINGS, min_revisit_bytes=5, min_ranges=1)
    )
    assert (
        read_archive(spark, str(tmp_path)).filter("record_type = 'response'").count()
        == 2
    )
    (file,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload to trigger the integrity check.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"tiny", b"tinx"))
    )
    with pytest.raises(Exception, match="was altered"):
        read_archive(spark, str(tmp_path)).collect()


def test_converts_object_store_uris_to_pyarrow_format():
    # The bucket and account names are fictitious.
    assert to_arrow_uri("s3a://my.blob.bucket/a%20b") == "s3://my.blob.bucket/a%20b"
    assert to_arrow_uri("s3n://bucket/a") == "s3://bucket/a"
    assert (
        to_arrow_uri("wasbs://box@shop.blob.core.test/a")
        == "abfss://box@shop.dfs.core.test/a"
    )
    for uri in ("file:/a%20b", "hdfs://names:8020/a", "gs://bucket/a", "s3://bucket/a"):
        assert to_arrow_uri(uri) == uri


def test_tasks_access_files_only_through_custom_opener(spark, archive, tmp_path):
    path = tmp_path / "archive"
    mirror = tmp_path / "mirror"

    def open_mirror(uri):
        filesystem, directory = open_storage(uri)
        return SubTreeFileSystem(str(mirror), filesystem), directory.lstrip("/")

    write_archive(make_df(spark, PAGES, ROWS), str(path), SETTINGS, open_mirror)
    assert not read_archive_files(path) and read_archive_files(
        mirror / path.relative_to("/")
    ) == read_archive_files(archive)
    assert restore_pages(spark, str(path), open_mirror).count() == len(ROWS)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(make_df(spark, PAGES, []), str(tmp_path)).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()
