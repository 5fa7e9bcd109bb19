"""Read and write sharded WARC archives that are deterministic for the given pages and settings.

Records are range-partitioned on bounds derived from the content rather than a random sample. Each
partition rolls over to a new file by compressed size. Writes use a two-phase commit: tasks write
and report staging files; then the files from task attempts that Spark accepted are renamed and
listed in a manifest. Readers only use a complete manifest, so neither a lost executor nor an
aborted job can expose partial or duplicated output.
"""

import gzip
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import count, groupby
from operator import itemgetter

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    isnotnull,
    length,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import get_shuffle_partitions, staged, staged_briefly
from landloom.functions.columns import long_array
from landloom.llm.columns import (
    id_nulls_last,
    search_sorted,
    text_or_empty,
    hash_to_uniform,
)
from landloom.llm.task_storage import StorageOpener, open_storage
from landloom.llm.tasks import map_rows
from landloom.llm.warc_records import (
    Capture,
    DamagedArchiveError,
    compress_record,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from landloom.schema import require_columns
from landloom.sources.folders import COMPLETE_MARKER, Location, TempFolder

_MANIFEST_SCHEMA = """
    file string, bytes bigint, sha256 string, records bigint,
    first_page_id bigint, last_page_id bigint
"""
_RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, refers_to bigint,
    refers_to_record string, payload_bytes bigint, payload_digest string, file string
"""
_SORT_KEY = ("id", "digest")
_HEADER_BYTES = 500
_SAMPLES_PER_RANGE = 32
_FILES_PER_COMMIT_TASK = 1000


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing a WARC archive.

    Compressed files are capped at ``file_bytes``, unless a single record is larger. Each task sorts
    about ``range_bytes`` of pages, with at least ``min_ranges`` tasks given enough pages. Payloads
    of at least ``min_revisit_bytes`` are deduplicated. Pages have no capture timestamp, so all
    records use ``date``.
    """

    file_bytes: int = 256 << 20
    range_bytes: int = 2 << 30
    min_ranges: int = 24
    min_revisit_bytes: int = 0
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame,
    path: str,
    settings: ArchiveSettings = ArchiveSettings(),
    opener: StorageOpener = open_storage,
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); return the manifest.

    Files sorted by name hold ascending ``page_id``s. Among pages with identical payloads, the one
    with the smallest id is written as a response and the rest as revisits. A committed archive is
    never overwritten; an incomplete one is completed. Tasks access ``path`` through PyArrow; pass
    an ``opener`` if that needs a custom endpoint or credentials.

    Null HTML becomes an empty payload, and long pages are never split. A null or empty URL becomes
    ``about:blank``, and invalid URI characters are percent-encoded. Null ids sort last. Ties are
    broken by payload digest and URL, and a duplicate row is a revisit of its first occurrence.
    Other columns are ignored. Empty input produces an archive with no files.
    """
    require_columns(pages, ["page_id", "url", "html"], "the pages")
    spark = pages.sparkSession
    folder = Location(spark, path)
    if (folder / COMPLETE_MARKER).exists():
        raise FileExistsError(f"{path} already holds a finished archive")
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        id_nulls_last("page_id").alias("id"),
        unhex(sha1(payload)).alias("digest"),
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
    )
    staging_dir = TempFolder(folder, "_drafts")
    manifest_dir = TempFolder(folder, "manifest")
    size = length("payload").cast("bigint")
    try:
        with staged_briefly(
            records.withColumn("size", size).drop("payload")
        ) as metadata:
            sorted_records = _range_partition_and_sort(records, metadata, settings)
            write = partial(_write_staged_files, opener, staging_dir.uri(), settings)
            commit = partial(_commit_staged_files, opener, folder.uri())
            with staged_briefly(
                map_rows(sorted_records, write, f"{_MANIFEST_SCHEMA}, draft string")
            ) as staged_files:
                num_tasks = staged_files.count() // _FILES_PER_COMMIT_TASK + 1
                files = map_rows(
                    staged_files.coalesce(num_tasks), commit, _MANIFEST_SCHEMA
                )
                files.sortWithinPartitions("file").write.json(manifest_dir.path)
        folder.mark_complete(manifest_dir.name)
    finally:
        staging_dir.discard()
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the files of a committed archive, with their sizes, digests and page id ranges."""
    folder = Location(spark, path)
    if not (folder / COMPLETE_MARKER).exists():
        raise FileNotFoundError(f"{path} holds no finished archive")
    manifest_dir = folder / (folder / COMPLETE_MARKER).read_text()
    return spark.read.schema(_MANIFEST_SCHEMA).json(manifest_dir.path)


def read_archive(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    opener: StorageOpener = open_storage,
) -> DataFrame:
    """Read one row per page record, failing on corrupt data. ``payload`` is null for revisits."""
    files = read_manifest(spark, path).repartition(get_shuffle_partitions(spark))
    schema = f"{_RECORD_SCHEMA}, payload binary" if with_payloads else _RECORD_SCHEMA
    return map_rows(
        files, partial(_read_files, opener, Location(spark, path).uri()), schema
    )


def restore_pages(
    spark: SparkSession, path: str, opener: StorageOpener = open_storage
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html``, resolving each revisit to its original payload.

    The archive is read once, and only revisited payloads are joined. Nulls and URLs are returned as
    ``write_archive`` stored them. An archive with no files produces an empty result.
    """
    join_keys = ["payload_digest"]
    archived = read_archive(spark, path, opener=opener)
    records = staged(archived.select("page_id", "url", *join_keys, "payload"))
    responses = records.filter("payload IS NOT NULL")
    revisits = records.filter("payload IS NULL").drop("payload")
    originals = join_dimension(
        responses, revisits.select(*join_keys).distinct(), join_keys, "semi"
    )
    pages = responses.unionByName(
        join_dimension(revisits, originals.select(*join_keys, "payload"), join_keys)
    )
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))


def _range_partition_and_sort(
    records: DataFrame, metadata: DataFrame, settings: ArchiveSettings
) -> DataFrame:
    """Range-partition and sort records, preceding each revisit with a pointer row to its original.

    Pointer rows have a null payload. Including them in the same sort avoids joining the payloads.
    """
    first = F.min(struct("id", "url", "page_id")).alias("first")
    originals = (
        metadata.filter(col("size") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(first, F.max("id").alias("last_id"))
        .filter("first.id < last_id")
    )
    pointers = (
        join_dimension(metadata.select(*_SORT_KEY), originals, ["digest"])
        .filter("id > first.id")
        .select(*_SORT_KEY, "first.page_id", "first.url")
        .distinct()
    )
    shard, num_partitions = _compute_range_partitioning(metadata, settings)
    return (
        records.unionByName(pointers, allowMissingColumns=True)
        .withColumn("shard", shard)
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard", *_SORT_KEY, isnotnull("payload"), "url")
    )


def _compute_range_partitioning(
    metadata: DataFrame, settings: ArchiveSettings
) -> tuple[Column, int]:
    """Return the partition id column and partition count for ranges of similar byte size.

    Bounds come from a deterministic, hash-based sample of a few keys per range.
    """
    weight = col("size") + _HEADER_BYTES
    total_bytes = metadata.agg(F.sum(weight)).first()[0] or 1
    num_ranges = max(settings.min_ranges, math.ceil(total_bytes / settings.range_bytes))
    key = struct("id", xxhash64("digest").alias("tie"))
    is_sampled = hash_to_uniform(*_SORT_KEY) < weight * (
        num_ranges * _SAMPLES_PER_RANGE / total_bytes
    )
    sample = sorted(
        row[0] for row in metadata.filter(is_sampled).select(key).distinct().collect()
    )
    bounds = sorted(
        {sample[n * len(sample) // num_ranges] for n in range(1, num_ranges) if sample}
    )
    ids, tiebreakers = (
        long_array(bound[name] for bound in bounds).alias(name)
        for name in ("id", "tie")
    )
    return (
        search_sorted(key, arrays_zip(ids, tiebreakers), len(bounds)),
        len(bounds) + 1,
    )


def _iter_gzip_members(
    rows: Iterator[dict], settings: ArchiveSettings
) -> Iterator[tuple[int | None, bytes]]:
    for _, group in groupby(rows, itemgetter(*_SORT_KEY)):
        original, repeat_counter = None, count()
        for row in group:
            if row["payload"] is None:
                original = Capture(row["page_id"], row["url"])
                continue
            page = Capture(row["page_id"], row["url"], next(repeat_counter))
            record = build_page_record(page, row["payload"], settings.date, original)
            yield page.page_id, compress_record(record, settings.compression_level)
            if len(row["payload"]) >= settings.min_revisit_bytes:
                original = original or page


def _write_staged_files(
    opener: StorageOpener, uri: str, settings: ArchiveSettings, rows: Iterator[dict]
) -> Iterator[dict]:
    storage, staging_dir = opener(uri)
    storage.create_dir(staging_dir)
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        members = _iter_gzip_members(shard_rows, settings)
        file_counter = count()
        page_id, member = next(members)
        while member:
            stem = f"part-{shard:06d}-{next(file_counter):05d}"
            staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
            warcinfo = build_warcinfo_record(
                f"{stem} {sha256(member).hexdigest()}", settings.date
            )
            header = compress_record(warcinfo, settings.compression_level)
            digest = sha256(header)
            entry = {
                "draft": staging_path,
                "bytes": len(header),
                "records": 0,
                "first_page_id": page_id,
            }
            with storage.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as out:
                out.write(header)
                while member:
                    if (
                        entry["records"]
                        and entry["bytes"] + len(member) > settings.file_bytes
                    ):
                        break
                    out.write(member)
                    digest.update(member)
                    entry["bytes"] += len(member)
                    entry["records"] += 1
                    entry["last_page_id"] = page_id
                    page_id, member = next(members, (None, None))
            checksum = digest.hexdigest()
            yield entry | {
                "file": f"{stem}-{checksum[:16]}.warc.gz",
                "sha256": checksum,
            }


def _commit_staged_files(
    opener: StorageOpener, uri: str, entries: Iterator[dict]
) -> Iterator[dict]:
    """Move staged files to their final paths.

    File names include the content digest, so an existing file is already committed and is skipped.
    """
    storage, folder = opener(uri)
    for entry in entries:
        final_path = f"{folder}/{entry['file']}"
        if storage.get_file_info(final_path).type == FileType.NotFound:
            storage.move(entry["draft"], final_path)
        yield entry


def _read_files(
    opener: StorageOpener, uri: str, entries: Iterator[dict]
) -> Iterator[dict]:
    storage, folder = opener(uri)
    for entry in entries:
        name, num_records = entry["file"], 0
        with storage.open_input_stream(
            f"{folder}/{name}", None, buffer_size=1 << 20
        ) as compressed:
            for page in read_pages(gzip.GzipFile(fileobj=compressed, mode="rb")):
                num_records += 1
                yield page | {"file": name}
        if num_records != entry["records"]:
            raise DamagedArchiveError(
                f"{name} holds {num_records} of its {entry['records']} records"
            )
