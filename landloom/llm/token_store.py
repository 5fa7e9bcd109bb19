"""Store a tokenised corpus as Parquet list columns, laid out for data skipping.

Each file holds a range of ``doc_id``s in ascending order. Document ids and token offsets increase
across row groups and pages, so readers can use statistics and page indexes to locate a document or
token directly. Metadata is stored in separate columns and can be read without scanning tokens.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from landloom.distributed.staging import get_shuffle_partitions
from landloom.functions.columns import as_column, long_array
from landloom.llm.columns import text_or_empty
from landloom.llm.tasks import bounded_slices, ship_library
from landloom.llm.token_encoder import WholeTextEncoder, encoder_for
from landloom.schema import require_columns
from landloom.sources.folders import Location, TempFolder

_MANIFEST_FILE = "_manifest.json"
_TOKEN_SCHEMA = "part_start bigint, part_stop bigint, n_tokens bigint, ids array<int>"
_RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "part",
    "part_start",
    "part_stop",
    "start",
    "n_tokens",
    "ids",
}
_TEXT_BYTES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class ParquetLayout:
    """Settings for token id encoding (``dictionary`` or ``delta``) and data skipping granularity."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 512
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # Version 2 pages delta-encode integers that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Documents differ too much in length to estimate when a page or row group is full.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 1,
        }


class TokenStore:
    """Reader for ``write_token_store`` output. Token offsets are global and zero-based."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = Location(spark, path) / _MANIFEST_FILE
        if not manifest.exists():
            raise FileNotFoundError(f"{path} holds no finished token store")
        self.manifest = json.loads(manifest.read_text())
        self._part_starts = self.manifest["part_starts"]
        self.n_tokens = self._part_starts[-1]
        reader = spark.read.schema(StructType.fromJson(self.manifest["schema"]))
        self._rows = reader.parquet((manifest.parent() / self.manifest["folder"]).path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, metadata, ``n_tokens``, ``ids`` and ``start`` offset.

        Filtering on ``doc_id`` prunes row groups and pages.
        """
        return self._positioned(self._rows)

    def metadata(self) -> DataFrame:
        """Return ``documents`` without reading the ``ids`` column."""
        return self.documents().drop("ids")

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in the offset range ``[start, stop)``, one row per document."""
        starts, part = self._part_starts, col("part")
        start = max(start, 0)
        stop = min(stop, self.n_tokens)
        first_part = bisect_right(starts, start) - 1
        last_part = bisect_left(starts, stop) - 1
        overlapping = self._rows.filter(
            lit(start < stop)
            & part.between(first_part, last_part)
            & ((part > first_part) | (col("part_stop") > start - starts[first_part]))
            & ((part < last_part) | (col("part_start") < stop - starts[last_part]))
        )
        slice_start = greatest("start", lit(start))
        length = least("n_tokens", stop - slice_start).cast("int")
        ids = F.slice("ids", (slice_start - col("start") + 1).cast("int"), length)
        return self._positioned(overlapping).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _positioned(self, df: DataFrame) -> DataFrame:
        start = long_array(self._part_starts)[col("part")] + col("part_start")
        return df.withColumn("start", start).drop("part", "part_start", "part_stop")


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    metadata: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
    specials_as_text: bool = False,
) -> TokenStore:
    """Tokenise each full ``text``, append ``eos_token_id``, and write the ids in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. The tokenizer adds no special
    tokens; with ``specials_as_text`` it also encodes any found in the input as plain text. The
    ``metadata`` columns are stored unchanged. Files are written to a new folder under ``path`` and
    committed by writing a manifest that references it. A committed store is never overwritten.

    Null or empty text is encoded as just ``eos_token_id``. Null ids sort last, and ties on id are
    broken by a hash of the text. Duplicate rows are kept. Other columns are ignored, regardless of
    their names. Empty input produces an empty store.
    """
    require_columns(documents, ["doc_id", "text", *metadata], "the documents")
    if conflicts := _RESERVED_COLUMNS & {name.lower() for name in metadata}:
        raise ValueError(
            f"{sorted(conflicts)} are the store's own columns and cannot be metadata"
        )
    spark = documents.sparkSession
    root = Location(spark, path)
    if (root / _MANIFEST_FILE).exists():
        raise FileExistsError(f"{path} already holds a finished token store")
    ship_library(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition_bc = spark.sparkContext.broadcast(definition)

    num_partitions = get_shuffle_partitions(spark)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        documents.select(
            "doc_id", *map(as_column, metadata), text_or_empty().alias("text")
        )
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    schema = StructType(
        [*sorted_docs.drop("text").schema, *StructType.fromDDL(_TOKEN_SCHEMA)]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_partition(
            batches, encoder_for(definition_bc.value, specials_as_text), eos_token_id
        )

    folder = TempFolder(root, "tokens")
    sorted_docs.mapInArrow(encode, schema).write.options(
        **layout.writer_options()
    ).parquet(folder.path)

    written = spark.read.schema(schema).parquet(folder.path)
    sizes = dict(written.groupBy("part").max("part_stop").collect())
    manifest = {
        "folder": folder.name,
        "tokenizer_sha256": sha256(definition.encode()).hexdigest(),
        "end_id": eos_token_id,
        "part_starts": list(
            accumulate(
                (sizes.get(part, 0) for part in range(num_partitions)), initial=0
            )
        ),
        "schema": schema.jsonValue(),
    }
    (root / _MANIFEST_FILE).create_text(json.dumps(manifest))
    return TokenStore(spark, path)


def _encode_partition(
    batches: Iterator[pa.RecordBatch], encoder: WholeTextEncoder, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = np.int64(0)
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for rows in (
            batch[chunk] for chunk in bounded_slices(sizes, _TEXT_BYTES_PER_BATCH)
        ):
            ids, ends = encoder.encode(rows["text"])
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            id_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.insert(ids, ends, eos_token_id)
            )
            yield (
                rows.drop_columns("text")
                .append_column("part_start", pa.array(tokens_written + offsets[:-1]))
                .append_column("part_stop", pa.array(tokens_written + offsets[1:]))
                .append_column("n_tokens", pa.array(np.diff(offsets)))
                .append_column("ids", id_lists)
            )
            tokens_written += offsets[-1]
            pa.default_memory_pool().release_unused()
