"""Helpers for building small test corpora. All texts are synthetic."""

import random
import struct

import pyarrow as pa
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = "ka lo mi tu res van ob il der ne"

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "row",
        "node",
        "block",
        "tie",
        "rank",
        "digest",
        "bucket",
        "part",
        "chat",
    ),
    *(
        "text_hash",
        "packed_row",
        "count",
        "tokens",
        "value_0",
        "_range",
        "prediction",
        "a.`b",
    ),
)


def make_df(spark, schema: pa.Schema, rows):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def documents(spark, rows):
    return make_df(spark, DOCUMENTS, rows)


def with_conflicting_columns(df, *extra_columns: str):
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df) -> dict:
    return {row["doc_id"]: row for row in records(df)}


def words(count: int, seed: object, syllables: str = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: object, *syllables: str) -> str:
    return " ".join(words(count, seed, *syllables))


def spark_hash(*values: object) -> int:
    """Compute Spark's ``xxhash64`` of strings, longs and bytes. Nulls are skipped."""
    state = 42
    for value in values:
        if value is not None:
            content = struct.pack("<q", value) if isinstance(value, int) else value
            state = xxh64_intdigest(
                content.encode() if isinstance(value, str) else content, state
            )
    return state - (state >> 63 << 64)


def int32_bytes(value: int) -> bytes:
    """Encode a 32-bit integer as little-endian bytes for ``spark_hash``."""
    return struct.pack("<i", value)
