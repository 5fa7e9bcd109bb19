"""Queries that run each corpus operator with default settings on a full table in a data directory.

Queries that write files use ``output`` if given, otherwise a new path in the staging directory.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrow_udf,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from landloom.distributed.joins import join_dimension
from landloom.distributed.ranking import number_rows
from landloom.distributed.staging import make_staging_path
from landloom.llm.chosen_paths import Forest, find_minhash_groups
from landloom.llm.columns import text_or_empty
from landloom.llm.decontamination import find_leaks
from landloom.llm.digest_index import DigestIndex
from landloom.llm.identifiers import RULES
from landloom.llm.jaccard_join import find_similar_documents
from landloom.llm.kd_sharding import shard_documents
from landloom.llm.language_id import identify_languages, train_language_model
from landloom.llm.merkle_manifest import write_manifest
from landloom.llm.personal_data import find_personal_data
from landloom.llm.shingle_sets import SimilarityConfig
from landloom.llm.spelling_variants import group_variants, extract_words
from landloom.llm.tables import load_corpus_table
from landloom.llm.temperature_mix import mix_sources
from landloom.llm.token_store import write_token_store
from landloom.llm.warc_archive import read_archive, write_archive

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

INSERT_BATCHES = 2

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars", "doc_id")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and return each one's offset, length and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    store = write_token_store(
        load_corpus_table(spark, data_dir, "documents"),
        output or make_staging_path(spark, "tokens"),
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_OF_DOCUMENT,
        metadata=["lang", "source"],
    )

    @arrow_udf("bigint")
    def crc32(token_lists: pa.Array) -> pa.Array:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_lists
        ]
        return pa.array(checksums, pa.int64())

    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document, formatted as ``kind:start:end``."""
    pii_df = find_personal_data(load_corpus_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in RULES]

    def rank_spans(spans_col: str) -> Column:
        return transform(
            spans_col,
            lambda span: struct(
                array_position(lit(kinds), span["kind"]).alias("rank"),
                *(span[name].alias(name) for name in ("start", "end", "kind")),
            ),
        )

    def format_spans(spans: Column | str) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("rule_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    all_spans = sort_array(
        concat(rank_spans("rule_spans"), rank_spans("learned_spans"))
    )
    return pii_df.select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans("rule_spans"), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        size("learned_spans").cast("bigint").alias("n_learned"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of roughly equal byte size.

    The sharding strategy (``law``) is ``bytes``. Assignment is not key-based, so ``grown_shard``
    (the document's shard if one more shard were added) is null.
    """
    documents = load_corpus_table(spark, data_dir, "documents")
    checksummed = documents.withColumn("text_crc32", F.crc32(text_or_empty()))
    return shard_documents(checksummed, SHARD_DIMENSIONS, shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and read back each record's payload metadata."""
    output = output or make_staging_path(spark, "archive")
    write_archive(load_corpus_table(spark, data_dir, "pages"), output)
    return read_archive(spark, output, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    is_held_out = (F.crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert all documents into a digest index and report which is kept in each duplicate group.

    The second half of the ids is probed against the filters populated by the first half.
    """
    index = DigestIndex(spark, output or make_staging_path(spark, "digests"))
    return index.insert(load_corpus_table(spark, data_dir, "documents"), INSERT_BATCHES)


def readmitted_copies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the largest source from a deduplicated corpus and reinsert all other documents.

    Returns one row per reinserted document. ``kept`` marks previously dropped duplicates that now
    replace a document from the deleted source; the rest are already indexed under ``keep_id``.
    """
    documents = load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    largest = (
        documents.groupBy("source").count().orderBy(desc("count"), "source").first()
    )
    is_deleted = col("source").eqNullSafe(largest and largest.source)
    index = DigestIndex(spark, output or make_staging_path(spark, "digests"))
    kept_ids = index.insert(documents).filter("kept").select("doc_id")
    index.delete(
        join_dimension(documents.filter(is_deleted), kept_ids, ["doc_id"], "semi")
    )
    return index.insert(documents.filter(~is_deleted))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_similar_documents(
        load_corpus_table(spark, data_dir, "documents"), count_links=False
    )


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``near_duplicates`` groups with each document's number of direct matches."""
    return find_similar_documents(load_corpus_table(spark, data_dir, "documents"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.85 or more."""
    forest = Forest(SimilarityConfig(width=3, percent=85))
    return find_minhash_groups(load_corpus_table(spark, data_dir, "documents"), forest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the leaked items and overlap scores."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return find_leaks(
        documents, load_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        array_join("leaks.item_id", ",").alias("item_ids"),
        *(
            zeroifnull(array_max(f"leaks.{metric}")).alias(metric)
            for metric in ("score", "question_overlap", "answer_overlap")
        ),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to a more balanced source mix of the same word count, numbered in training order."""
    mix = mix_sources(load_corpus_table(spark, data_dir, "documents"))
    order_by = ["progress", "source", xxhash64("doc_id", "epoch"), "n_tokens"]
    return number_rows(mix.listing, order_by, "position").withColumn(
        "exponent", lit(mix.exponent)
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus's words under much more frequent spellings at edit distance 1."""
    return group_variants(
        extract_words(load_corpus_table(spark, data_dir, "documents"))
    )


def document_proofs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of all documents and return each document's inclusion proof."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return write_manifest(
        documents, output or make_staging_path(spark, "manifest")
    ).proofs()
