"""Pipeline stages that turn raw documents into shards of training text, and their runner.

A stage takes the session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, whatever their names. Empty input produces empty output.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landloom.distributed.staging import make_staging_path
from landloom.llm.columns import packed_row, unpack_rows
from landloom.llm.decontamination import find_leaks
from landloom.llm.jaccard_join import drop_near_duplicates
from landloom.llm.kd_sharding import shard_documents
from landloom.llm.language_id import identify_languages, train_language_model
from landloom.llm.queries import SHARD_DIMENSIONS, SHARDS
from landloom.llm.tables import load_corpus_table
from landloom.llm.temperature_mix import mix_sources, schedule_draws
from landloom.schema import quoted
from landloom.sources.folders import Location, TempFolder
from landloom.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "benchmark")
_FINISHED = "_finished"


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on the labels and drop documents it cannot identify.

    Drops null, empty and letterless texts, and those with an ambiguous prediction, such as a tie.
    A document does not need a label to be kept. If no language can be learned, all texts containing
    a letter are kept. Texts are classified in full, and duplicate rows get the same result.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(docs.select(packed_row(), "text"), model)
    return unpack_rows(predictions.filter("NOT ambiguous"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each group.

    Identical rows count as duplicates. Null ids sort last, and ties are broken by a hash of the
    text. Texts are compared in full. Null and empty texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text contains an item from the benchmark in ``data_dir``.

    Null and empty texts are kept, and duplicate rows get the same result. Each row is checked
    independently, so duplicate or null ids have no effect.
    """
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    flagged = find_leaks(docs.select(packed_row(), "doc_id", "text"), benchmark)
    return unpack_rows(flagged.filter("NOT contaminated"))


def even_out_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to a more balanced source mix with the same word count, returning a row per draw.

    Large sources are downsampled, and documents from small ones may appear twice. Null counts as
    one source. Documents are sampled whole, duplicate rows are sampled together, and documents
    without words are never sampled. Sources of equal size get equal weights, and documents are
    selected by a hash of id and text.
    """
    return unpack_rows(
        mix_sources(docs.select(packed_row(), "doc_id", "text", "source")).draws
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign sampled rows to 24 shards of similar byte size, each ordered by the mix schedule.

    Adds or replaces ``epoch``, ``progress``, ``size``, ``shard`` and ``slot``. Slots are ordered by
    ``progress``, so a source completes an epoch before any of its documents repeats. Every row gets
    its own slot, including rows with nulls, empty or very large texts, ties and duplicates.
    """
    scheduled = schedule_draws(docs)
    return shard_documents(
        scheduled, SHARD_DIMENSIONS, shards=SHARDS, progress="progress"
    )


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
    write_last: Callable[[DataFrame, str], None] = _write_table,
) -> DataFrame:
    """Run ``stages`` on the documents in ``data_dir``, each writing a new table under ``output``.

    ``write_last`` can customize the layout of the final Parquet table, e.g. to partition by shard.
    Each table is committed by a marker file written last, so rerunning with the same ``output``
    resumes at the first unfinished stage. Resuming raises ``ValueError`` if the stage names, the
    document files or the benchmark files have changed.
    """
    root = Location(spark, output or make_staging_path(spark, "corpus"))
    signatures = [
        Location(spark, table_path(data_dir, name)).signature()
        for name in _INPUT_TABLES
    ]
    lineage = json.dumps({"stages": [name for name, _ in stages], "tables": signatures})
    if not (root / "_made_from.json").keeps_text(lineage):
        raise ValueError(
            f"{root.path} was begun with other stages or tables; use a new output"
        )

    docs = load_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(stages, start=1):
        commit_marker = root / _FINISHED / str(number)
        if not commit_marker.exists():
            attempt_dir = TempFolder(root, f"{number}-{name}")
            result = stage(spark, docs, data_dir)
            (write_last if number == len(stages) else _write_table)(
                result, attempt_dir.path
            )
            commit_marker.create_text(
                json.dumps([attempt_dir.name, result.schema.jsonValue()])
            )
        docs = read_stage(spark, root.path, number)
    return docs


def read_stage(spark: SparkSession, output: str, number: int) -> DataFrame:
    """Read the table that a finished stage wrote under ``output``. Stages are numbered from 1."""
    root = Location(spark, output)
    commit_marker = root / _FINISHED / str(number)
    if not commit_marker.exists():
        raise FileNotFoundError(f"stage {number} has not finished in {output}")
    folder, schema_json = json.loads(commit_marker.read_text())
    schema = StructType.fromJson(schema_json)
    df = spark.read.schema(schema).parquet((root / folder).path)
    return df.select(*map(quoted, schema.names))
