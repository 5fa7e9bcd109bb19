"""Train a language identification model on a corpus's labels and apply it to every document."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    substr,
    when,
    xxhash64,
)

from landloom.distributed.joins import join_dimension
from landloom.functions.columns import prevent_pushdown
from landloom.llm.columns import packed_row, hash_to_uniform, unpack_rows
from landloom.llm.output_codes import PASSAGE_CHARS, LanguageModel
from landloom.llm.tasks import ship_library
from landloom.schema import require_columns

# Seeking to a character offset takes linear time, so long texts are split into chunks first.
_CHUNK_CHARS = 1 << 16
_CHUNK_PATTERN = f"(?s).{{1,{_CHUNK_CHARS}}}+"

_PASSAGE_STEP = 64
_MIN_PASSAGE_LENGTH = 8
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "lead": pa.float64()}
)


def train_language_model(
    documents: DataFrame, max_passages: int = 24_000
) -> LanguageModel:
    """Fit a model on at most ``max_passages`` passages of up to 256 characters each.

    Passages are sampled from anywhere in ``text``, balanced across ``lang`` where there is enough
    data. Sampling is hash-based, so the model is independent of partitioning. Duplicate texts yield
    the same passages, which are deduplicated. Rows with a null ``lang`` or no letters do not
    contribute, and other columns are ignored. A model with no training examples always predicts
    ``und``. Any number of languages is supported; the model grows by 4 MB each time the number of
    sampled languages doubles.
    """
    require_columns(documents, ["text", "lang"], "the labelled documents")
    texts = documents.filter(col("lang").isNotNull() & (col("text") != "")).select(
        "lang", "text", F.length("text").alias("chars")
    )
    num_positions = F.sum(ceil(col("chars") / _PASSAGE_STEP)).alias("places")

    # Scale ranks so that each language has about one start position per unit interval.
    rank = hash_to_uniform("seed", "start") * col("places")
    length = _MIN_PASSAGE_LENGTH * F.pow(
        PASSAGE_CHARS / _MIN_PASSAGE_LENGTH, hash_to_uniform("rank")
    )
    full_text = array("text")
    split_text = regexp_extract_all("text", lit(_CHUNK_PATTERN), 0)
    chunks = when(col("chars") > _CHUNK_CHARS, split_text).otherwise(full_text)
    starts = sequence(lit(1), F.length("text"), lit(_PASSAGE_STEP))
    sample = (
        join_dimension(texts, texts.groupBy("lang").agg(num_positions), ["lang"])
        .select("lang", "places", explode(chunks).alias("text"))
        .withColumn("seed", xxhash64("text"))
        .withColumn("start", explode(starts))
        .withColumn("rank", rank)
        .filter(col("rank") < max_passages)
        .select(
            "rank", "lang", substr("text", "start", length.cast("int")).alias("passage")
        )
        .distinct()
        .orderBy("rank", "lang")
        .limit(max_passages)
        .orderBy(xxhash64("rank", "lang"))
        .toArrow()
    )
    return LanguageModel.fit(sample["passage"].to_pylist(), sample["lang"].to_pylist())


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and an ``ambiguous`` flag, based only on ``text``.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_margin``.
    Requires no shuffle.

    Null texts and texts without letters are labelled ``und``, score 0 and are ambiguous. Long texts
    are not truncated. Ties go to the first language by name, and duplicate rows get identical
    results. Existing columns with the output names are overwritten. Empty input produces empty
    output.
    """
    require_columns(documents, ["text"], "the documents")
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, lead double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.predict(text.as_py()) for text in texts],
            _PREDICTION_TYPE,
        )

    predictions = documents.select(
        packed_row(), prevent_pushdown(predict("text")).alias("prediction")
    )
    flagged = predictions.select("*", "prediction.*").withColumn(
        "ambiguous", (col("lead") < min_margin) | (col("score") == 0)
    )
    return unpack_rows(flagged, "lang_pred", "score", "ambiguous")
