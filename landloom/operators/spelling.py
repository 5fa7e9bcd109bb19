"""Suggest corrections for misspelt names by fuzzy matching, without a cross join.

If a name is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits``
edits and is shifted by at most that many positions. Joining on the segments therefore finds every
pair within that edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
)

from landloom.distributed.joins import join_dimension


def find_closest_names(
    unknown_names: DataFrame, valid_names: DataFrame, max_edits: int
) -> DataFrame:
    """Find each unknown ``name``'s closest ``suggestion`` in the same ``lookup`` by edit distance.

    Ties are broken by code point order. Names with no match within ``max_edits`` are omitted.
    """
    name_length = length("name")
    segment_index = _pieces(valid_names, array(name_length), lit([0]), max_edits)
    probes = _pieces(
        unknown_names,
        sequence(greatest(name_length - max_edits, lit(0)), name_length + max_edits),
        lit(list(range(-max_edits, max_edits + 1))),
        max_edits,
    )
    candidates = join_dimension(
        probes,
        segment_index.withColumnRenamed("name", "suggestion"),
        ["lookup", "length", "piece_no", "piece"],
    )
    return (
        candidates.withColumn("edits", levenshtein("name", "suggestion"))
        .filter(col("edits") <= max_edits)
        .groupBy("lookup", "name")
        .agg(F.min(struct("edits", "suggestion"))["suggestion"].alias("suggestion"))
    )


def _pieces(
    names: DataFrame, lengths: Column, shifts: Column, max_edits: int
) -> DataFrame:
    """Extract substrings at the segment positions for each of ``lengths``, offset by ``shifts``."""
    segment_count = max_edits + 1
    start = expr(f"int(piece_no * length DIV {segment_count})")
    end = expr(f"int((piece_no + 1) * length DIV {segment_count})")
    return (
        names.select("lookup", "name", explode(lengths).alias("length"))
        .withColumn("piece_no", explode(lit(list(range(segment_count)))))
        .withColumn("shift", explode(shifts))
        .filter(start + col("shift") >= 0)
        .withColumn("piece", substr("name", start + col("shift") + 1, end - start))
        .drop("shift")
    )
