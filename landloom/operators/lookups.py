"""Resolve region and basin IDs by exact name match against manually maintained lookup files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_distinct,
    lit,
    max_by,
    raise_error,
    when,
    zeroifnull,
)

from landloom.distributed.joins import join_lookup


class Lookups(NamedTuple):
    """Region and basin lookup tables, with row order given by ``line_no``.

    ``regions`` has ``region_name`` and ``region_id``; ``basins`` has ``glu_name`` and ``basin_id``.
    """

    regions: DataFrame
    basins: DataFrame


def dedupe_lookup(lookup_df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Deduplicate to one row per non-null name, keeping the last line's ID even if it is null.

    Without ``line_no``, row order is undefined and a name with conflicting IDs fails the job.
    """
    if "line_no" in lookup_df.columns:
        resolved_id = max_by(id_col, "line_no")
    else:
        resolved_id = _unique_id_or_error(name_col, id_col)
    return (
        lookup_df.dropna(subset=[name_col])
        .groupBy(name_col)
        .agg(resolved_id.alias(id_col))
    )


def _unique_id_or_error(name_col: str, id_col: str) -> Column:
    error_message = concat(
        lit("a lookup without line_no gives several ids to "), name_col
    )
    has_conflict = F.min(id_col) != F.max(id_col)
    return when(has_conflict, raise_error(error_message)).otherwise(F.max(id_col))


def join_region_id(df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Add ``region_id`` by looking up ``region``. Unmatched rows get null."""
    ids_df = dedupe_lookup(regions_df, "region_name", "region_id").toDF(
        "region", "region_id"
    )
    return join_lookup(df, ids_df, ["region"], "left")


def join_basin_id(df: DataFrame, basins_df: DataFrame) -> DataFrame:
    """Add the basin ID as ``metric_id`` by looking up ``glu_name``. Unmatched rows get null."""
    ids_df = dedupe_lookup(basins_df, "glu_name", "basin_id").toDF(
        "glu_name", "metric_id"
    )
    return join_lookup(df, ids_df, ["glu_name"], "left")


def resolve_names(lookups: Lookups) -> DataFrame:
    """Return the resolved ID, line count and distinct ID count per ``lookup`` and ``name``."""
    regions_df = lookups.regions.selectExpr(
        "'region' AS lookup", "line_no", "region_name AS name", "region_id AS id"
    )
    basins_df = lookups.basins.selectExpr(
        "'basin' AS lookup", "line_no", "glu_name AS name", "basin_id AS id"
    )
    return (
        regions_df.unionByName(basins_df)
        .dropna(subset=["name"])
        .groupBy("lookup", "name")
        .agg(
            max_by("id", "line_no").alias("resolved_id"),
            count("*").alias("line_count"),
            count_distinct("id").alias("id_count"),
        )
    )


def resolve_lookups(lookups: Lookups) -> DataFrame:
    """Return the ``resolve_names`` output, flagging names that share an ID with another name."""
    names_df = resolve_names(lookups)
    name_counts_df = names_df.groupBy("lookup", "resolved_id").agg(
        count("*").alias("bearers")
    )
    return join_lookup(
        names_df, name_counts_df, ["lookup", "resolved_id"], "left"
    ).select(*names_df.columns, (zeroifnull("bearers") > 1).alias("shares_id"))
