"""Resolve each run's baseline by following parent links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import staged


def resolve_run_lineage(runs_df: DataFrame) -> DataFrame:
    """Return each run's ``status`` (rooted, broken or loop), ``baseline`` and ``depth``.

    Baseline and depth are null unless the run is rooted.

    Uses pointer jumping: each unresolved run repeatedly advances to its ancestor's ancestor, so the
    number of joins is logarithmic in chain length. Each iteration resolves at least the topmost
    unresolved run of every acyclic chain. If it resolves none, all remaining runs lead into cycles.
    """
    links_df = runs_df.selectExpr(
        "scenario",
        "coalesce(parent_scenario, scenario) AS ancestor",
        "if(parent_scenario IS NULL, 0L, 1L) AS depth",
        "if(parent_scenario IS NULL, 'rooted', NULL) AS status",
    )
    previous_count = None
    while (unresolved_count := links_df.filter("status IS NULL").count()) not in (
        0,
        previous_count,
    ):
        links_df = staged(_jump_ancestor_pointers(links_df))
        previous_count = unresolved_count
    return links_df.selectExpr(
        "scenario",
        "coalesce(status, 'loop') AS status",
        "if(status = 'rooted', ancestor, NULL) AS baseline",
        "int(if(status = 'rooted', depth, NULL)) AS depth",
    )


def _jump_ancestor_pointers(links_df: DataFrame) -> DataFrame:
    ancestors_df = links_df.select(
        col("scenario").alias("ancestor"),
        struct("ancestor", "depth", "status").alias("above"),
    )
    joined_df = Dimension.of_stored(ancestors_df).join_onto(
        links_df.filter("status IS NULL"), ["ancestor"], "left"
    )
    updated_df = joined_df.selectExpr(
        "scenario",
        "above.ancestor AS ancestor",
        "depth + above.depth AS depth",
        "if(above IS NULL, 'broken', above.status) AS status",
    )
    return links_df.filter("status IS NOT NULL").unionByName(updated_df)
