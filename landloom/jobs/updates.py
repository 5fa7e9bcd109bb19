"""Jobs that merge corrections and resurveys into stored results.

The jobs never modify their sources and are safe to rerun after an interruption.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, struct, when, xxhash64

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.years import get_year_column_names, get_years
from landloom.jobs.extract import extract_runs
from landloom.operators.extraction import extract_land, project_resolved_series
from landloom.operators.lookups import Lookups
from landloom.operators.provenance import (
    FINGERPRINT_COLUMN,
    fingerprint,
    build_fingerprinted_series,
    compute_partition_fingerprints,
    run_fingerprint,
)
from landloom.operators.replays import filter_received_as_of
from landloom.operators.resurveys import (
    merge_cover_updates,
    recompute_split_rows,
    compute_share_changes,
)
from landloom.operators.revisions import (
    filter_invalid_revisions,
    merge_revisions,
    filter_valid_revisions,
)
from landloom.operators.split import (
    BLOCK_COLUMN,
    PASSTHROUGH_BLOCK,
    is_target,
    split_landclass_with_blocks,
)
from landloom.schema import MODEL_YEARS, PROJECTED_KEY, SUBREGION, quoted
from landloom.sources.folders import Location
from landloom.sources.outputs import write_table, write_table_by_run
from landloom.sources.stored import StoredTable

# Split rows are hashed by region into this many partitions. Unsplit rows have their own partition.
_SPLIT_PARTS = 16
_UNSPLIT_PART = -1

_REVISED_BY = "revised_by"


def store_merged_allocations(
    allocations: DataFrame, revisions: DataFrame, output: str
) -> DataFrame:
    """Merge the full revision feed into the allocations and store them in ``<output>/allocations``.

    Invalid revisions are written to ``<output>/invalid`` with the reason.
    """
    write_table(filter_invalid_revisions(revisions), f"{output}/invalid")
    return _store_table(
        merge_revisions(allocations, revisions), f"{output}/allocations"
    )


def store_merged_cover(
    observed: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Merge the full update feed into the observed cover and store it in ``<output>/cover``."""
    return _store_table(merge_cover_updates(observed, updates), f"{output}/cover")


def _store_table(df: DataFrame, path: str) -> DataFrame:
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def refresh_revised_runs(
    allocations: DataFrame, lookups: Lookups, revisions: DataFrame, output: str
) -> DataFrame:
    """Incrementally refresh the per-run projected tables in ``<output>/runs``.

    The first call stores the unrevised extraction. Every call then overwrites only the folders of
    runs whose revisions, allocations or ids have changed since they were written, so the result
    always matches a full refresh. Returns all stored rows, with ``refreshed`` indicating whether
    their run has any valid revision.
    """
    spark = allocations.sparkSession
    folder = Location(spark, f"{output}/runs")
    revisions = filter_valid_revisions(revisions)
    is_initial_load = not folder.is_complete()
    series = build_fingerprinted_series(allocations, lookups, MODEL_YEARS)
    if is_initial_load:
        series = checkpoint_dataframe(series)
    export_fingerprints = checkpoint_dataframe(
        series.groupBy("scenario").agg(run_fingerprint())
    )

    def add_provenance_rows(projected: DataFrame, provenance: DataFrame) -> DataFrame:
        """Add one row per run with a null class, recording the run's input fingerprints.

        This also ensures that a run's folder is overwritten when it has no data rows left.
        """
        return projected.unionByName(provenance, allowMissingColumns=True)

    non_empty_series = series.dropna("all", subset=get_year_column_names(MODEL_YEARS))
    provenance = export_fingerprints.withColumn(_REVISED_BY, lit(None).cast("bigint"))
    unrevised = add_provenance_rows(
        project_resolved_series(non_empty_series, MODEL_YEARS, ["scenario"]), provenance
    )

    def read_stored_runs() -> DataFrame:
        return spark.read.schema(unrevised.schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    if is_initial_load:
        write_table_by_run(checkpoint_dataframe(unrevised), folder.path, PROJECTED_KEY)
        folder.mark_complete()
    else:
        provenance = read_stored_runs().filter("landclass IS NULL")

    revision_fingerprints = revisions.groupBy("scenario").agg(
        fingerprint(*revisions.columns).alias(_REVISED_BY)
    )
    input_fingerprint = struct(FINGERPRINT_COLUMN, _REVISED_BY)
    stored_fingerprints = provenance.select(
        "scenario", input_fingerprint.alias("written")
    )
    runs = checkpoint_dataframe(
        export_fingerprints.join(revision_fingerprints, "scenario", "full").join(
            stored_fingerprints, "scenario", "full"
        )
    )
    stale_runs = Dimension.of_stored(
        runs.filter(~input_fingerprint.eqNullSafe(col("written"))).drop("written")
    )
    affected_inputs = (
        stale_runs.join_onto(df, ["scenario"], "semi")
        for df in (allocations, revisions)
    )
    revised = extract_land(
        merge_revisions(*affected_inputs), lookups, MODEL_YEARS, ["scenario"]
    )
    refreshed_rows = checkpoint_dataframe(add_provenance_rows(revised, stale_runs.rows))
    write_table_by_run(refreshed_rows, folder.path, PROJECTED_KEY, keep_other_runs=True)

    refresh_flags = runs.select("scenario", isnotnull(_REVISED_BY).alias("refreshed"))
    rows = (
        read_stored_runs()
        .filter("landclass IS NOT NULL")
        .drop(FINGERPRINT_COLUMN, _REVISED_BY)
    )
    return Dimension.of_stored(refresh_flags).join_onto(rows, ["scenario"])


def extract_as_of(
    allocations: DataFrame,
    lookups: Lookups,
    revisions: DataFrame,
    as_of: datetime,
    output: str,
) -> DataFrame:
    """Write every run's projected file as of the given timestamp, using ``extract_runs``.

    Revisions are applied if they were received by ``as_of``, regardless of when they were made.
    """
    corrected = merge_revisions(allocations, filter_received_as_of(revisions, as_of))
    return extract_runs(allocations.sparkSession, corrected, *lookups, output).drop(
        "line_no"
    )


def refresh_split(
    projected: DataFrame,
    observed: DataFrame,
    updates: DataFrame,
    target: str,
    classes: Sequence[str],
    output: str,
    metric: str = "basin_id",
) -> DataFrame:
    """Recompute a stored split only where ``updates`` change a subregion's shares.

    The first call stores the split based on ``observed`` in ``<output>/split``. Every call takes
    the full feed to date and upserts the changed rows by ``row_id`` and class, rewriting only the
    split rows of the affected regions. Partitions whose projected rows or observed cells have
    changed since the last call are rebuilt first. Returns the changed rows with old and new shares.
    """
    table = StoredTable(projected.sparkSession, f"{output}/split")
    region_partition = pmod(xxhash64("region_id"), lit(_SPLIT_PARTS))
    merge_key = ["row_id", "landclass"]

    def split_by_baseline(df: DataFrame) -> DataFrame:
        blocks = split_landclass_with_blocks(df, observed, target, classes, metric)
        split_source = when(col(BLOCK_COLUMN) != PASSTHROUGH_BLOCK, "observed")
        return blocks.withColumn("split_by", split_source).drop(BLOCK_COLUMN)

    cells = observed.select("cell_id", "region_id", metric, *classes)
    input_partition = when(is_target(target), region_partition).otherwise(_UNSPLIT_PART)
    observed_fingerprints = compute_partition_fingerprints(
        cells, region_partition, cells.columns
    )
    provenance = {
        name: [
            projected_fingerprint,
            observed_fingerprints.get(name),
            target,
            metric,
            *classes,
        ]
        for name, projected_fingerprint in compute_partition_fingerprints(
            projected, input_partition, projected.columns
        ).items()
    }
    is_incremental = table.exists()
    stored_provenance = (table.note() or {}).get(FINGERPRINT_COLUMN, {})
    partition_names = provenance.keys() | stored_provenance.keys()
    stale_partitions = [
        name
        for name in partition_names
        if provenance.get(name) != stored_provenance.get(name)
    ]
    if stale_partitions or not is_incremental:
        rows = split_by_baseline(
            projected.filter(input_partition.cast("string").isin(stale_partitions))
        )
        output_partition = when(col("split_by").isNull(), _UNSPLIT_PART).otherwise(
            region_partition
        )
        table.replace(
            rows,
            output_partition,
            only=stale_partitions,
            note={FINGERPRINT_COLUMN: provenance},
        )

    share_changes = compute_share_changes(
        cells, merge_cover_updates(cells, updates), classes, metric
    )
    changed_rows = checkpoint_dataframe(
        recompute_split_rows(projected, share_changes, target)
    )
    upserts = changed_rows.select(
        *map(quoted, projected.columns), lit("updates").alias("split_by")
    )
    if is_incremental:
        # A later update can revert a share, in which case its rows revert to the baseline split.
        previous_upserts = table.read(range(_SPLIT_PARTS)).filter(
            "split_by = 'updates'"
        )
        restored_rows = split_by_baseline(
            projected.join(previous_upserts, "row_id", "semi")
        )
        upserts = checkpoint_dataframe(
            upserts.unionByName(restored_rows.join(changed_rows, merge_key, "anti"))
        )

    affected_partitions = [
        partition_id
        for (partition_id,) in upserts.select(region_partition).distinct().collect()
    ]
    if affected_partitions:
        unchanged_rows = table.read(affected_partitions).join(
            upserts, merge_key, "anti"
        )
        table.replace(
            upserts.unionByName(unchanged_rows),
            region_partition,
            only=affected_partitions,
        )
    return changed_rows.select(
        "row_id",
        "scenario",
        *SUBREGION,
        "landclass",
        "old_share",
        "new_share",
        *get_year_column_names(get_years(projected)),
    )
