"""Publish the downscaling model's input: one CSV file per run, plus a manifest."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    raise_error,
    when,
)

from landloom.distributed.joins import Dimension
from landloom.distributed.ranking import number_rows
from landloom.distributed.staging import checkpoint_dataframe, staged
from landloom.functions.years import sum_over_years, normalise_years
from landloom.jobs.extract import get_sort_columns, read_lookups
from landloom.operators.extraction import extract_land, rename_fields
from landloom.operators.shares import validate_classes
from landloom.operators.split import (
    BLOCK_COLUMN,
    PASSTHROUGH_BLOCK,
    block_order,
    split_landclass_with_blocks,
)
from landloom.schema import MODEL_YEARS, SUBREGION, quoted
from landloom.sources.csv_files import (
    numbered_csv_files,
    write_mounted_csv,
    write_empty_folder,
    write_numbered_csv,
)
from landloom.sources.folders import Location
from landloom.sources.readers import (
    STANDARD_FIELDS,
    LookupFields,
    Source,
    read_allocations,
    read_observed,
)
from landloom.sources.stored import StoredTable


def publish_runs(
    spark: SparkSession,
    allocations: Source,
    region_lookup: Source,
    basin_lookup: Source,
    observed: Source,
    target: str,
    classes: Sequence[str],
    output: str,
    *,
    metric: str = "basin_id",
    years: Iterable[int] = MODEL_YEARS,
    fields: LookupFields = STANDARD_FIELDS,
    runs_per_wave: int = 10_000,
) -> DataFrame:
    """Extract and split every run, and write each as a single CSV file in ``<output>/files``.

    Returns the manifest, also available from ``published_runs``: each non-empty ``scenario`` with
    its ``file_name`` and control totals. Each call overwrites the previous output. The manifest is
    cleared before any file changes, and populated once every file has been read back and counted.

    Runs are streamed from a sort that can spill. On a mounted file system, each task writes many
    runs. On Hadoop-only storage, each task writes one run and each job up to ``runs_per_wave``.
    """
    validate_classes(classes)
    years = normalise_years(years)
    allocation_rows = read_allocations(spark, allocations, needs_scenario=True)
    lookups = read_lookups(spark, region_lookup, basin_lookup, fields)
    projected = extract_land(allocation_rows, lookups, years, ["scenario"])
    projected = rename_fields(projected, fields.region_name, fields.basin_name)
    cells = read_observed(spark, observed, classes, metric)
    rows = checkpoint_dataframe(
        split_landclass_with_blocks(projected, cells, target, classes, metric, years)
    )

    totals = checkpoint_dataframe(_compute_control_totals(rows, years))
    runs = number_rows(totals, ["scenario"], "number").selectExpr(
        "*",
        f"int((number - 1) div {runs_per_wave:d}) AS wave",
        f"int((number - 1) % {runs_per_wave:d}) AS file",
    )
    manifest_columns = ["scenario", "file_name", *totals.columns[1:]]
    manifest = StoredTable(spark, f"{output}/manifest")
    manifest.replace(
        totals.withColumn("file_name", lit(""))
        .select(manifest_columns)
        .filter(lit(False))
    )

    folder = f"{output}/files"
    run_count = totals.count()
    if not run_count:
        write_empty_folder(spark, folder)
        return manifest.read()
    file_assignments = Dimension.of_stored(runs.select("scenario", "wave", "file"))
    rows = file_assignments.join_onto(rows, ["scenario"])
    csv_template = projected.drop("scenario")
    sort_keys = [block_order(), *get_sort_columns(fields)]
    if Location(spark, folder).mounted_path():
        write_mounted_csv(rows, folder, csv_template.columns, sort_keys)
    else:
        if run_count > runs_per_wave:
            rows = staged(rows.hint("rebalance", "wave"), "wave")
        for wave_id, offset in enumerate(range(0, run_count, runs_per_wave)):
            wave_rows = (
                rows.filter(col("wave") == wave_id)
                .repartitionById(min(run_count - offset, runs_per_wave), "file")
                .sortWithinPartitions(*sort_keys)
            )
            write_numbered_csv(
                wave_rows.select(*map(quoted, csv_template.columns)), folder, wave_id
            )

    count_error = raise_error(
        concat(lit("the written file lacks rows of the run "), "scenario")
    )
    verified_name = when(expr("records = row_count"), col("file_name")).otherwise(
        count_error
    )
    written = runs.join(
        numbered_csv_files(spark, folder, csv_template.schema), ["wave", "file"], "left"
    )
    manifest.replace(
        written.withColumn("file_name", verified_name).select(manifest_columns)
    )
    return manifest.read()


def published_runs(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifest at ``output``. It is empty while files are being replaced."""
    return StoredTable(spark, f"{output}/manifest").read()


def _compute_control_totals(rows: DataFrame, years: Sequence[int]) -> DataFrame:
    return rows.groupBy("scenario").agg(
        count("*").alias("row_count"),
        count_if(col(BLOCK_COLUMN) != PASSTHROUGH_BLOCK).alias("split_rows"),
        count_if(isnull(str(years[0]))).alias("unobserved_rows"),
        count_distinct(*SUBREGION).alias("subregion_count"),
        F.sum(sum_over_years("nvl({area}, 0D)", years)).alias("total_area"),
    )
