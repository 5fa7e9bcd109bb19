"""Jobs that split a land class, either standalone or directly after extraction."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from landloom.distributed.ranking import number_rows
from landloom.functions.years import normalise_years, get_years
from landloom.jobs.extract import extract, get_sort_columns
from landloom.operators.shares import validate_classes, observed_fractions
from landloom.operators.split import (
    BLOCK_COLUMN,
    block_order,
    split_landclass_with_blocks,
)
from landloom.schema import MODEL_YEARS, quoted
from landloom.sources.csv_files import write_csv, write_csv_by_run
from landloom.sources.folders import Location
from landloom.sources.readers import (
    FILE_ORDER,
    STANDARD_FIELDS,
    LookupFields,
    MultilineCsv,
    Source,
    read_observed,
    read_projected,
)


def fractions(
    spark: SparkSession, observed: Source, metric: str, classes: Sequence[str]
) -> DataFrame:
    """Compute each class's share of the observed area of ``classes``, per region and ``metric``."""
    validate_classes(classes)
    return observed_fractions(
        read_observed(spark, observed, classes, metric), classes, metric
    )


def split(
    spark: SparkSession,
    observed: Source,
    projected: Source,
    target: str,
    classes: Sequence[str],
    metric: str = "basin_id",
    years: Iterable[int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Replace ``target`` with ``classes`` in a projected table, and write it if ``output`` is set.

    Only ``years`` are scaled (all by default). The CSV goes to ``<output>/split``, in one folder
    per run if the table has a ``scenario`` column. It lists the new classes in reverse order, then
    the passthrough rows. Each block is sorted by ``row_id`` if present, otherwise by input order.
    """
    validate_classes(classes)
    years = None if years is None else normalise_years(years)
    cells = read_observed(spark, observed, classes, metric)
    rows = read_projected(spark, projected, years or ())
    blocks = split_landclass_with_blocks(rows, cells, target, classes, metric, years)
    if output:
        write = write_csv_by_run if "scenario" in rows.columns else write_csv
        write(
            blocks,
            f"{output}/split",
            [block_order(), *_get_input_sort_columns(rows)],
            [BLOCK_COLUMN, FILE_ORDER],
        )
    return blocks.drop(BLOCK_COLUMN, FILE_ORDER)


def _get_input_sort_columns(projected: DataFrame) -> list[str]:
    """Return the input's sort columns. Without row ids, use all columns to match the extraction."""
    order_columns = [
        name for name in ("row_id", FILE_ORDER) if name in projected.columns
    ]
    return [quoted(name) for name in order_columns or projected.columns]


def extract_then_split(
    spark: SparkSession,
    allocations: str,
    region_lookup: str,
    basin_lookup: str,
    observed: Source,
    target: str,
    classes: Sequence[str],
    output: str,
    *,
    metric: str = "basin_id",
    years: Iterable[int] = MODEL_YEARS,
    fields: LookupFields = STANDARD_FIELDS,
    keep_empty_years: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Extract and split a model export to produce the downscaling model's input.

    ``metric`` is the observed column that the basin lookup's ids refer to.

    The extracted table is staged as CSV in ``<output>/projected``. A later call reuses it if it is
    complete and the settings and input files are unchanged, and otherwise recomputes it. The result
    is written to ``<output>/split`` and returned with each row's ``line_no`` in that output.
    """
    validate_classes(classes)
    years = normalise_years(years)
    cells = read_observed(spark, observed, classes, metric)

    inputs = (allocations, region_lookup, basin_lookup)
    options = {"years": years, "keep_empty_years": keep_empty_years, "strict": strict}
    signatures = [Location(spark, path).signature() for path in inputs]
    cache_key = json.dumps([options, asdict(fields), signatures])
    staging_folder = Location(spark, f"{output}/projected")
    if not staging_folder.is_complete(cache_key):
        extract(spark, *inputs, output, fields=fields, **options)
        staging_folder.mark_complete(cache_key)

    projected = read_projected(spark, MultilineCsv(staging_folder.path)).drop(
        FILE_ORDER
    )
    years = get_years(projected, years)
    projected = read_projected(spark, projected, years)
    blocks = split_landclass_with_blocks(
        projected, cells, target, classes, metric, years or None
    )
    numbered = number_rows(
        blocks, [block_order(), *get_sort_columns(fields)], "line_no"
    )
    write_csv(numbered, f"{output}/split", without=[BLOCK_COLUMN, "line_no"])
    return numbered.select("line_no", *map(quoted, projected.columns))
