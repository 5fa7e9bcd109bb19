"""Extraction jobs that convert the model's long-format export to projected CSV files."""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.ranking import number_rows, renumber_within_groups
from landloom.distributed.staging import (
    checkpoint_dataframe,
    run_concurrently,
    get_shuffle_partitions,
    staged,
)
from landloom.functions.labels import STANDARD_GRAMMAR, LabelGrammar
from landloom.functions.years import normalise_years, get_year_column_names
from landloom.operators.extraction import (
    drop_unmapped,
    project_resolved_series,
    project_series,
    build_raw_series,
    rename_fields,
    find_undecodable_rows,
)
from landloom.operators.lookups import Lookups
from landloom.operators.provenance import (
    FINGERPRINT_COLUMN,
    build_fingerprinted_series,
    run_fingerprint,
    compute_run_fingerprints,
)
from landloom.operators.revisions import newest
from landloom.schema import MODEL_YEARS, SUBREGION, quoted
from landloom.sources.csv_files import read_csv, write_arranged_csv, write_csv
from landloom.sources.folders import Location
from landloom.sources.outputs import RUN_FOLDER, safe_folder_name, write_table
from landloom.sources.readers import (
    STANDARD_FIELDS,
    LookupFields,
    Source,
    read_allocations,
    read_basin_lookup,
    read_region_lookup,
)
from landloom.sources.stored import StoredTable

_WAVE = "_wave"

# Target rows per write task. Each wave (batch of runs) uses at least one task per core.
_TASK_ROWS = 500_000


class UndecodableLabelError(ValueError):
    """Raised in strict mode when a label does not contain a basin name."""


def read_lookups(
    spark: SparkSession,
    regions: Source,
    basins: Source,
    fields: LookupFields = STANDARD_FIELDS,
) -> Lookups:
    """Read the region and basin lookup tables using the column names in ``fields``."""
    return Lookups(
        read_region_lookup(spark, regions, fields),
        read_basin_lookup(spark, basins, fields),
    )


def get_sort_columns(fields: LookupFields) -> list[str]:
    """Return the five leading columns of a projected file, which form its ascending sort key."""
    return [
        quoted(fields.region_name),
        quoted(fields.basin_name),
        *SUBREGION,
        "landclass",
    ]


def extract(
    spark: SparkSession,
    allocations: Source,
    region_lookup: Source,
    basin_lookup: Source,
    output: str | None = None,
    *,
    years: Iterable[int] = MODEL_YEARS,
    fields: LookupFields = STANDARD_FIELDS,
    keep_empty_years: bool = False,
    strict: bool = False,
    write: bool | None = None,
    grammar: LabelGrammar = STANDARD_GRAMMAR,
) -> DataFrame:
    """Extract the wide projected table from a model export, and write it if ``output`` is set.

    The table is written to ``<output>/projected`` as sorted CSV. Rows in the requested years whose
    label cannot be decoded are quarantined in ``<output>/undecodable``; with ``strict``, they fail
    the job before anything is written. Years with no retained rows get no column unless
    ``keep_empty_years`` is set. ``write=True`` requires an output path, and ``write=False``
    skips writing.
    """
    if write and not output:
        raise ValueError("an output path is needed to write the projected table")
    years = normalise_years(years)
    allocations_df = read_allocations(spark, allocations)
    lookups = read_lookups(spark, region_lookup, basin_lookup, fields)

    # Validate labels on the checkpointed series so that a valid export is scanned only once.
    series_df = checkpoint_dataframe(build_raw_series(allocations_df, years))
    invalid_row = series_df.filter(
        ~grammar.is_decodable(col("land_allocation"))
    ).first()
    if strict and invalid_row:
        raise UndecodableLabelError(
            f"the label {invalid_row.land_allocation!r} names no basin"
        )

    projected_df = project_series(
        series_df, lookups, years, (), keep_empty_years, grammar
    )
    projected_df = rename_fields(projected_df, fields.region_name, fields.basin_name)
    if write is False or not output:
        return projected_df

    def write_projected() -> DataFrame:
        checkpointed_df = checkpoint_dataframe(projected_df)
        write_csv(checkpointed_df, f"{output}/projected", get_sort_columns(fields))
        return checkpointed_df

    def write_undecodable() -> None:
        undecodable_df = find_undecodable_rows(allocations_df, years, grammar).filter(
            lit(invalid_row is not None)
        )
        write_table(undecodable_df, f"{output}/undecodable")

    written_df, _ = run_concurrently(spark, write_projected, write_undecodable)
    return written_df


def extract_runs(
    spark: SparkSession,
    allocations: Source,
    region_lookup: Source,
    basin_lookup: Source,
    output: str,
    *,
    years: Iterable[int] = MODEL_YEARS,
    fields: LookupFields = STANDARD_FIELDS,
    strict: bool = False,
    grammar: LabelGrammar = STANDARD_GRAMMAR,
    runs_per_wave: int = 1000,
) -> DataFrame:
    """Write the projected file for each run, skipping runs completed by an earlier call.

    Each run gets a CSV directory under ``<output>/runs``. Undecodable rows are quarantined in the
    stored table ``<output>/undecodable``; with ``strict``, they fail the job before any run is
    written. Runs are written in batches (waves) of about ``runs_per_wave``, and a wave is committed
    to the ledger (see ``finished_runs``) only after all its files are written. Returns the rows of
    all finished runs, numbered within each run by ``line_no``.

    A finished run is rewritten if its input rows or their resolved lookup ids have changed.
    Raises ``ValueError`` if the settings differ from those of an earlier call, or if a previously
    written run would become empty.
    """
    years = normalise_years(years)
    allocations_df = read_allocations(spark, allocations, needs_scenario=True)
    lookups = read_lookups(spark, region_lookup, basin_lookup, fields)
    settings_file = Location(spark, output) / "_settings.json"
    if not settings_file.keeps_text(
        json.dumps({"years": years, **asdict(fields), **asdict(grammar)})
    ):
        raise ValueError(
            f"{output} was begun with other settings: {settings_file.read_text()}"
        )

    ledger = _Ledger(spark, output)
    is_resuming = ledger.finished.exists()
    # A call that failed during its first wave can leave files to overwrite, but no ledger.
    is_initial_write = not Location(spark, f"{output}/runs").exists()
    if is_resuming:
        ledger.withdraw_outdated(
            compute_run_fingerprints(allocations_df, lookups, grammar)
        )
        allocations_df = join_dimension(
            allocations_df, finished_runs(spark, output), ["scenario"], "anti"
        )

    # Compute the sums, the list of runs and their fingerprints in a single scan of the export.
    series_df = checkpoint_dataframe(
        build_fingerprinted_series(allocations_df, lookups, years, grammar)
    )
    has_requested_year = coalesce(*get_year_column_names(years)).isNotNull()
    invalid_label = when(
        has_requested_year & col("glu_name").isNull(), struct("land_allocation")
    )
    run_count, invalid_row = series_df.agg(
        count_distinct("scenario"), F.min(invalid_label)
    ).first()
    if strict and invalid_row:
        raise UndecodableLabelError(
            f"the label {invalid_row.land_allocation!r} names no basin"
        )
    if is_resuming:
        ledger.refuse_emptied(drop_unmapped(series_df.filter(has_requested_year)))

    projected_df = project_resolved_series(
        series_df.filter(has_requested_year), years, ["scenario"]
    )
    projected_df = rename_fields(projected_df, fields.region_name, fields.basin_name)

    def add_line_numbers(df: DataFrame, *leading_sort_columns: Column) -> DataFrame:
        with_folder_df = df.withColumn(RUN_FOLDER, safe_folder_name(col("scenario")))
        sort_columns = [*leading_sort_columns, RUN_FOLDER, *get_sort_columns(fields)]
        return number_rows(
            with_folder_df, sort_columns, "line_no", get_shuffle_partitions(spark)
        )

    def write_wave(lines_df: DataFrame, entries_df: DataFrame) -> None:
        sorted_df = lines_df.sortWithinPartitions(RUN_FOLDER, "line_no").drop("line_no")
        write_arranged_csv(
            sorted_df, f"{output}/runs", keep_other_runs=True, all_new=is_initial_write
        )
        ledger.finished.append(entries_df)

    def write_undecodable() -> None:
        ledger.set_aside(
            find_undecodable_rows(allocations_df, years, grammar).filter(
                lit(invalid_row is not None)
            )
        )

    def renumber_per_run(lines_df: DataFrame) -> DataFrame:
        renumbered_df = renumber_within_groups(lines_df, ["scenario"], "line_no")
        return renumbered_df.select(
            "scenario", "line_no", *map(quoted, projected_df.columns[1:])
        )

    # A single global sort orders the files of all waves and numbers the result. Sorting each wave
    # separately would collect a sample of its keys to the driver, covering most of the wave.
    num_waves = math.ceil(run_count / runs_per_wave)
    wave = pmod(xxhash64("scenario"), lit(max(num_waves, 1)))
    lines_df, _ = run_concurrently(
        spark, lambda: add_line_numbers(projected_df, wave), write_undecodable
    )
    entries_df = _build_ledger_entries(series_df, lines_df)
    if num_waves <= 1 and not is_resuming:
        return run_concurrently(
            spark,
            lambda: renumber_per_run(lines_df),
            lambda: write_wave(lines_df, entries_df),
        )[0]

    for batch in _iter_write_batches(lines_df, entries_df, wave, num_waves):
        write_wave(*batch)
    if is_resuming:
        lines_df = add_line_numbers(
            read_csv(spark, f"{output}/runs", projected_df.schema)
        )
    return renumber_per_run(lines_df)


def _build_ledger_entries(series_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    fingerprints_df = series_df.groupBy("scenario").agg(run_fingerprint())
    row_counts_df = lines_df.groupBy("scenario").agg(count("*").alias("row_count"))
    return fingerprints_df.join(row_counts_df, "scenario", "left").fillna(
        0, ["row_count"]
    )


def _iter_write_batches(
    lines_df: DataFrame, entries_df: DataFrame, wave: Column, num_waves: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each wave's rows, range-partitioned by consecutive ``line_no``, and ledger entries."""
    if num_waves <= 1:
        yield from [(lines_df, entries_df)] * num_waves
        return
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    lines_df = staged(lines_df.withColumn(_WAVE, wave), _WAVE)
    entries_df = staged(
        entries_df.withColumn(_WAVE, wave).hint("rebalance", _WAVE), _WAVE
    )
    wave_stats = lines_df.groupBy(_WAVE).agg(F.min("line_no"), count("*")).collect()
    line_ranges = {
        wave_id: (first_line, row_count)
        for wave_id, first_line, row_count in wave_stats
    }
    for wave_id in range(num_waves):
        first_line, row_count = line_ranges.get(wave_id, (1, 1))
        num_partitions = max(num_cores, math.ceil(row_count / _TASK_ROWS))
        partition_id = expr(
            f"int((line_no - {first_line}L) * {num_partitions} div {row_count}L)"
        )
        wave_lines_df, wave_entries_df = (
            df.filter(col(_WAVE) == wave_id).drop(_WAVE)
            for df in (lines_df, entries_df)
        )
        yield wave_lines_df.repartitionById(
            num_partitions, partition_id
        ), wave_entries_df


def finished_runs(spark: SparkSession, output: str) -> DataFrame:
    """Return each finished ``scenario`` and its ``row_count`` from the ``extract_runs`` ledger."""
    return _Ledger(spark, output).current().select("scenario", "row_count")


class _Ledger:
    """Tracks each written run and its input fingerprint, which is null if a rewrite is pending."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.finished = StoredTable(spark, f"{output}/finished")
        self._undecodable = StoredTable(spark, f"{output}/undecodable")

    def current(self) -> DataFrame:
        return self.finished.read().filter(col(FINGERPRINT_COLUMN).isNotNull())

    def withdraw_outdated(self, fingerprints_df: DataFrame) -> None:
        current_fingerprints_df = fingerprints_df.withColumnRenamed(
            FINGERPRINT_COLUMN, "now"
        )
        # Deduplicate: a rewritten run also has an invalidated entry, whose null sorts first.
        entries_df = newest(self.finished.read(), ["scenario"], [FINGERPRINT_COLUMN])
        entries_df = entries_df.join(current_fingerprints_df, "scenario", "left")
        unchanged_fingerprint = when(col(FINGERPRINT_COLUMN) == col("now"), col("now"))
        self.finished.replace(
            entries_df.withColumn(FINGERPRINT_COLUMN, unchanged_fingerprint).drop("now")
        )

    def refuse_emptied(self, valid_series_df: DataFrame) -> None:
        invalidated_df = self.finished.read().filter(
            col(FINGERPRINT_COLUMN).isNull() & expr("row_count > 0")
        )
        non_empty_runs_df = valid_series_df.select("scenario").distinct()
        if empty_run := invalidated_df.join(
            non_empty_runs_df, "scenario", "anti"
        ).first():
            raise ValueError(
                f"the run {empty_run.scenario!r} has files in {self._output} but no longer any rows; "
                "use a new output"
            )

    def set_aside(self, undecodable_df: DataFrame) -> None:
        """Quarantine the undecodable rows of pending runs, preserving those of finished runs."""
        if self.finished.exists():
            finished_runs_dim = Dimension.of_stored(self.current().select("scenario"))
            existing_df = finished_runs_dim.join_onto(
                self._undecodable.read(), ["scenario"], "semi"
            )
            undecodable_df = undecodable_df.unionByName(existing_df)
        self._undecodable.replace(undecodable_df)
