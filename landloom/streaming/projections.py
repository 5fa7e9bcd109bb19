"""Streaming versions of the extraction and land class split jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landloom.functions.years import normalise_years
from landloom.operators.extraction import (
    project_series,
    build_raw_series,
    find_undecodable_rows,
)
from landloom.operators.lookups import Lookups
from landloom.operators.split import split_landclass
from landloom.schema import MODEL_YEARS
from landloom.streaming.running import StreamJob


def start_extraction(
    job: StreamJob,
    allocations_df: DataFrame,
    lookups: Lookups,
    years: Iterable[int] = MODEL_YEARS,
) -> list[StreamingQuery]:
    """Start queries that maintain the ``projected`` table and append invalid labels to ``undecodable``.

    State holds one row of yearly sums per region and label, so it does not grow with the number of
    runs. Lookups are applied only when the table is written, so a corrected lookup applies to all
    earlier rows from the next micro-batch onwards.
    """
    years = normalise_years(years)
    return [
        job.keep_current(
            build_raw_series(allocations_df, years),
            "projected",
            lambda series_df: project_series(series_df, lookups, years),
        ),
        job.append_to_folder(
            find_undecodable_rows(allocations_df, years), "undecodable"
        ),
    ]


def start_split(
    job: StreamJob,
    projected_df: DataFrame,
    observed_df: DataFrame,
    target: str,
    classes: Sequence[str],
) -> list[StreamingQuery]:
    """Split incoming projected rows using each row's metric, and append them to the ``split`` directory.

    The shares are computed once at startup. The query itself is stateless.
    """
    split_df = split_landclass(projected_df, observed_df, target, classes, metric=None)
    return [job.append_to_folder(split_df, "split")]
