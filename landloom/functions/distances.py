"""Nearest-neighbour search between two size-bounded blocks of runs within a single task."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Lower bounds are relaxed by this fraction of a run's magnitude, so rounding cannot prune a tie.
ROUNDING_TOLERANCE = 1e-9

NEIGHBOUR_SCHEMA = pa.schema(
    {
        "scenario": pa.string(),
        "study": pa.string(),
        "block": pa.int64(),
        "other": pa.string(),
        "distance": pa.float64(),
    }
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Run(NamedTuple):
    name: str
    radius: float
    series: np.ndarray
    areas: np.ndarray


def _split_into_runs(table: pa.Table, all_series: pa.Array) -> list[_Run]:
    table = table.sort_by([("scenario", "ascending"), ("series", "ascending")])
    series = pc.index_in(table["series"], all_series).to_numpy()
    areas = pc.list_flatten(table["areas"]).to_numpy().reshape(len(table), -1)
    run_ends = pc.run_end_encode(
        table["scenario"].combine_chunks()
    ).run_ends.to_pylist()
    return [
        _Run(
            table["scenario"][start].as_py(),
            table["radius"][start].as_py(),
            series[start:end],
            areas[start:end],
        )
        for start, end in zip([0, *run_ends], run_ends)
    ]


def nearest_residents(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Find each query run's nearest reference run by L1 distance, if any is within its ``radius``.

    ``visitors`` holds the query runs and ``residents`` the reference runs. Both have one row of
    yearly ``areas`` per ``scenario`` and ``series``. Summing a series over years cannot increase
    the distance, so the totals give a cheap lower bound. The reference run with the smallest bound
    is evaluated first, then all remaining candidates in one vectorized operation.
    """
    all_series = pc.unique(
        pa.chunked_array(visitors["series"].chunks + residents["series"].chunks)
    )
    ref_runs = _split_into_runs(residents, all_series)
    ref_names = np.array([ref_run.name for ref_run in ref_runs], object)
    row_to_run = np.repeat(
        np.arange(len(ref_runs)), [len(ref_run.series) for ref_run in ref_runs]
    )
    ref_series = np.concatenate([ref_run.series for ref_run in ref_runs])
    ref_areas = np.concatenate([ref_run.areas for ref_run in ref_runs])
    ref_totals = ref_areas.sum(axis=1)
    block_key = [residents[name][0].as_py() for name in ("study", "block")]

    def compute_distances(run: _Run, is_selected: np.ndarray) -> np.ndarray:
        row_indices = np.flatnonzero(is_selected[row_to_run])
        run_indices = (np.cumsum(is_selected) - 1)[row_to_run[row_indices]]
        # Series missing from the query run map to an appended row of zeros.
        query_areas = np.vstack([run.areas, np.zeros_like(run.areas[:1])])
        series_to_row = np.full(len(all_series), len(run.series))
        series_to_row[run.series] = np.arange(len(run.series))
        query_indices = series_to_row[ref_series[row_indices]]
        unmatched_distances = np.tile(
            np.abs(query_areas).sum(axis=1), (is_selected.sum(), 1)
        )
        unmatched_distances[run_indices, query_indices] = 0
        row_distances = np.abs(query_areas[query_indices] - ref_areas[row_indices]).sum(
            axis=1
        )
        return np.bincount(
            run_indices, row_distances, len(unmatched_distances)
        ) + unmatched_distances.sum(axis=1)

    neighbours = []
    for run in _split_into_runs(visitors, all_series):
        query_totals = np.bincount(run.series, run.areas.sum(axis=1), len(all_series))
        aligned_totals = query_totals[ref_series]
        lower_bounds = np.bincount(
            row_to_run, np.abs(aligned_totals - ref_totals) - np.abs(aligned_totals)
        )
        lower_bounds = np.where(
            ref_names == run.name, np.inf, lower_bounds + np.abs(query_totals).sum()
        )
        is_other_run = ref_names != run.name
        initial_distance = compute_distances(
            run, is_other_run & (np.arange(len(ref_names)) == lower_bounds.argmin())
        )
        radius = initial_distance.min(initial=run.radius)
        is_candidate = is_other_run & (
            lower_bounds
            <= radius + ROUNDING_TOLERANCE * (radius + np.abs(run.areas).sum())
        )
        distance, name = min(
            zip(compute_distances(run, is_candidate), ref_names[is_candidate]),
            default=(np.nan, None),
        )
        if distance <= run.radius:
            neighbours.append(
                dict(
                    zip(NEIGHBOUR_SCHEMA.names, (run.name, *block_key, name, distance))
                )
            )
    return pa.Table.from_pylist(neighbours, NEIGHBOUR_SCHEMA)
