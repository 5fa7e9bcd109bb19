"""K-means initialised from given cluster assignments.

Spark's built-in k-means picks its initial centroids at random. Starting from meaningful assignments
makes the result reproducible. Since every iteration of Lloyd's algorithm lowers the sum of squared
distances, the result is also never worse than the initial assignments.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle the batch functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Clustering(NamedTuple):
    """``members`` has each point's ``cluster_id`` and ``distance``; ``centres`` has a row per cluster."""

    members: DataFrame
    centres: DataFrame


def refine_clusters(points: DataFrame, tolerance: float = 0.02) -> Clustering:
    """Run k-means until the fraction of points that would change cluster is at most ``tolerance``.

    ``points`` needs an array of finite ``features`` and a zero-based initial ``cluster_id``, and
    should be cheap to rescan. Each iteration computes partial sums per cluster in a single pass and
    collects only the cluster totals. Distances are to the exact mean of the assigned cluster.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    assignment_centres = None
    sizes, means, _ = _step(points, None, None)
    while sizes.any():
        next_sizes, next_means, num_reassigned = _step(
            points, assignment_centres, means
        )
        if num_reassigned <= tolerance * sizes.sum():
            break
        assignment_centres, sizes, means = means, next_sizes, next_means

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = _assign_clusters(batch, assignment_centres)
            distances = np.linalg.norm(
                _to_feature_matrix(batch) - means[assignments], axis=1
            )
            passthrough = batch.drop_columns(["features", "cluster_id"])
            yield passthrough.append_column("cluster_id", assignments).append_column(
                "distance", distances
            )

    passthrough_ddl = points.drop("features", "cluster_id").schema.toDDL()
    members = points.mapInArrow(
        with_distances, f"{passthrough_ddl}, cluster_id int, distance double"
    )
    non_empty_ids = np.flatnonzero(sizes)
    centres = pa.table(
        {
            "cluster_id": pa.array(non_empty_ids, pa.int32()),
            "size": sizes[non_empty_ids].astype(np.int64),
            "mean": pa.array(means[non_empty_ids].tolist(), pa.list_(pa.float64())),
        }
    )
    return Clustering(members, points.sparkSession.createDataFrame(centres))


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(len(batch), -1)


def _assign_clusters(batch: pa.RecordBatch, centres: np.ndarray | None) -> np.ndarray:
    """Return each point's nearest centroid index, or its initial cluster if ``centres`` is None."""
    if centres is None:
        return batch["cluster_id"].to_numpy()
    features = _to_feature_matrix(batch)
    squared_distances = [np.square(features - centre).sum(axis=1) for centre in centres]
    return np.argmin(squared_distances, axis=0).astype(np.int32)


def _step(
    points: DataFrame, previous_centres: np.ndarray | None, centres: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Assign points to ``centres`` and return the cluster sizes, means and reassignment count.

    Reassignments are counted relative to ``previous_centres``. An empty cluster gets an infinite
    mean, so that no point is ever assigned to it.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = _assign_clusters(batch, centres)
            is_reassigned = assignments != _assign_clusters(batch, previous_centres)
            terms = np.column_stack(
                [np.ones(len(batch)), is_reassigned, _to_feature_matrix(batch)]
            )
            totals = np.array(
                [np.bincount(assignments, weights=term) for term in terms.T]
            )
            term, cluster_id = np.indices(totals.shape).reshape(2, -1)
            yield pa.record_batch(
                {"cluster_id": cluster_id, "term": term, "total": totals.ravel()}
            )

    rows = (
        points.select("features", "cluster_id")
        .mapInArrow(
            compute_partial_sums, "cluster_id bigint, term bigint, total double"
        )
        .groupBy("cluster_id", "term")
        .agg(F.sum("total"))
        .collect()
    )
    if not rows:
        return np.zeros(0), np.zeros((0, 0)), 0
    max_cluster_id, max_term, _ = max(rows)
    totals = np.array(sorted(rows))[:, 2].reshape(max_cluster_id + 1, max_term + 1)
    sizes, reassigned_counts, sums = np.hsplit(totals, [1, 2])
    means = np.divide(sums, sizes, out=np.full_like(sums, np.inf), where=sizes > 0)
    return sizes.ravel(), means, reassigned_counts.sum()
