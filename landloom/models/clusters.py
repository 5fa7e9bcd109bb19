"""Cluster cells by land cover composition and runs by land-use trajectory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    element_at,
    expr,
    get,
    struct,
)

from landloom.distributed.joins import join_dimension
from landloom.distributed.ranking import number_rows
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.years import build_year_columns, get_years
from landloom.models.kmeans import Clustering, refine_clusters
from landloom.operators.cover_summaries import compute_cell_shares
from landloom.operators.series import sum_series, with_cover_class
from landloom.schema import COVER_CLASSES

TRAJECTORY_CLASSES = ("forest", "grass", "crops")


def cluster_cover_types(observed: DataFrame) -> Clustering:
    """Cluster cells by their cover class shares, initialised with one cluster per dominant class.

    The returned centres contain each cluster's ``size`` and its mean share of every class.
    """
    shares = col("features")
    dominant_class = (array_position(shares, array_max(shares)) - 1).cast("int")
    points = compute_cell_shares(observed).select(
        "cell_id", array(*COVER_CLASSES).alias("features")
    )
    members, centres = refine_clusters(
        checkpoint_dataframe(points.withColumn("cluster_id", dominant_class))
    )
    mean_shares = (
        get("mean", index).alias(name) for index, name in enumerate(COVER_CLASSES)
    )
    return Clustering(members, centres.select("cluster_id", "size", *mean_shares))


def build_run_trajectories(series: DataFrame, class_map: DataFrame) -> DataFrame:
    """Build each run's ``features``: later forest, grass and crop areas relative to the first year.

    Runs are dropped unless all three classes have an area in every year and start above 0.
    """
    base_year, *later_years = get_years(series)
    classified = with_cover_class(series, class_map, TRAJECTORY_CLASSES)
    ratios = array(
        *build_year_columns(
            f"if(`{base_year}` > 0, {{area}} / `{base_year}`, NULL)", later_years
        )
    )
    ratios_by_class = [
        expr(f"first(ratios) FILTER (WHERE cover_class = '{name}')")
        for name in TRAJECTORY_CLASSES
    ]
    return (
        sum_series(classified, "scenario", "cover_class")
        .withColumn("ratios", ratios)
        .groupBy("scenario")
        .agg(concat(*ratios_by_class).alias("features"))
        .filter("forall(features, ratio -> abs(ratio) < double('inf'))")
    )


def cluster_runs(
    series: DataFrame, class_map: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster runs on ``build_run_trajectories`` features and flag the run nearest each centroid.

    The initial clusters are equal-sized groups ordered by cropland growth up to the last year.
    """
    trajectories = build_run_trajectories(series, class_map)
    ranked = number_rows(trajectories, [element_at("features", -1), "scenario"], "rank")
    group_size, remainder = divmod(ranked.count(), num_clusters)
    upper_bounds = [
        (group + 1) * group_size + min(group + 1, remainder)
        for group in range(num_clusters)
    ]
    initial_cluster = expr(" + ".join(f"int(rank > {bound})" for bound in upper_bounds))

    clustering = refine_clusters(
        ranked.withColumn("cluster_id", initial_cluster).drop("rank")
    )
    members = checkpoint_dataframe(clustering.members)
    representatives = members.groupBy("cluster_id").agg(
        F.min(struct("distance", "scenario"))["scenario"].alias("central")
    )
    return join_dimension(members, representatives, ["cluster_id"]).select(
        *members.columns, (col("scenario") == col("central")).alias("is_representative")
    )
