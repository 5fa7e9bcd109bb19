"""Machine learning queries on the model runs and the observed grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landloom.distributed.staging import checkpoint_dataframe, make_staging_path
from landloom.models import clusters, emulator, loss_rules, zones
from landloom.plans.inputs import load_series
from landloom.schema import BASE_YEAR, END_YEAR, MID_YEAR, RUN_PARAMETERS
from landloom.sources.outputs import claim_output, write_table
from landloom.sources.tables import load_table

# Hold out one in N cells from training to measure the zone model's accuracy.
_HOLD_OUT_ONE_IN = 5


def emulate_forest_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the emulator, and return each run's actual and predicted forest change to 2050.

    To score new run parameters, load ``<output>/model`` as a ``PipelineModel`` and pass it to
    ``emulator.predict_ratios``.
    """
    output = output or make_staging_path(spark, "emulate_forest_change")
    forest_ratios = checkpoint_dataframe(
        emulator.compute_forest_ratios(
            load_series(spark, data_dir, [BASE_YEAR, MID_YEAR]),
            load_table(spark, data_dir, "class_map"),
            load_table(spark, data_dir, "model_runs"),
        )
    )
    model = emulator.fit_emulator(forest_ratios.filter(~col("is_test")))
    if model is not None:
        claim_output(spark, f"{output}/model")
        model.write().overwrite().save(f"{output}/model")
    return emulator.predict_ratios(model, forest_ratios).drop(*RUN_PARAMETERS)


def predict_missing_aez(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the agro-ecological zone for cells missing one and for cells in the holdout set."""
    observed = load_table(spark, data_dir, "observed_cover")
    needs_prediction = col("aez_id").isNull() | (col("cell_id") % _HOLD_OUT_ONE_IN == 0)
    votes = zones.count_votes(observed.filter(~needs_prediction))
    return zones.predict_zones(votes, observed.filter(needs_prediction))


def cluster_cover_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster cells by cover shares, and write each cluster's centroid and size."""
    output = output or make_staging_path(spark, "cluster_cover_types")
    assignments, centroids = clusters.cluster_cover_types(
        load_table(spark, data_dir, "observed_cover")
    )
    write_table(centroids, f"{output}/centres")
    return assignments


def cluster_run_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster runs by land use trajectory and pick one representative per cluster to downscale."""
    class_map = load_table(spark, data_dir, "class_map")
    return clusters.cluster_runs(load_series(spark, data_dir), class_map)


def discover_loss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a few rules on run parameters that predict severe forest loss by 2100 per region."""
    losses = loss_rules.compute_regional_forest_loss(
        load_series(spark, data_dir, [BASE_YEAR, END_YEAR]),
        load_table(spark, data_dir, "class_map"),
        load_table(spark, data_dir, "model_runs"),
    )
    return loss_rules.discover_rules(losses)
