import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from landloom.models.emulator import fit_emulator, predict_ratios
from landloom.models.loss_rules import discover_rules
from landloom.models.zones import count_votes, predict_zones
from landloom.plans import learning, learning_sql
from landloom.schema import COVER_CLASSES, RUN_PARAMETERS
from tests.support import NAN, run_sql, save_table, table, collect_sorted_tuples

PARAMETERS = list(RUN_PARAMETERS)
SETTINGS_SCHEMA = ", ".join(f"{name} double" for name in PARAMETERS)


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(np.square(rows - rows.mean(axis=0)).sum() for rows in clusters)


def check_cluster_assignments(points: np.ndarray, assignments: pd.DataFrame) -> float:
    """Verify distances and return the fraction of points assigned to their nearest centroid."""
    labels = assignments.cluster_id.to_numpy()
    distances = {
        k: np.linalg.norm(points - points[labels == k].mean(0), axis=1)
        for k in set(labels)
    }
    assigned_distances = np.array(
        [distances[label][i] for i, label in enumerate(labels)]
    )
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    return np.mean(
        assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-12
    )


def test_emulator_matches_least_squares_and_can_be_reloaded(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.1")
    runs = (
        run_sql(input_dir, learning_sql.FOREST_RATIOS)
        .to_pandas()
        .set_index("scenario")
        .sort_index()
    )
    scored = learning.emulate_forest_change(spark, input_dir, str(tmp_path)).toPandas()
    scored = scored.set_index("scenario").sort_index()
    pd.testing.assert_frame_equal(scored.iloc[:, :2], runs[["is_test", "actual_ratio"]])

    means = runs.loc[~runs.is_test, PARAMETERS].mean()
    design_matrix = runs[PARAMETERS].fillna(means).assign(intercept=1.0)
    weights = np.linalg.lstsq(
        design_matrix[~runs.is_test], runs.actual_ratio[~runs.is_test]
    )[0]
    np.testing.assert_allclose(
        scored.predicted_ratio, design_matrix @ weights, rtol=1e-5
    )
    held_out = scored[scored.is_test]
    assert np.square(held_out.predicted_ratio - held_out.actual_ratio).mean() < np.var(
        held_out.actual_ratio
    )

    missing_df = spark.createDataFrame([(None, NAN, float("inf"))], SETTINGS_SCHEMA)
    prediction = predict_ratios(
        PipelineModel.load(str(tmp_path / "model")), missing_df
    ).first()
    assert prediction.predicted_ratio == pytest.approx(
        runs.actual_ratio[~runs.is_test].mean()
    )


@pytest.mark.parametrize("ratios", [[], [0.5], [0.5, 0.9]])
def test_emulator_handles_empty_and_small_training_sets(spark, ratios):
    rows = [(10.0 * ratio, None, ratio, ratio) for ratio in ratios]
    train_df = spark.createDataFrame(rows, f"{SETTINGS_SCHEMA}, actual_ratio double")
    features_df = spark.createDataFrame([(5.0, 1.0, 0.5)], SETTINGS_SCHEMA)
    predicted = (
        predict_ratios(fit_emulator(train_df), features_df).first().predicted_ratio
    )
    assert predicted == (pytest.approx(0.5, abs=1e-4) if ratios else None)


def test_zone_predictions_beat_regional_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    cells = run_sql(data_dir, "SELECT * FROM observed_cover")
    predictions_df = learning.predict_missing_aez(spark, data_dir)
    cells_pdf = cells.to_pandas().fillna({"region_id": -1})
    predict_mask = cells_pdf.aez_id.isna() | (cells_pdf.cell_id % 5 == 0)
    region_modes = (
        cells_pdf[~predict_mask]
        .groupby("region_id")
        .aez_id.agg(lambda zones: zones.mode().min())
    )
    held_out = cells_pdf[predict_mask].dropna(subset="aez_id")
    baseline_accuracy = (held_out.region_id.map(region_modes) == held_out.aez_id).mean()

    result = predictions_df.toPandas()
    assert sorted(result.cell_id) == sorted(cells_pdf.cell_id[predict_mask])
    assert set(result.predicted_aez_id) <= set(cells_pdf.aez_id[~predict_mask])
    accuracy = result.dropna().eval("aez_id == predicted_aez_id").mean()
    assert accuracy > max(baseline_accuracy, 0.9)

    # Deliberately corrupt the held-out labels; the predictions must not change.
    corrupted_rows = [
        row | {"aez_id": 99} if row["cell_id"] % 5 == 0 else row
        for row in cells.to_pylist()
    ]
    save_table(tmp_path, "observed_cover", corrupted_rows)
    rerun_df = learning.predict_missing_aez(spark, str(tmp_path))
    assert collect_sorted_tuples(rerun_df.drop("aez_id")) == collect_sorted_tuples(
        predictions_df.drop("aez_id")
    )


def test_off_grid_cells_fall_back_to_regional_then_global_mode(spark):
    invalid_coords = {"latitude": NAN, "longitude": 0.0}
    region_zones = [(0, 3), (None, 4), (1, 5), (1, 5), (1, 2)]
    train_rows = [
        invalid_coords | {"region_id": region, "aez_id": zone}
        for region, zone in region_zones
    ]
    test_rows = [
        invalid_coords | {"cell_id": n, "region_id": region}
        for n, region in enumerate([0, None, 9])
    ]
    for rows, expected_zones in ((train_rows, [3, 4, 5]), ([], [None] * 3)):
        votes = count_votes(table(spark, "observed_cover", rows))
        result_df = predict_zones(votes, table(spark, "observed_cover", test_rows))
        assert collect_sorted_tuples(result_df, "cell_id", "predicted_aez_id") == list(
            enumerate(expected_zones)
        )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_cover_clusters_improve_on_dominant_class_baseline(
    spark, request, tmp_path, folder
):
    input_dir = request.getfixturevalue(folder)
    cells = run_sql(
        input_dir, "SELECT * FROM observed_cover ORDER BY cell_id"
    ).to_pandas()
    areas = cells.set_index("cell_id")[list(COVER_CLASSES)].fillna(0).clip(lower=0)
    shares = areas.div(areas.sum(axis=1), axis=0).dropna()
    assignments = learning.cluster_cover_types(
        spark, input_dir, str(tmp_path)
    ).toPandas()
    assignments = assignments.set_index("cell_id").sort_index()

    assert (
        assignments.index.equals(shares.index)
        and assignments.cluster_id.between(0, 7).all()
    )
    points = shares.to_numpy()
    assert check_cluster_assignments(points, assignments) >= 0.95
    assert squared_error(points, assignments.cluster_id.to_numpy()) <= squared_error(
        points, points.argmax(axis=1)
    )
    assert (
        shares.join(assignments).groupby(list(COVER_CLASSES)).cluster_id.nunique().max()
        == 1
    )

    centroids = (
        pd.read_parquet(tmp_path / "centres").set_index("cluster_id").sort_index()
    )
    by_cluster = shares.groupby(assignments.cluster_id)
    np.testing.assert_allclose(
        centroids[list(COVER_CLASSES)], by_cluster.mean(), atol=1e-12
    )
    assert centroids["size"].tolist() == by_cluster.size().tolist()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", None])
def test_run_clusters_improve_on_quartile_baseline(spark, data_root, odd_dir, scale):
    input_dir = str(data_root / scale) if scale else odd_dir
    runs = run_sql(input_dir, learning_sql.RUN_TRAJECTORIES).to_pylist()
    runs.sort(key=lambda run: (run["ratios"][-1], run["scenario"]))
    points = np.array([run["ratios"] for run in runs])
    assignments = (
        learning.cluster_run_trajectories(spark, input_dir)
        .toPandas()
        .set_index("scenario")
    )
    assert len(assignments) == len(runs) and assignments.cluster_id.between(0, 3).all()
    assignments = assignments.loc[[run["scenario"] for run in runs]]

    assert check_cluster_assignments(points, assignments) >= 0.9
    quartiles = np.repeat(range(4), [len(chunk) for chunk in np.array_split(points, 4)])
    assert squared_error(points, assignments.cluster_id.to_numpy()) <= squared_error(
        points, quartiles
    )
    for _, cluster in assignments.groupby("cluster_id"):
        assert cluster.distance[cluster.is_representative].tolist() == [
            cluster.distance.min()
        ]


def test_discovers_known_rule_in_synthetic_data(spark):
    rng = np.random.default_rng(4)
    runs = pd.DataFrame(rng.uniform(0, 8, size=(4000, 3)), columns=PARAMETERS)
    runs["region_id"] = np.arange(len(runs)) % 2
    matches_rule = (
        (runs.carbon_price <= 4) & (runs.population_growth > 3) & (runs.region_id == 0)
    )
    runs["loss"] = np.where(matches_rule, 0.5, -0.1)
    runs["is_test"] = rng.random(len(runs)) < 0.2
    runs.loc[::50, "yield_growth"] = NAN

    rules = discover_rules(spark.createDataFrame(runs)).collect()
    assert {rule.region_id for rule in rules} == {0}
    (best_rule,) = [rule for rule in rules if rule.rule_no == 1]
    conditions = [condition.split() for condition in best_rule.rule.split(" and ")]
    assert [
        (name, op, round(float(threshold))) for name, op, threshold in conditions
    ] == [
        ("carbon_price", "<=", 4),
        ("population_growth", ">", 3),
    ]
    assert min(best_rule.precision, best_rule.recall, best_rule.test_precision) > 0.9


def test_rules_report_correct_counts_and_generalise_to_test_runs(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    losses = run_sql(input_dir, learning_sql.REGIONAL_FOREST_LOSS).to_pandas()
    rules = learning.discover_loss_drivers(spark, input_dir).toPandas()
    assert rules.region_id.nunique() > 10 and (rules.lift > 1).all()
    covered_test_labels, all_test_labels = [], []
    for region, region_rules in rules.sort_values("rule_no").groupby("region_id"):
        runs = losses[losses.region_id == region]
        runs = runs.assign(
            severe=(runs.loss >= region_rules.severe_loss.iloc[0]) & (runs.loss > 0)
        )
        all_test_labels += runs.severe[runs.is_test].tolist()
        for rule in region_rules.itertuples():
            covered = runs.query(rule.rule)
            train_runs = covered[~covered.is_test]
            assert (len(train_runs), train_runs.severe.sum()) == (
                rule.run_count,
                rule.severe_count,
            )
            assert covered.is_test.sum() == rule.test_count
            covered_test_labels += covered.severe[covered.is_test].tolist()
            runs = runs.drop(covered.index)
    assert np.mean(covered_test_labels) > 1.5 * np.mean(all_test_labels)
