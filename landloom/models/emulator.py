"""A lightweight surrogate for the land-use model that predicts forest change from run parameters."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from landloom.operators.series import compute_forest_areas
from landloom.schema import BASE_YEAR, MID_YEAR, RUN_PARAMETERS

TEST_RUNS_FROM = datetime(2025, 4, 1, tzinfo=timezone.utc)

# Small enough not to bias the fit, but keeps it solvable with fewer runs than parameters.
_RIDGE_REG_PARAM = 1e-8


def compute_forest_ratios(
    series: DataFrame,
    class_map: DataFrame,
    runs: DataFrame,
    end_year: int = MID_YEAR,
    by: Sequence[str] = (),
    test_cutoff: datetime = TEST_RUNS_FROM,
) -> DataFrame:
    """Return the parameters and forest ``actual_ratio`` relative to 2010 per registered run and ``by``.

    Runs started at or after ``test_cutoff`` are flagged ``is_test``.
    """
    forest_areas = compute_forest_areas(
        series, class_map, ["scenario", *by], BASE_YEAR, end_year
    )
    valid_areas = forest_areas.filter("start_area > 0 AND end_area IS NOT NULL")
    return valid_areas.join(runs, "scenario").select(
        "scenario",
        *by,
        (col("started_at") >= test_cutoff).alias("is_test"),
        (col("end_area") / col("start_area")).alias("actual_ratio"),
        *RUN_PARAMETERS,
    )


def _finite_or_null_sql(column_name: str) -> str:
    return f"if(abs({column_name}) < double('inf'), {column_name}, NULL)"


def fit_emulator(training: DataFrame) -> PipelineModel | None:
    """Fit a linear regression of ``actual_ratio`` on the parameters; return None if no label is finite.

    The model imputes missing parameters with their training means, so it can score any input row.
    """
    training = training.filter(f"{_finite_or_null_sql('actual_ratio')} IS NOT NULL")
    row_count, *means = training.selectExpr(
        "count(1)",
        *(f"coalesce(avg({_finite_or_null_sql(name)}), 0D)" for name in RUN_PARAMETERS),
    ).first()
    if not row_count:
        return None
    centred_exprs = {
        f"{name}_offset": f"coalesce({_finite_or_null_sql(name)} - double('{mean!r}'), 0D)"
        for name, mean in zip(RUN_PARAMETERS, means)
    }
    centred_sql = ", ".join(f"{expr} AS {name}" for name, expr in centred_exprs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {centred_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(centred_exprs), outputCol="features"),
        LinearRegression(
            labelCol="actual_ratio",
            predictionCol="predicted_ratio",
            solver="normal",
            regParam=_RIDGE_REG_PARAM,
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_ratios(model: PipelineModel | None, parameters: DataFrame) -> DataFrame:
    """Add ``predicted_ratio`` to each row of parameters. It is null if ``model`` is None."""
    if model is None:
        return parameters.withColumn("predicted_ratio", lit(None).cast("double"))
    return model.transform(parameters).select(*parameters.columns, "predicted_ratio")
