"""Learn interpretable rules on run parameters that identify severe forest loss in each region.

This is scenario discovery by sequential covering: select the rule that best separates the severe
runs, remove the runs it covers, and repeat. Parameters are binned by quantile, so the runs of a
region reduce to a fixed-size histogram, on which every candidate rule is scored exactly.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    percentile_approx,
    size,
    struct,
    when,
)

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.areas import nan_to_null
from landloom.models.emulator import compute_forest_ratios
from landloom.schema import END_YEAR, RUN_PARAMETERS

_SPLIT_QUANTILES = [step / 8 for step in range(1, 8)]
_COUNT_COLUMNS = ("run_count", "severe_count", "test_count", "test_severe_count")


def compute_regional_forest_loss(
    series: DataFrame, class_map: DataFrame, runs: DataFrame, end_year: int = END_YEAR
) -> DataFrame:
    """Return the parameters and fraction of forest lost (``loss``) per registered run and region."""
    ratios = compute_forest_ratios(series, class_map, runs, end_year, by=["region_id"])
    return ratios.selectExpr(
        "region_id", "1 - actual_ratio AS loss", "is_test", *RUN_PARAMETERS
    )


def discover_rules(
    losses: DataFrame,
    severe_quantile: float = 0.75,
    max_rules: int = 3,
    min_severe_runs: int = 2,
) -> DataFrame:
    """Find up to ``max_rules`` rules per region, each with one or two conditions on the parameters.

    A loss is severe if it is positive and at least the region's ``severe_loss``, the given quantile
    of its training losses. The rules form a decision list: each counts only runs that no earlier
    rule covers. ``precision`` is the fraction of those runs that are severe, ``recall`` is the
    fraction of the region's severe runs they include, and ``lift`` is precision divided by the
    region's base rate. Test runs are held out from training and used for ``test_precision``.
    """
    losses = checkpoint_dataframe(losses)
    histogram = checkpoint_dataframe(
        _build_condition_histogram(losses, severe_quantile)
    )
    region_totals = histogram.groupBy("region_id", "severe_loss").agg(
        F.sum("run_count").alias("all_runs"), F.sum("severe_count").alias("all_severe")
    )
    uncovered, selected_rules = histogram, []
    for rule_no in range(1, max_rules + 1):
        best_rules = checkpoint_dataframe(
            _select_best_rules(uncovered, region_totals, min_severe_runs)
        )
        selected_rules.append(best_rules.withColumn("rule_no", lit(rule_no)))
        uncovered = (
            uncovered.join(best_rules.select("region_id", "conditions"), "region_id")
            .filter(size(array_except("conditions", concat(*RUN_PARAMETERS))) > 0)
            .drop("conditions")
        )
    return (
        reduce(DataFrame.unionByName, selected_rules)
        .join(region_totals, "region_id")
        .selectExpr(
            "region_id",
            "rule_no",
            "array_join(conditions, ' and ') AS rule",
            "severe_loss",
            "run_count",
            "severe_count",
            "severe_count / run_count AS precision",
            "severe_count / all_severe AS recall",
            "severe_count / run_count / (all_severe / all_runs) AS lift",
            "test_count",
            "try_divide(test_severe_count, test_count) AS test_precision",
        )
    )


def _matching_conditions(parameter: str, quantiles: list[float]) -> Column:
    """Return the candidate conditions a value satisfies as a string array, empty if it is missing."""
    value = nan_to_null(parameter)
    splits = sorted({float(f"{quantile:.3g}") for quantile in quantiles})
    condition_labels = [
        when(value <= split, f"{parameter} <= {split:g}").when(
            value > split, f"{parameter} > {split:g}"
        )
        for split in splits
    ]
    return array_compact(array(*condition_labels).cast("array<string>")).alias(
        parameter
    )


def _build_condition_histogram(losses: DataFrame, severe_quantile: float) -> DataFrame:
    """Count each region's runs by the conditions they satisfy on each parameter."""
    training = losses.filter(~col("is_test"))
    quantiles = training.approxQuantile(list(RUN_PARAMETERS), _SPLIT_QUANTILES, 0.0001)
    thresholds = training.groupBy("region_id").agg(
        percentile_approx("loss", severe_quantile).alias("severe_loss")
    )
    is_test = col("is_test")
    is_severe = expr("loss >= severe_loss AND loss > 0")
    count_filters = (~is_test, ~is_test & is_severe, is_test, is_test & is_severe)
    return (
        join_dimension(losses, thresholds, ["region_id"])
        .groupBy(
            "region_id",
            "severe_loss",
            *map(_matching_conditions, RUN_PARAMETERS, quantiles),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, count_filters)
            )
        )
    )


def _select_best_rules(
    histogram: DataFrame, region_totals: DataFrame, min_severe_runs: int
) -> DataFrame:
    """Select each region's rule with the most severe runs in excess of what its base rate predicts."""
    single_exprs = [f"transform({name}, a -> array(a))" for name in RUN_PARAMETERS]
    pair_exprs = [
        f"flatten(transform({left}, a -> transform({right}, b -> array(a, b))))"
        for left, right in combinations(RUN_PARAMETERS, 2)
    ]
    matching_rules = explode(expr(f"concat({', '.join(single_exprs + pair_exprs)})"))
    excess_severe = expr(
        "severe_count - try_divide(double(run_count) * all_severe, all_runs)"
    )
    sort_key = struct(-excess_severe, size("conditions"), "conditions")
    return (
        histogram.withColumn("conditions", matching_rules)
        .groupBy("region_id", "conditions")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .join(region_totals, "region_id")
        .filter((col("severe_count") >= min_severe_runs) & (excess_severe > 0))
        .groupBy("region_id")
        .agg(min_by(struct("conditions", *_COUNT_COLUMNS), sort_key).alias("best"))
        .select("region_id", "best.*")
    )
