from landloom.operators import allocation_audits
from landloom.operators.allocation_audits import find_duplicate_keys
from tests.support import track_shuffled_rows, table, collect_sorted_tuples


def model_export(spark):
    """Build a synthetic export of 10 runs, each with 100 series of 20 model years."""
    key_exprs = ["string(id % 10) AS scenario", "'North' AS region"]
    key_exprs += ["concat('Crop', id % 1000, '_Alpha') AS land_allocation"]
    value_exprs = [
        "int(2005 + 5 * (id div 1000)) AS year",
        "1D AS value",
        "'km2' AS units",
    ]
    return spark.range(20_000).selectExpr(*key_exprs, *value_exprs)


def test_series_without_duplicates_are_not_grouped_by_year(spark):
    export_df = model_export(spark)
    duplicate_df = export_df.filter("land_allocation = 'Crop7_Alpha' AND year = 2010")
    with track_shuffled_rows(spark) as shuffle_counts:
        actual = collect_sorted_tuples(
            find_duplicate_keys(export_df.union(duplicate_df))
        )
    assert actual == [("7", "North", "Crop7_Alpha", 2010, 2, 1, 1.0, 1.0, False)]
    assert sum(shuffle_counts) < 2200


def test_handles_long_series_null_keys_and_year_bitmask_collisions(
    spark, monkeypatch, nothing_fits
):
    monkeypatch.setattr(allocation_audits, "_TASK_ROWS", 3)
    rows = [{"scenario": "long", "year": 2010, "value": float(n % 3)} for n in range(8)]
    rows += [{"scenario": "apart", "year": year} for year in (None, 0, 127, -127)]
    rows += [{"scenario": "undated"}] * 2
    assert collect_sorted_tuples(
        find_duplicate_keys(table(spark, "allocations", rows).repartition(8))
    ) == [
        ("long", None, None, 2010, 8, 3, 0.0, 2.0, True),
        ("undated", None, None, None, 2, 0, None, None, False),
    ]
