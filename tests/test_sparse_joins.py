import pytest

from landloom.distributed.joins import BROADCAST_SETTING, Dimension
from tests.support import settings, track_shuffled_rows, collect_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_unmatched_rows_are_not_shuffled(spark, how):
    join_keys = ["name", "number"]
    facts_df = spark.range(10_000).selectExpr(
        "id", "nullif(string(id), '0') name", "int(id) number"
    )
    lookup_df = spark.range(0, 10_000, 50).selectExpr(
        "nullif(string(id), '0') name", "id number", "1 n"
    )
    with settings(spark, {BROADCAST_SETTING: 2000}), track_shuffled_rows(
        spark
    ) as shuffle_counts:
        dimension = Dimension.measure(lookup_df)
        actual = collect_sorted_tuples(
            dimension.join_sparsely(facts_df, join_keys, how)
        )
    assert not dimension.fits and sum(shuffle_counts) < 700
    assert actual == collect_sorted_tuples(facts_df.join(lookup_df, join_keys, how))
