from pyspark.sql.functions import lit

from landloom import Lookups
from landloom.distributed.joins import BROADCAST_SETTING
from landloom.operators.releases import release_runs
from tests.support import settings, track_shuffled_rows, table, collect_sorted_tuples
from tests.test_repeated_keys import model_export
from tests.test_updates import make_revision


def test_export_is_not_shuffled_when_revisions_exceed_broadcast_threshold(spark):
    lookups = Lookups(
        table(
            spark,
            "region_lookup",
            [{"line_no": 1, "region_name": "North", "region_id": 1}],
        ),
        table(
            spark, "basin_lookup", [{"line_no": 1, "glu_name": "Alpha", "basin_id": 1}]
        ),
    )
    rows = [
        make_revision(n, 0, scenario=str(n), land_allocation=f"Crop{n}_Alpha")
        for n in range(10)
    ]
    rows = [row | {"year": year} for row in rows for year in (2010, 2015, 2020)]
    revisions_df = table(spark, "allocation_revisions", rows).withColumn(
        "batch_id", lit(0)
    )
    due_runs_df = revisions_df.selectExpr(
        "scenario", "received_at AS quiet_at", "batch_id"
    ).distinct()
    with settings(spark, {BROADCAST_SETTING: 1500}), track_shuffled_rows(
        spark
    ) as shuffle_counts:
        releases = release_runs(
            model_export(spark),
            lookups,
            revisions_df,
            due_runs_df,
            due_runs_df.filter(lit(False)),
        )
    assert max(shuffle_counts) < 2500
    assert collect_sorted_tuples(
        releases.log, "scenario", "revision_count", "row_count", "total_area"
    ) == [(str(n), 3, 100, 1897.0 + 3 * n) for n in range(10)]
