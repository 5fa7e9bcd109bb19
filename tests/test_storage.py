from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landloom.distributed.staging import make_staging_path, get_checkpoint_dir
from landloom.sources.csv_files import read_csv, write_csv
from landloom.sources.layered import LayeredTable
from landloom.sources.outputs import write_table
from landloom.sources.readers import read_observed
from landloom.sources.stored import StoredTable
from landloom.sources.tables import load_table
from tests.support import data_file_mtimes, collect_sorted_tuples


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        StoredTable(spark, str(tmp_path)).replace(failing_df)
    assert StoredTable(spark, str(tmp_path)).read().count() == 3
    StoredTable(spark, str(tmp_path)).replace(spark.range(9))
    assert StoredTable(spark, str(tmp_path)).read().count() == 9


def test_replace_overwrites_or_clears_only_selected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    partition_expr = col("id") % 3
    table.replace(spark.range(6), partition_expr)
    mtimes_before = data_file_mtimes(tmp_path)
    table.replace(spark.range(30, 31), partition_expr, only=[0, 1], batch_id=4)
    assert collect_sorted_tuples(table.read()) == [(2,), (5,), (30,)]
    assert table.read([1]).isEmpty()
    assert mtimes_before.items() <= data_file_mtimes(tmp_path).items()
    assert table.has_batch(4) and not table.has_batch(5)


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    existing_versions = set(tmp_path.glob("v*"))
    table = StoredTable(spark, str(tmp_path))
    for row_count in range(2, 10):
        table.replace(spark.range(row_count, numPartitions=1))
    assert table.read().count() == 9
    assert existing_versions < set(tmp_path.glob("v*"))
    assert len(list(tmp_path.glob("v*"))) == 6


def test_layer_compaction_does_not_drop_or_duplicate_batches(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    for batch_id in [0, 1, 1, *range(2, 10)]:
        table = LayeredTable(spark, str(tmp_path), sum_by_id)
        table.upsert(spark.range(2).withColumn("seen", lit(1)), batch_id)
    assert collect_sorted_tuples(table.read()) == [(0, 10), (1, 10)]
    assert len(StoredTable(spark, str(tmp_path)).part_sizes()) <= 5


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writers_do_not_overwrite_unrelated_data(spark, tmp_path, write):
    notes_path = tmp_path / "field notes.txt"
    unrelated_table_path = tmp_path / "table"
    notes_path.write_text("keep")
    spark.range(5).write.parquet(str(unrelated_table_path))
    for path in (notes_path, unrelated_table_path):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"
    assert spark.read.parquet(str(unrelated_table_path)).count() == 5
    with pytest.raises(ValueError, match="output path"):
        write(spark.range(1), "")


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    # Synthetic strings built from the characters most likely to break CSV parsing.
    characters = [*"\",\\#'\r\n\t aé😀", "\ufeff", "\u2028", "\x01", "NA"]
    texts = [None, "", "x" * 100_000]
    texts += [
        "".join(chars) for n in (1, 2, 3) for chars in product(characters, repeat=n)
    ]
    areas = [None, 0.1, -1e-320, 1.7976931348623157e308, 1 / 3, float("inf")]
    rows = [(text, i, areas[i % len(areas)], text) for i, text in enumerate(texts)]
    input_df = spark.createDataFrame(
        rows, "first string, number long, area double, last string"
    )
    write_csv(input_df, str(tmp_path / "csv"), ["number"])
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "csv"), input_df.schema)
    ) == collect_sorted_tuples(input_df)


def test_rejects_csv_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("region_id,basin_id,snow\n1,2,3\n")
    (tmp_path / "b.csv").write_text("snow,basin_id,region_id\n3,2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_observed(spark, tmp_path, ["snow"], "basin_id").collect()


def test_load_table_rejects_missing_schema_column(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "class_map.parquet"))
    with pytest.raises(ValueError, match="cover_class"):
        load_table(spark, str(tmp_path), "class_map")


def _fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_explicit_checkpoint_dir():
    configured_session = _fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert make_staging_path(configured_session, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert get_checkpoint_dir(_fake_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_fake_session("yarn", {}))
