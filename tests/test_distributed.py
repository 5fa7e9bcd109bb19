import random
import statistics

import pytest
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from landloom.distributed.joins import BROADCAST_SETTING, Dimension, join_dimension
from landloom.distributed.medians import GROUP_ROWS_SETTING, compute_yearly_medians
from landloom.distributed.ranking import number_rows, with_group_row_number
from landloom.streaming.running import StreamJob, await_all
from tests.support import physical_plan, settings, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share a hot key and a third have null keys."""
    key = expr("int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END)")
    return spark.range(30_000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, nothing_fits, how):
    dim_df = spark.range(2000).selectExpr("id DIV 2 AS key", "id AS payload")
    salted_df = join_dimension(skewed, dim_df, ["key"], how)
    assert "Broadcast" not in physical_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed.join(dim_df, "key", how)
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, skewed, nothing_fits
):
    joined_df = join_dimension(skewed, spark.range(100).toDF("key"), ["key"], "left")
    counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    partitions_per_key = dict(counts_df.filter("key IS NULL OR key = 7").collect())
    assert partitions_per_key[7] >= 4 and partitions_per_key[None] >= 4


def test_streaming_join_distributes_hot_keys_across_partitions(
    spark, skewed, nothing_fits, tmp_path
):
    skewed.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(skewed.schema).parquet(str(tmp_path / "in"))
    dim_df = spark.range(100).selectExpr("id AS key", "-id AS payload")
    joined_df = join_dimension(stream_df, dim_df, ["key"], "left")
    job = StreamJob(spark, str(tmp_path), partitions=8)
    with settings(spark, {"spark.sql.files.minPartitionNum": 16}):
        await_all(
            [
                job.append_to_folder(
                    joined_df.withColumn("task", spark_partition_id()), "out"
                )
            ]
        )

    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(output_df.drop("task")) == collect_sorted_tuples(
        skewed.join(dim_df, "key", "left")
    )
    assert output_df.filter("key = 7").distinct().count() >= 4


def test_string_length_counts_toward_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_SETTING: 10_000}):
        assert Dimension.measure(spark.range(10).withColumn("text", lit("x"))).fits
        assert not Dimension.measure(
            spark.range(10).withColumn("text", lit("x" * 2000))
        ).fits


def test_rows_are_numbered_across_partitions(spark, nothing_fits):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) AS key", "id"
    )
    numbered_df = number_rows(df, [desc("id")], "number")
    assert collect_sorted_tuples(numbered_df, "id", "number") == [
        (i, 3000 - i) for i in range(3000)
    ]

    group_numbered_df = with_group_row_number(df, ["key"], ["id"], "number")
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY id))"
    )
    assert "Window" not in physical_plan(group_numbered_df)
    assert collect_sorted_tuples(group_numbered_df) == collect_sorted_tuples(
        expected_df
    )
    assert with_group_row_number(
        df.filter("id < 0"), ["key"], ["id"], "number"
    ).isEmpty()


@pytest.mark.parametrize("rows_in_memory", [0, 6, 600, 100_000])
def test_medians_are_exact_regardless_of_in_memory_row_limit(spark, rows_in_memory):
    rng = random.Random(1)
    group_sizes = {"hot": 3000, "odd": 701, "pair": 2, "single": 1}
    rows = [
        (
            key,
            member,
            rng.lognormvariate(0, 3),
            rng.choice([None, 0.0, 0.0, 1.0, -2.5]),
            None,
        )
        for key, size in group_sizes.items()
        for member in range(size)
    ]
    wide_df = spark.createDataFrame(
        rows, "key string, member long, `2010` double, `2015` double, `2020` double"
    ).cache()

    def compute_median(key, col_idx):
        values = [
            row[col_idx] for row in rows if row[0] == key and row[col_idx] is not None
        ]
        return statistics.median(values) if values else None

    with settings(spark, {GROUP_ROWS_SETTING: rows_in_memory}):
        medians = collect_sorted_tuples(
            compute_yearly_medians(wide_df, ["key"], "member")
        )
    assert medians == [
        (key, compute_median(key, 2), compute_median(key, 3), None)
        for key in sorted(group_sizes)
    ]
