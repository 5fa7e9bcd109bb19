"""Build shards of filtered, deduplicated, source-balanced training text from raw documents."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landloom import build_session
from landloom.llm import pipeline
from landloom.llm.kd_sharding import write_shards

STAGES = [
    ("language_id", pipeline.keep_identified),
    ("jaccard_join", pipeline.keep_one_per_group),
    ("decontamination", pipeline.keep_uncontaminated),
    ("mixing", pipeline.even_out_sources),
    ("sharding", pipeline.place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, writing each result as Parquet.

    The final output is partitioned by shard, with rows sorted in training order.
    """
    return pipeline.run_stages(spark, sf_dir, STAGES, output, write_shards)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and show row and byte counts per shard."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="gets one Parquet table per stage"
    )
    args = parser.parse_args(argv)
    sharded_df = run(build_session(), args.data, args.output)
    shard_stats_df = sharded_df.groupBy("shard").agg({"*": "count", "size": "sum"})
    shard_stats_df.orderBy("shard").show(pipeline.SHARDS)


if __name__ == "__main__":
    main()
