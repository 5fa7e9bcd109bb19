"""Count streaming revisions and resurveys that occur close together in time.

A stream-stream join would emit every matching pair, and would need either unbounded state or to
drop late rows. This query is stateless instead. Messages are stored by time bucket, and each
micro-batch reads back and recounts only the buckets around its own rows, however late they are.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from landloom.distributed.joins import Dimension
from landloom.distributed.staging import checkpoint_dataframe
from landloom.operators.coincidences import (
    COUNT_COLUMNS,
    TIME_BUCKET_KEY,
    union_feeds,
    count_nearby_messages,
    resolve_revision_subregions,
    explode_bucket_offsets,
)
from landloom.operators.lookups import Lookups
from landloom.operators.revisions import newest
from landloom.schema import SUBREGION
from landloom.sources.folders import Location
from landloom.sources.layered import LayeredTable
from landloom.streaming.running import StreamJob


def start_revisions_near_surveys(
    job: StreamJob,
    revisions_df: DataFrame,
    updates_df: DataFrame,
    lookups: Lookups,
    tolerance: timedelta = timedelta(days=1),
) -> list[StreamingQuery]:
    """Start queries that maintain the ``counts`` table, with one row per subregion that has a revision.

    ``near_revisions`` counts revisions within ``tolerance`` of a resurvey in the same subregion, and
    ``near_updates`` counts resurveys within ``tolerance`` of a revision. Messages are deduplicated,
    and late or out-of-order arrival does not affect the result. Revisions that are invalid or match
    no known subregion are appended to the ``unused`` directory with a rejection reason.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    if tolerance_micros < 1:
        raise ValueError("the reach must be a positive length of time")
    if not Location(job.spark, f"{job.output}/_reach").keeps_text(
        str(tolerance_micros)
    ):
        raise ValueError(f"{job.output} was begun with another reach; use a new output")
    messages_table = LayeredTable(
        job.spark, f"{job.output}/messages", _deduplicate_and_sort_by_time
    )
    buckets_table = LayeredTable(
        job.spark,
        f"{job.output}/slots",
        lambda df: newest(df, TIME_BUCKET_KEY, ["batch_id"]),
    )
    counts_table = job.table("counts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.has_batch(batch_id):
            return
        batch_df = checkpoint_dataframe(batch_df)
        messages_table.upsert(batch_df, batch_id)

        # A message affects counts in adjacent buckets, and recounting those needs their neighbours too.
        nearby_buckets = Dimension.measure(
            batch_df.select(*TIME_BUCKET_KEY, explode_bucket_offsets(2))
            .groupBy(*SUBREGION, expr("slot + offset AS slot"))
            .agg(expr("min(abs(offset)) <= 1 AS may_change"))
        )
        bucket_ids = [
            row.slot for row in nearby_buckets.rows.select("slot").distinct().collect()
        ]

        def filter_to_nearby_buckets(df: DataFrame) -> DataFrame:
            return nearby_buckets.join_onto(
                df.filter(col("slot").isin(bucket_ids)), TIME_BUCKET_KEY, "semi"
            )

        recounted_df = count_nearby_messages(
            checkpoint_dataframe(messages_table.read(filter_to_nearby_buckets)),
            tolerance_micros,
        )
        changed_df = (
            nearby_buckets.join_onto(recounted_df, TIME_BUCKET_KEY)
            .filter("may_change")
            .drop("may_change")
        )
        buckets_table.upsert(
            changed_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        totals_df = (
            buckets_table.read()
            .groupBy(*SUBREGION)
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )
        counts_table.replace(totals_df.filter("revision_count > 0"), batch_id=batch_id)

    resolved_df = resolve_revision_subregions(revisions_df, lookups)
    return [
        job.each_batch(
            union_feeds(resolved_df, updates_df, tolerance_micros),
            "counts",
            process_batch,
        ),
        job.append_to_folder(resolved_df.filter("reason IS NOT NULL"), "unused"),
    ]


def _deduplicate_and_sort_by_time(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and sort each partition by time bucket to enable data skipping on read."""
    return messages.distinct().sortWithinPartitions("slot")
