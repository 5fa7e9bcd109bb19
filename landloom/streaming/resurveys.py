"""Streaming jobs that process cell resurvey updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    lit,
    shiftright,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from landloom.distributed.joins import Dimension
from landloom.operators.extraction import drop_unmapped
from landloom.operators.provenance import fingerprint
from landloom.operators.resurveys import latest_updates
from landloom.operators.revisions import newest
from landloom.operators.shares import validate_classes, class_fractions, class_sums
from landloom.schema import SUBREGION, quoted
from landloom.sources.layered import LayeredTable
from landloom.streaming.running import StreamJob, deduplicate_stream

_DAY_MICROS = 86_400_000_000

# Neighbouring cells have close ids and are resurveyed together, so they are pre-aggregated by
# strip (a contiguous range of cell ids).
_STRIP_BITS = 10

# Batch id for the initial load of the static cover, which precedes the first micro-batch.
_SEED_BATCH = -1


def start_observed_fractions(
    job: StreamJob,
    updates: DataFrame,
    observed: DataFrame,
    classes: Sequence[str],
    metric: str = "basin_id",
) -> list[StreamingQuery]:
    """Maintain each subregion's cell count and class shares in the ``shares`` table.

    The static cover is snapshotted once; restarting with a different cover raises an error. Each
    batch upserts its cells and recomputes the sums of the affected cell id ranges (strips). Values
    are never subtracted, so rounding errors cannot accumulate and zero totals are exactly zero.
    """
    validate_classes(classes)
    area_columns = list(map(quoted, classes))
    cell_columns = [
        "cell_id",
        "region_id",
        col(metric).alias("metric_id"),
        *area_columns,
    ]
    strip = shiftright("cell_id", _STRIP_BITS).alias("strip")
    cover = _snapshot_cover(job, observed.select(strip, *cell_columns))
    resurveyed_table = LayeredTable(
        job.spark, f"{job.output}/resurveyed", latest_updates
    )
    totals_table = LayeredTable(
        job.spark,
        f"{job.output}/totals",
        lambda df: newest(df, ["strip"], ["batch_id"]),
    )
    shares_table = job.table("shares")

    def update_aggregates(cells: DataFrame, batch_id: int) -> None:
        # Include unmapped cells, so a strip that loses its last mapped cell is still overwritten.
        strip_sums = (
            cells.groupBy("strip", *SUBREGION)
            .agg(count("*").alias("cell_count"), *class_sums(classes))
            .groupBy("strip")
            .agg(
                collect_list(struct(*SUBREGION, "cell_count", *area_columns)).alias(
                    "sums"
                )
            )
        )
        totals_table.upsert(
            strip_sums.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        if not shares_table.has_batch(batch_id):
            shares_df = (
                drop_unmapped(totals_table.read().select(inline("sums")))
                .groupBy(*SUBREGION)
                .agg(F.sum("cell_count").alias("cell_count"), *class_sums(classes))
                .select(*SUBREGION, "cell_count", *class_fractions(classes))
            )
            shares_table.replace(shares_df, batch_id=batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        resurveyed_table.upsert(batch_df, batch_id)
        affected_strips = Dimension.measure(batch_df.select("strip").distinct())
        min_strip, max_strip = affected_strips.rows.agg(
            F.min("strip"), F.max("strip")
        ).first()

        def filter_affected(cells: DataFrame) -> DataFrame:
            in_range_df = cells.filter(
                col("strip").between(lit(min_strip), lit(max_strip))
            )
            return affected_strips.join_onto(in_range_df, ["strip"], "semi")

        updated_df = resurveyed_table.read(filter_affected).drop(
            "observed_at", "update_id"
        )
        update_aggregates(
            filter_affected(cover)
            .join(updated_df, "cell_id", "anti")
            .unionByName(updated_df),
            batch_id,
        )

    update_aggregates(cover, _SEED_BATCH)
    stream = updates.select(strip, *cell_columns, "observed_at", "update_id")
    return [job.each_batch(stream, "shares", process_batch)]


def _snapshot_cover(job: StreamJob, cells: DataFrame) -> DataFrame:
    """Get or create the job's snapshot of the static cover, sorted to enable data skipping."""
    table = job.table("cover")
    source_fingerprint = cells.agg(fingerprint(*cells.columns)).first().asDict()
    if not table.exists():
        table.replace(cells.sortWithinPartitions("cell_id"), note=source_fingerprint)
    if table.note() != source_fingerprint:
        raise ValueError(
            f"{job.output} was begun with another observed cover; use a new output"
        )
    return table.read()


def start_daily_progress(job: StreamJob, updates: DataFrame) -> list[StreamingQuery]:
    """Maintain update, cell and late-update counts per UTC day and region in ``progress``.

    An update is late if it is received more than 24 hours after the observation, and still counts
    on the day it was observed. Streaming does not support distinct aggregations, so updates and
    each day's cells are deduplicated first and then counted.
    """
    observed_micros = unix_micros("observed_at")
    received_micros = unix_micros("received_at")
    group_keys = ["survey_day", "region_id"]
    events = updates.select(
        "update_id",
        "cell_id",
        "region_id",
        date_from_unix_date(floor(observed_micros / _DAY_MICROS).cast("int")).alias(
            "survey_day"
        ),
        (received_micros - observed_micros > _DAY_MICROS).alias("is_late"),
    )
    distinct_updates = deduplicate_stream(
        events.select(*group_keys, "update_id", "is_late"), ["update_id"]
    )
    distinct_cells = deduplicate_stream(
        events.select(*group_keys, "cell_id"), [*group_keys, "cell_id"]
    )
    progress = (
        distinct_updates.unionByName(distinct_cells, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("update_id").alias("update_count"),
            count("cell_id").alias("cell_count"),
            count_if("is_late").alias("late_count"),
        )
    )
    return [job.keep_current(progress, "progress")]
