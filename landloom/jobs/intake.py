"""Ingestion jobs for a folder of CSV files of any size, each with its own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landloom.jobs.deliveries import DeliveryTable, report_deliveries, split_deliveries
from landloom.operators.deliveries import LAYOUTS, LINE_KEY
from landloom.operators.records import to_delivered_lines, assemble_records
from landloom.sources.outputs import write_table
from landloom.sources.stored import StoredTable
from landloom.sources.text_files import read_lines

FILE_KINDS = {layout.kind: layout for layout in LAYOUTS}


def ingest_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest a folder of CSV files, preserving quoted line breaks and accounting for every line.

    Overwrites the stored table ``<output>/records`` and returns its records. Rejected lines are
    also written to ``<output>/rejected`` with the reason.
    """
    table = StoredTable(spark, f"{output}/records")
    table.replace(assemble_records(read_lines(spark, folder)))
    rejected = table.read().filter("reason IS NOT NULL")
    line_text = col("record_text").alias("line_text")
    write_table(rejected.select(*LINE_KEY, line_text, "reason"), f"{output}/rejected")
    return table.read().drop("reason")


def read_ingested_lines(spark: SparkSession, ingested: str) -> DataFrame:
    """Read the records ``ingest_folder`` stored at ``ingested`` as input for the delivery jobs."""
    return to_delivered_lines(StoredTable(spark, f"{ingested}/records").read())


def report_ingested(spark: SparkSession, ingested: str) -> DataFrame:
    """Report missing columns and rejected line counts for each ingested file."""
    return report_deliveries(read_ingested_lines(spark, ingested))


def load_ingested(
    spark: SparkSession, ingested: str, kind: str, output: str
) -> DataFrame:
    """Load the ingested files of one kind into a typed table, skipping those already loaded.

    Writes to ``<output>/<kind>`` and returns its accepted rows, ready for an extraction or a split.
    """
    table = DeliveryTable(spark, f"{output}/{kind}", FILE_KINDS[kind])
    table.load(read_ingested_lines(spark, ingested))
    return table.accepted()


def split_ingested(
    spark: SparkSession,
    ingested: str,
    target: str,
    classes: Sequence[str],
    output: str,
    metric: str = "basin_id",
) -> DataFrame:
    """Split every ingested projected file by the shares of the ingested observed files."""
    return split_deliveries(
        read_ingested_lines(spark, ingested), target, classes, output, metric
    )
