"""Load corpus tables from a data directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from landloom.sources.tables import table_path


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with all its columns. Each operator validates its own required columns."""
    return spark.read.parquet(table_path(data_dir, table_name))
