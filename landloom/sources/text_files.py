"""Read directories of text files as numbered lines."""

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    parse_url,
    replace,
    substr,
    url_decode,
)

from landloom.distributed.joins import join_dimension
from landloom.distributed.staging import staged
from landloom.sources.folders import Location

_SPLIT_KEY = ("path", "split_start")

# File names that Spark's readers skip, and the subset that never contains input data.
_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"
_IGNORABLE_FILE_PATTERN = re.compile(r"/(_SUCCESS|_COMPLETE|\.DS_Store|\.[^/]*\.crc)$")
_PARTITION_DIR_PATTERN = re.compile(r"/_[^/]*=[^/]*$")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files as ``file_name`` (relative to ``input_dir``), 1-based ``line_no`` and ``line_text``.

    Only a line feed ends a line. Large files are read in parallel splits, whose local line numbers
    are offset by the line counts of the preceding splits. A byte order mark is dropped. Spark skips
    files and directories whose names start with a dot or an underscore, so these raise an error,
    except for marker files, checksums and partition directories.
    """
    root = Location(spark, input_dir)
    if root.is_file() or not root.exists():
        raise ValueError(f"{root.path} is not a folder")
    hidden_paths = (
        path
        for path in root.find(_HIDDEN_FILES_GLOB)
        if not _PARTITION_DIR_PATTERN.search(path)
    )
    if skipped_paths := [
        path for path in hidden_paths if not _IGNORABLE_FILE_PATTERN.search(path)
    ]:
        raise ValueError(
            f"these would not be read; rename or move them: {', '.join(skipped_paths)}"
        )
    lines_df = staged(
        spark.read.text(root.path, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("path").orderBy("split_start")
    line_offset = (
        F.sum("count").over(cumulative_window) - col("count") - col("first_serial") + 1
    )
    # Escape literal plus signs in the path, which url_decode would otherwise turn into spaces.
    encoded_path = replace(parse_url("path", lit("PATH")), lit("+"), lit("%2B"))
    prefix = unquote(urlsplit(root.uri()).path).rstrip("/") + "/"
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(count("*").alias("count"), F.min("serial").alias("first_serial"))
        .select(
            *_SPLIT_KEY,
            substr(url_decode(encoded_path), lit(len(prefix) + 1)).alias("file_name"),
            line_offset.alias("shift"),
        )
    )
    joined_df = join_dimension(lines_df, splits_df, _SPLIT_KEY)
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line_text")
