"""Assemble CSV records from numbered lines, handling multiline fields and malformed input.

In a sequential parse, a record ends at the first line break outside quotes. A record is rejected
if it has a stray or unclosed quote, or if its field count differs from the header's. It is then
truncated to its first line, and parsing resumes on the next. This module produces the same result
without reading any file sequentially:

1. Parse every line containing a quote twice: as the start of a record and as the continuation of
   an open quoted field. A line that cannot leave such a field open is a *stop*.
2. A span whose first line opens a field can only end at the next stop. Use running sums to find
   that stop and count the fields in between.
3. Keep the longest valid span ending at each stop, unless its first line belongs to the previous
   span. Only the lines of the selected spans are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.running import with_running_maxima, with_running_sums
from landloom.distributed.staging import staged
from landloom.functions.csv_text import (
    field_text,
    split_raw_fields,
    strip_carriage_return,
)
from landloom.operators.deliveries import LAYOUTS, LINE_KEY

HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per non-empty record in ``lines`` (``file_name``, ``line_no``, ``line_text``).

    A record has the ``line_no`` of its first line, its ``line_count``, and its ``record_text``
    without the trailing carriage return. Its ``status`` is header, accepted or rejected, and
    rejected records have a ``reason``. If the header is rejected, so is every line of the file.
    """
    text = strip_carriage_return(col("line_text"))
    spans = staged(_find_closed_spans(lines))
    headers = Dimension.measure(
        lines.filter(text != "")
        .groupBy("file_name")
        .agg(F.min(struct("line_no", "line_text")).alias("first"))
        .select("file_name", "first.*")
        .join(spans, list(LINE_KEY), "left")
        .select(
            "file_name",
            col("line_no").alias("header_no"),
            coalesce("fields", _field_count(text)).alias("width"),
        )
    )
    valid_spans = headers.join_onto(spans, ["file_name"]).filter("fields = width")
    span_line_no = explode(sequence("first_no", "last_no")).alias("line_no")
    span_lines = _resolve_overlapping_spans(valid_spans).select(
        "file_name", "first_no", span_line_no
    )
    lines_with_spans = join_dimension(lines, span_lines, LINE_KEY, "left")

    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_records = (
        lines_with_spans.filter("first_no IS NOT NULL")
        .groupBy("file_name", "first_no")
        .agg(
            array_join(sorted_lines, "\n").alias("line_text"),
            count("*").alias("line_count"),
        )
        .withColumnRenamed("first_no", "line_no")
    )
    single_line_records = lines_with_spans.filter("first_no IS NULL").selectExpr(
        *LINE_KEY, "line_text", "1L AS line_count"
    )
    field_count = col("fields")
    is_header = col("line_no") == col("header_no")
    reason = (
        when(col("width").isNull() & ~is_header, "rejected_header")
        .when(field_count.isNull(), "bad_quotes")
        .when(field_count != col("width"), "wrong_field_count")
    )
    return (
        headers.join_onto(
            single_line_records.unionByName(multiline_records).filter(text != ""),
            ["file_name"],
        )
        .withColumn("fields", _field_count(text))
        .select(
            *LINE_KEY,
            "line_count",
            text.alias("record_text"),
            when(reason.isNotNull(), REJECTED)
            .when(is_header, HEADER)
            .otherwise(ACCEPTED)
            .alias("status"),
            reason.alias("reason"),
        )
    )


def to_delivered_lines(records: DataFrame) -> DataFrame:
    """Convert records to the delivery jobs' input format: one line each, with a ``file_kind``.

    The kind is inferred from the layout with the highest fraction of its required columns in the
    header. The header becomes line 1 even if empty lines preceded it.
    """
    header_names = transform(split_raw_fields(col("first.record_text")), field_text)

    def score_layout(rank: int, kind: str, required_cols: list[str]) -> Column:
        match_ratio = size(array_intersect(header_names, lit(required_cols))) / len(
            required_cols
        )
        return struct(
            match_ratio.alias("named"),
            lit(-rank).alias("rank"),
            lit(kind).alias("kind"),
        )

    layout_scores = (
        score_layout(i, layout.kind, layout.required_titles)
        for i, layout in enumerate(LAYOUTS)
    )
    files = (
        records.groupBy("file_name")
        .agg(F.min(struct("line_no", "record_text")).alias("first"))
        .select(
            "file_name",
            col("first.line_no").alias("header_no"),
            greatest(*layout_scores)["kind"].alias("file_kind"),
        )
    )
    text = col("record_text")
    return join_dimension(records, files, ["file_name"]).select(
        "file_name",
        expr("if(line_no = header_no, 1, line_no) AS line_no"),
        "file_kind",
        # Downstream jobs strip one trailing carriage return, so double it to preserve it.
        when(text.endswith("\r"), concat(text, lit("\r")))
        .otherwise(text)
        .alias("line_text"),
    )


def _field_count(text: Column) -> Column:
    """Return the field count, or null if the text is not one complete, correctly quoted record."""
    return array_size(split_raw_fields(text))


def _find_closed_spans(lines: DataFrame) -> DataFrame:
    """Find lines that open a quoted field closed by the next ``stop``, at line ``last_no``."""
    text = strip_carriage_return(col("line_text"))
    quote = lit('"')
    quoted_lines = staged(
        lines.filter(col("line_text").contains('"')).select(
            *LINE_KEY,
            _field_count(concat(text, quote)).alias("opens_after"),
            _field_count(concat(quote, text, quote)).alias("continues_over"),
            _field_count(concat(quote, text)).alias("closes_over"),
        )
    )
    candidate_files = (
        quoted_lines.filter("opens_after IS NOT NULL").select("file_name").distinct()
    )
    is_stop = col("continues_over").isNull()
    running_counts = with_running_sums(
        join_dimension(quoted_lines, candidate_files, ["file_name"], "semi").withColumn(
            "is_stop", is_stop
        ),
        "file_name",
        "line_no",
        stops=is_stop.cast("int"),
        commas=zeroifnull(col("continues_over") - 1),
    )
    span_ends = running_counts.filter("closes_over IS NOT NULL").selectExpr(
        "file_name",
        "stops AS stop",
        "line_no AS last_no",
        "commas + closes_over - 1 AS all_commas",
    )
    span_starts = running_counts.filter("opens_after IS NOT NULL").withColumn(
        "stop", col("stops") + 1
    )
    return join_dimension(span_starts, span_ends, ["file_name", "stop"]).selectExpr(
        *LINE_KEY,
        "is_stop",
        "stop",
        "last_no",
        "opens_after + all_commas - commas AS fields",
    )


def _resolve_overlapping_spans(valid_spans: DataFrame) -> DataFrame:
    """Select the spans (``first_no`` to ``last_no``) that a sequential parser would produce.

    A span that starts on a stop is discarded if a record ends there. A stop is therefore guaranteed
    to end a record if one of its spans starts on a non-stop line, or if no span ends at the
    previous stop. From each such anchor, consecutive stops are alternately selected and skipped.
    """
    stops = staged(
        valid_spans.groupBy("file_name", "stop", "last_no").agg(
            F.min("line_no").alias("earliest_no"),
            F.min(when(~col("is_stop"), col("line_no"))).alias("safe_no"),
        )
    )
    successors = stops.selectExpr("file_name", "stop + 1 AS stop", "true AS follows")
    is_anchor = col("safe_no").isNotNull() | col("follows").isNull()
    flagged_stops = staged(stops.join(successors, ["file_name", "stop"], "left"))
    selected_stops = staged(
        with_running_maxima(
            flagged_stops, "file_name", "stop", sure=when(is_anchor, col("stop"))
        )
        .filter("(stop - sure) % 2 = 0")
        .drop("follows")
    )
    selected_successors = selected_stops.selectExpr(
        "file_name", "stop + 1 AS stop", "true AS follows"
    )
    return selected_stops.join(
        selected_successors, ["file_name", "stop"], "left"
    ).selectExpr(
        "file_name", "if(follows, safe_no, earliest_no) AS first_no", "last_no"
    )
