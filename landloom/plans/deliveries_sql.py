"""DuckDB SQL equivalents of the queries on delivered files."""

from collections.abc import Mapping, Sequence

from landloom.plans.extraction_sql import EXTRACT_LAND

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_PARSED_LINES = f"""(
    SELECT file_name, file_kind, line_no, body,
        CASE WHEN regexp_full_match(body, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"')
                        ELSE left(field, -1) END, '')
            FOR field IN regexp_extract_all(body || ',', '{_FIELD_PATTERN},')
        ] END AS fields
    FROM (SELECT *, regexp_replace(line_text, '\\r$', '') AS body FROM inbox_lines)
)"""


def _field_text_sql(header_sql: str) -> str:
    return f"fields[list_position(titles, {header_sql})]"


def _value(header_sql: str, data_type: str) -> str:
    text_sql = _field_text_sql(header_sql)
    number_sql = f"try_cast({text_sql} AS DOUBLE)"
    if data_type != "DOUBLE":
        decimal_sql = f"try_cast({text_sql} AS DECIMAL(38, 18))"
        number_sql = f"CASE WHEN {decimal_sql} % 1 = 0 THEN try_cast({decimal_sql} AS {data_type}) END"
    return f"(CASE WHEN regexp_full_match({text_sql}, '{_NUMBER_PATTERN}') THEN {number_sql} END)"


def _is_unparseable_sql(header_sql: str, data_type: str) -> str:
    has_value_sql = f"coalesce({_field_text_sql(header_sql)} NOT IN ('NA', 'NaN', 'nan', 'null'), false)"
    return f"({has_value_sql} AND {_value(header_sql, data_type)} IS NULL)"


def _validated_lines_sql(
    file_kind: str,
    required_columns: Sequence[str],
    numeric_columns: Mapping[str, str],
    wide: bool,
) -> str:
    """Build SQL for each ``file_kind`` line and its ``outcome``, null for header and empty lines."""
    checks = [
        _is_unparseable_sql(repr(name), data_type)
        for name, data_type in numeric_columns.items()
    ]
    if wide:
        checks.append(
            f"list_contains([{_is_unparseable_sql('t', 'DOUBLE')} FOR t IN year_titles], true)"
        )
    return f"""(
        SELECT l.*, titles,
            list_distinct([t FOR t IN titles IF regexp_full_match(t, '[0-9]{{4}}')]) AS year_titles,
            coalesce(array_to_string(
                [t FOR t IN {sorted(required_columns)} IF list_position(titles, t) IS NULL], ','
            ), '') AS missing_columns,
            CASE WHEN line_no = 1 OR body = '' THEN NULL
                 WHEN missing_columns != '' THEN 'missing_columns'
                 WHEN len(fields) IS DISTINCT FROM len(titles) THEN 'bad_shape'
                 WHEN {" OR ".join(checks)} THEN 'bad_number' ELSE 'accepted' END AS outcome
        FROM {_PARSED_LINES} l LEFT JOIN (
            SELECT file_name, file_kind, fields AS titles FROM {_PARSED_LINES} WHERE line_no = 1
        ) USING (file_name, file_kind)
        WHERE file_kind = '{file_kind}'
    )"""


_ALLOCATION_LINES = _validated_lines_sql(
    "allocation",
    ["region", "land-allocation", "Year", "value"],
    {"Year": "INTEGER", "value": "DOUBLE"},
    wide=False,
)
_OBSERVED_LINES = _validated_lines_sql(
    "observed",
    ["region_id", "basin_id", "snow", "sparse"],
    {"region_id": "BIGINT", "basin_id": "BIGINT", "snow": "DOUBLE", "sparse": "DOUBLE"},
    wide=False,
)
_PROJECTED_LINES = _validated_lines_sql(
    "projected",
    ["region_id", "metric_id", "landclass"],
    {"region_id": "BIGINT", "metric_id": "BIGINT"},
    wide=True,
)

LOAD_ALLOCATION_FILES = f"""
    SELECT file_name, line_no, {_field_text_sql("'scenario'")} AS scenario, {_field_text_sql("'region'")} AS region,
        {_field_text_sql("'land-allocation'")} AS land_allocation, {_value("'Year'", "INTEGER")} AS year,
        {_value("'value'", "DOUBLE")} AS value, {_field_text_sql("'Units'")} AS units
    FROM {_ALLOCATION_LINES} WHERE outcome = 'accepted'
"""

LOAD_OBSERVED_FILES = f"""
    SELECT file_name, line_no,
        {_value("'region_id'", "BIGINT")} AS region_id,
        {_value("'basin_id'", "BIGINT")} AS basin_id,
        {_value("'snow'", "DOUBLE")} AS snow, {_value("'sparse'", "DOUBLE")} AS sparse
    FROM {_OBSERVED_LINES} WHERE outcome = 'accepted'
"""

LOAD_PROJECTED_FILES = f"""
    SELECT file_name, line_no,
        {_field_text_sql("'region_name'")} AS region_name, {_field_text_sql("'glu_name'")} AS glu_name,
        {_value("'region_id'", "BIGINT")} AS region_id,
        {_value("'metric_id'", "BIGINT")} AS metric_id, {_field_text_sql("'landclass'")} AS landclass,
        CAST(year_title AS INTEGER) AS year, {_value("year_title", "DOUBLE")} AS area
    FROM (
        SELECT *, unnest(year_titles) AS year_title
        FROM {_PROJECTED_LINES} WHERE outcome = 'accepted'
    )
"""

DELIVERED_FILE_REPORT = " UNION ALL ".join(
    f"""SELECT file_name, file_kind, missing_columns, count(outcome) AS data_lines,
            count(*) FILTER (outcome = 'bad_shape') AS bad_shape_lines,
            count(*) FILTER (outcome = 'bad_number') AS bad_number_lines,
            count(*) FILTER (outcome = 'accepted') AS accepted_lines
        FROM {lines} GROUP BY ALL"""
    for lines in (_ALLOCATION_LINES, _OBSERVED_LINES, _PROJECTED_LINES)
)

EXTRACT_DELIVERED_FILES = (
    f"WITH allocations AS ({LOAD_ALLOCATION_FILES}) {EXTRACT_LAND}"
)

SPLIT_DELIVERED_FILES = f"""
    WITH sums AS (
        SELECT region_id, basin_id AS metric_id,
            coalesce(sum(snow), 0) AS snow, coalesce(sum(sparse), 0) AS sparse
        FROM ({LOAD_OBSERVED_FILES}) GROUP BY ALL
    ), fanned AS (
        SELECT *, unnest(CASE WHEN landclass = 'RockIceDesert' THEN ['snow', 'sparse']
                              ELSE [NULL] END) AS cover_class
        FROM ({LOAD_PROJECTED_FILES})
    )
    SELECT file_name, line_no, region_id, metric_id, coalesce(cover_class, landclass) AS landclass,
        year,
        area * CASE WHEN cover_class IS NULL THEN 1 WHEN snow + sparse = 0 THEN 0
                    WHEN cover_class = 'snow' THEN snow / (snow + sparse)
                    ELSE sparse / (snow + sparse) END AS area
    FROM fanned LEFT JOIN sums USING (region_id, metric_id)
"""
