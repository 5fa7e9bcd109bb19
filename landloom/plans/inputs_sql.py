"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable, Sequence

from landloom.schema import COVER_CLASSES, MODEL_YEARS


def literal_list_sql(values: Iterable[object]) -> str:
    return ", ".join(map(repr, values))


def nan_to_null_sql(column: str) -> str:
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def zero_if_missing_sql(column: str) -> str:
    return f"coalesce({nan_to_null_sql(column)}, 0)"


def area_sum_sql(column: str) -> str:
    return f"sum({zero_if_missing_sql(column)})"


def year_columns_sql(template: str, years: Iterable[int] = MODEL_YEARS) -> str:
    """Build one column expression per year from a template with ``@`` as the year placeholder."""
    return ", ".join(
        f'{template.replace("@", str(year))} AS "{year}"' for year in years
    )


def dedupe_lookup_sql(table: str, name_column: str, id_column: str) -> str:
    return f"""(
        SELECT {name_column}, {id_column} FROM {table} WHERE {name_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {name_column} ORDER BY line_no DESC) = 1
    )"""


def cell_classes_sql(table: str = "observed_cover") -> str:
    """Build a subquery of class index and area ``km2`` (NaN as null) per cell and class."""
    return "({})".format(
        " UNION ALL ".join(
            f"SELECT *, '{name}' AS cover_class, {index} AS class_no, {nan_to_null_sql(name)} AS km2"
            f" FROM {table}"
            for index, name in enumerate(COVER_CLASSES)
        )
    )


def shares(classes: Sequence[str], table: str = "observed_cover") -> str:
    """Build a subquery of each class's ``share`` of the ``total`` per metric and subregion.

    The total includes only the given classes.
    """
    return f"""(
        SELECT *, CASE WHEN total = 0 THEN 0 ELSE km2 / total END AS share
        FROM (
            SELECT *, sum(km2) OVER (PARTITION BY metric, region_id, metric_id) AS total
            FROM {subregion_classes_sql(table)} WHERE cover_class IN ({literal_list_sql(classes)})
        )
    )"""


def subregion_classes_sql(table: str = "observed_cover") -> str:
    """Build a subquery of cell count and total area ``km2`` per metric, subregion and class."""
    return "({})".format(
        " UNION ALL ".join(
            f"""SELECT '{metric}' AS metric, region_id, {metric} AS metric_id, cover_class,
                    count(*) AS cell_count, coalesce(sum(km2), 0) AS km2
                FROM {cell_classes_sql(table)} WHERE region_id IS NOT NULL AND {metric} IS NOT NULL
                GROUP BY region_id, {metric}, cover_class"""
            for metric in ("basin_id", "aez_id")
        )
    )


YEARS = literal_list_sql(MODEL_YEARS)
REGION_IDS = dedupe_lookup_sql("region_lookup", "region_name", "region_id")
BASIN_IDS = dedupe_lookup_sql("basin_lookup", "glu_name", "basin_id")

DECODED_ALLOCATIONS = """(
    SELECT *, base_class || water_use AS landclass FROM (
        SELECT *,
            CASE WHEN glu_name IS NULL THEN NULL
                 WHEN compound THEN tokens[1] || '_' || tokens[2] ELSE tokens[1] END AS base_class,
            CASE WHEN glu_name IS NULL THEN NULL
                 WHEN list_contains(tokens, 'IRR') THEN '_IRR'
                 WHEN list_contains(tokens, 'RFD') THEN '_RFD' ELSE '' END AS water_use
        FROM (
            SELECT *, string_split(land_allocation, '_') AS tokens,
                tokens[2] IN ('Tuber', 'grass', 'tree') AS compound,
                CASE WHEN compound THEN tokens[3] ELSE tokens[2] END AS glu_name
            FROM allocations
        )
    )
)"""

ALLOCATIONS_WITH_IDS = f"""(
    SELECT d.*, r.region_id, b.basin_id AS metric_id
    FROM {DECODED_ALLOCATIONS} d
    LEFT JOIN {REGION_IDS} r ON r.region_name = d.region
    LEFT JOIN {BASIN_IDS} b ON b.glu_name = d.glu_name
)"""

MAPPED_ALLOCATIONS = f"""(
    SELECT *, region AS region_name FROM {ALLOCATIONS_WITH_IDS}
    WHERE region_id IS NOT NULL AND metric_id IS NOT NULL
)"""

FILTERED_ALLOCATIONS = f"""(
    SELECT *, {zero_if_missing_sql("value")} / CASE WHEN units = 'km2' THEN 1000 ELSE 1 END AS converted
    FROM {MAPPED_ALLOCATIONS} WHERE year IN ({YEARS})
)"""

CLASS_AREAS = f"""(
    SELECT scenario, region_id, metric_id, landclass, year,
        sum(converted) AS area, count(*) AS row_count
    FROM {FILTERED_ALLOCATIONS} GROUP BY ALL
)"""

COVER_AREAS = f"(SELECT * FROM {CLASS_AREAS} JOIN class_map USING (landclass))"

PROJECTED_AREAS = f"""(
    SELECT row_id, scenario, metric, region_id, metric_id, landclass, unnest([{YEARS}]) AS year,
        unnest([{", ".join(nan_to_null_sql(f"y{year}") for year in MODEL_YEARS)}]) AS area
    FROM projected_land
)"""
