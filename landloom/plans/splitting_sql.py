"""DuckDB SQL equivalents of the share and split queries."""

from collections.abc import Sequence

from landloom.plans.extraction_sql import (
    EXTRACT_LAND,
    EXTRACT_LAND_PER_RUN,
    PROJECTED_KEYS,
)
from landloom.plans.inputs_sql import (
    nan_to_null_sql,
    literal_list_sql,
    year_columns_sql,
    shares,
    subregion_classes_sql,
)
from landloom.schema import COVER_CLASSES

ROW_COLUMNS = "row_id, scenario, metric, region_name, glu_name, region_id, metric_id"


def fractions(classes: Sequence[str], metric: str, key_name: str) -> str:
    columns = (
        f"max(share) FILTER (cover_class = '{name}') AS frac_{name}" for name in classes
    )
    return f"""
        SELECT region_id, metric_id, region_id || '_' || metric_id AS {key_name},
            {", ".join(columns)}
        FROM {shares(classes)} WHERE metric = '{metric}' GROUP BY region_id, metric_id
    """


def fan_out_sql(projected_table: str, target_class: str, classes: Sequence[str]) -> str:
    """Build SQL that explodes rows by ``cover_class`` (null if unsplit) with an area ``factor``."""
    return f"""(
        SELECT p.*, CASE WHEN cover_class IS NULL THEN 1 ELSE share END AS factor
        FROM (
            SELECT *, unnest(CASE WHEN landclass = '{target_class}' THEN [{literal_list_sql(classes)}]
                                  ELSE [NULL] END) AS cover_class
            FROM {projected_table}
        ) p LEFT JOIN {shares(classes)} USING (metric, region_id, metric_id, cover_class)
    )"""


def split_columns_sql(last_scaled_year: int = 2100) -> str:
    area_expr = f"{nan_to_null_sql('y@')} * CASE WHEN @ <= {last_scaled_year} THEN factor ELSE 1 END"
    return f"{ROW_COLUMNS}, coalesce(cover_class, landclass) AS landclass, {year_columns_sql(area_expr)}, note"


BARREN_ROWS = fan_out_sql("projected_land", "RockIceDesert", ["snow", "sparse"])
BLOCK_ORDER = "CASE cover_class WHEN 'sparse' THEN 1 WHEN 'snow' THEN 2 ELSE 3 END"

OBSERVED_FRACTIONS_BASIN = fractions(["snow", "sparse"], "basin_id", "reg_basin")

OBSERVED_FRACTIONS_AEZ = fractions(["grass", "shrub", "sparse"], "aez_id", "reg_aez")

SPLIT_LANDCLASS_BASIN = (
    f"SELECT {split_columns_sql()} FROM {BARREN_ROWS} WHERE metric = 'basin_id'"
)

SPLIT_LANDCLASS_AEZ = f"""
    SELECT {split_columns_sql(2050)}
    FROM {fan_out_sql("projected_land", "Rangeland", ["grass", "shrub", "sparse"])}
    WHERE metric = 'aez_id'
"""

_EXTRACTED = f"(SELECT *, 'basin_id' AS metric FROM ({EXTRACT_LAND}))"

EXTRACT_THEN_SPLIT = f"""
    SELECT line_no, region_name, glu_name, region_id, metric_id,
        coalesce(cover_class, landclass) AS landclass, {year_columns_sql('"@" * factor')}
    FROM (
        SELECT *, row_number() OVER (ORDER BY {BLOCK_ORDER}, {PROJECTED_KEYS}) AS line_no
        FROM {fan_out_sql(_EXTRACTED, "RockIceDesert", ["snow", "sparse"])}
    )
"""

_EXTRACTED_PER_RUN = f"(SELECT *, 'basin_id' AS metric FROM ({EXTRACT_LAND_PER_RUN}))"

SPLIT_LANDCLASS_PER_RUN = f"""
    SELECT scenario, region_name, glu_name, region_id, metric_id,
        coalesce(cover_class, landclass) AS landclass, {year_columns_sql('"@" * factor')}
    FROM {fan_out_sql(_EXTRACTED_PER_RUN, "RockIceDesert", ["snow", "sparse"])}
"""

SPLIT_BY_RULES = f"""
    WITH rules AS (
        SELECT DISTINCT target_landclass AS landclass, cover_class FROM split_rules
        WHERE cover_class IN ({literal_list_sql(COVER_CLASSES)})
    ), parts AS (
        SELECT *, sum(km2) OVER (PARTITION BY landclass, metric, region_id, metric_id) AS total
        FROM {subregion_classes_sql()} JOIN rules USING (cover_class)
    )
    SELECT {split_columns_sql()} FROM (
        SELECT *,
            CASE WHEN cover_class IS NULL THEN 1
                 WHEN total = 0 THEN 0 ELSE km2 / total END AS factor
        FROM projected_land LEFT JOIN rules USING (landclass)
        LEFT JOIN parts USING (landclass, cover_class, metric, region_id, metric_id)
    )
"""

SPLIT_CONSERVING_AREA = f"""
    WITH cells AS (
        SELECT region_id, basin_id AS metric_id,
            greatest({nan_to_null_sql("snow")}, 0) AS snow, greatest({nan_to_null_sql("sparse")}, 0) AS sparse
        FROM observed_cover
    ), by_subregion AS (
        SELECT region_id, metric_id, sum(snow) / sum(snow + sparse) AS in_subregion
        FROM cells WHERE snow + sparse > 0 GROUP BY ALL
    ), by_region AS (
        SELECT region_id, sum(snow) / sum(snow + sparse) AS in_region
        FROM cells WHERE snow + sparse > 0 GROUP BY ALL
    ), targets AS (
        SELECT * EXCLUDE (landclass), unnest(['snow', 'sparse']) AS landclass,
            (SELECT sum(snow) / sum(snow + sparse) FROM cells WHERE snow + sparse > 0) AS in_world
        FROM projected_land p
        LEFT JOIN by_subregion USING (region_id, metric_id) LEFT JOIN by_region USING (region_id)
        WHERE metric = 'basin_id' AND p.landclass = 'RockIceDesert'
    )
    SELECT row_id, scenario, region_id, metric_id, landclass,
        CASE WHEN in_subregion IS NOT NULL THEN 'subregion' WHEN in_region IS NOT NULL THEN 'region'
             WHEN in_world IS NOT NULL THEN 'world' ELSE 'even' END AS share_source,
        CASE landclass WHEN 'snow' THEN snow_share ELSE 1 - snow_share END AS share,
        {year_columns_sql(nan_to_null_sql("y@") + " * share")}
    FROM (SELECT *, coalesce(in_subregion, in_region, in_world, 0.5) AS snow_share FROM targets)
"""
