"""Exact nearest-neighbour search over the runs of each study, without enumerating all pairs.

The distance is the L1 distance over all series and years. By the triangle inequality, the
difference between two runs' distances to a third is a lower bound on their distance to each other.
A run's exact distances to a few *pivot* runs of its study are therefore used as its coordinates.

1. Deduplicate identical runs, pairing each duplicate with the first run of its group.
2. Sort the runs of large studies along a Z-order curve over their coordinates and split them into
   blocks of bounded size. Most studies fit in a single block and need no pivots.
3. Find each run's nearest neighbour within its own block. That distance is its search radius.
4. Use a grid join to find other blocks containing a run that no pivot places outside the radius.
   Prune these candidates using series totals, then compare yearly areas for those that remain.

The search is not capped: a block or run is pruned only when a lower bound proves that it cannot
beat or tie the best match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.ranking import with_group_row_number
from landloom.distributed.staging import checkpoint_dataframe
from landloom.functions.distances import ROUNDING_TOLERANCE, nearest_residents
from landloom.functions.years import sum_over_years, get_year_column_names, get_years
from landloom.operators.ensemble import SUBREGION_CLASS_KEY, with_study

# An axis is the distance to one pivot. All axes are used for pruning; the first few also define
# the Z-order curve and the grid.
_AXES = tuple(f"axis_{i}" for i in range(16))
_GRID_AXES = _AXES[:3]
_CELL = tuple(f"{axis}_cell" for axis in _GRID_AXES)
_CURVE_BITS = 20

# Approximate maximum number of series per block. Larger runs mean fewer runs per block.
_BLOCK_SERIES = 200_000
# With a capacity of at least four runs, an even split never produces a single-run block.
_LEAST_BLOCK_RUNS = 4

_BLOCK = ("study", "block")
_PARTNERS = "scenario string, study string, block bigint, other string, distance double"


def find_nearest_runs(
    series: DataFrame, runs: DataFrame, block_runs: int = 256
) -> DataFrame:
    """Return each run's ``nearest_scenario`` within its study and the ``distance`` to it.

    Single-run studies are omitted. An area missing from either run is treated as 0. Ties are
    broken by the lowest scenario name.
    """
    year_cols = get_year_column_names(get_years(series))
    series = checkpoint_dataframe(with_study(series, runs).fillna(0.0, year_cols))
    study_areas = series.select(
        "study",
        "scenario",
        concat_ws(" ", *SUBREGION_CLASS_KEY).alias("series"),
        array(*year_cols).alias("areas"),
    )
    areas = study_areas.drop("study")
    profiles = checkpoint_dataframe(_build_run_profiles(series))
    run_blocks = _assign_blocks(_dedupe_runs(profiles), study_areas, block_runs)

    residents = areas.join(run_blocks.select("scenario", *_BLOCK), "scenario")
    residents = residents.withColumn("radius", lit(float("inf")))
    local_matches = checkpoint_dataframe(
        residents.groupBy(*_BLOCK).applyInArrow(
            lambda block: nearest_residents(block, block), _PARTNERS
        )
    )
    matches = local_matches.unionByName(
        _pair_duplicate_runs(profiles, run_blocks), allowMissingColumns=True
    )
    multi_block_runs = run_blocks.filter("blocks > 1")
    if not multi_block_runs.isEmpty():
        candidates = _prune_candidate_blocks(
            checkpoint_dataframe(
                _find_candidate_blocks(multi_block_runs, local_matches)
            ),
            areas,
            residents,
        )
        matches = matches.unionByName(_visit(candidates, areas, residents))

    best_match = F.min(struct("distance", "other")).alias("best")
    return (
        matches.groupBy("scenario", "study")
        .agg(best_match)
        .selectExpr(
            "scenario", "study", "best.other AS nearest_scenario", "best.distance"
        )
    )


def _build_run_profiles(series: DataFrame) -> DataFrame:
    """Compute each run's series count, total absolute area and a 128-bit digest of its areas."""
    years = get_years(series)
    size = col("size")
    digests = [
        bit_xor(
            when(
                size != 0,
                xxhash64(
                    lit(seed), *SUBREGION_CLASS_KEY, *get_year_column_names(years)
                ),
            )
        )
        for seed in range(2)
    ]
    return (
        series.withColumn("size", sum_over_years("abs({area})", years))
        .groupBy("study", "scenario")
        .agg(
            count("*").alias("series_count"),
            F.sum(size).alias("size"),
            concat_ws(":", *digests).alias("digest"),
        )
    )


def _dedupe_runs(profiles: DataFrame) -> DataFrame:
    """Deduplicate runs by study and digest, keeping the lowest scenario name."""
    first_run = F.min(struct("scenario", "series_count", "size")).alias("first")
    return (
        profiles.groupBy("study", "digest")
        .agg(first_run)
        .select("study", "digest", "first.*")
    )


def _pair_duplicate_runs(profiles: DataFrame, unique_runs: DataFrame) -> DataFrame:
    """Match each duplicate run with its original at distance 0, in both directions."""
    originals = Dimension.of_stored(
        unique_runs.selectExpr("study", "digest", "scenario AS original")
    )
    symmetric_pairs_sql = (
        "stack(2, scenario, original, original, scenario) AS (scenario, other)"
    )
    return (
        originals.join_onto(profiles, ["study", "digest"])
        .filter("scenario != original")
        .selectExpr("study", symmetric_pairs_sql, "0D AS distance")
    )


def _assign_blocks(runs: DataFrame, areas: DataFrame, block_runs: int) -> DataFrame:
    """Add each run's ``block`` and its study's count of ``blocks``, plus axes if multi-block."""
    capacity = least(floor(_BLOCK_SERIES / F.max("series_count")), lit(block_runs))
    study_stats = runs.groupBy("study").agg(
        ceil(count("*") / greatest(capacity, lit(_LEAST_BLOCK_RUNS))).alias("blocks"),
        count("*").alias("run_count"),
    )
    runs_with_stats = checkpoint_dataframe(join_dimension(runs, study_stats, ["study"]))
    single_block_runs = runs_with_stats.filter("blocks = 1").selectExpr(
        *runs.columns, "blocks", "0L AS block"
    )
    multi_block_runs = runs_with_stats.filter("blocks > 1")
    if multi_block_runs.isEmpty():
        return single_block_runs
    multi_block_runs = checkpoint_dataframe(
        _with_pivot_distances(multi_block_runs, areas)
    )
    runs_with_bounds = join_dimension(
        multi_block_runs,
        multi_block_runs.groupBy("study").agg(*_bounding_box(_GRID_AXES)),
        ["study"],
    )
    ranked = with_group_row_number(
        _with_z_order(runs_with_bounds), ["study"], ["curve", "scenario"], "rank"
    )
    block_sql = "(rank - 1) * blocks DIV run_count AS block"
    assigned_runs = ranked.selectExpr(*runs.columns, *_AXES, "blocks", block_sql)
    return checkpoint_dataframe(
        single_block_runs.unionByName(assigned_runs, allowMissingColumns=True)
    )


def _with_pivot_distances(runs: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each run's distance to every pivot of its study in a single pass over the areas.

    Pivots are sampled by hash so that they follow the distribution of the runs instead of
    favouring outliers such as failed runs. A distance is the sum of both runs' sizes minus their
    overlap in each shared series.
    """
    run_struct = struct("scenario", "size")
    pivot_aggs = (min_by(run_struct, xxhash64(lit(axis), "scenario")) for axis in _AXES)
    study_pivots = Dimension.measure(
        runs.groupBy("study").agg(array(*pivot_aggs).alias("pivots"))
    )
    pivots = study_pivots.rows.select(
        posexplode("pivots.scenario").alias("pivot", "scenario")
    )
    pivot_areas = Dimension.of_stored(pivots).join_onto(areas, ["scenario"])
    pivot_areas = pivot_areas.selectExpr("study", "series", "pivot", "areas AS theirs")

    yearly_overlap_sql = (
        "zip_with(areas, theirs, (a, b) -> abs(a) + abs(b) - abs(a - b))"
    )
    overlap_aggs = (
        expr(f"sum(common) FILTER (WHERE pivot = {i})") for i in range(len(_AXES))
    )
    overlaps = (
        join_dimension(areas, pivot_areas, ["study", "series"])
        .withColumn(
            "common",
            expr(f"aggregate({yearly_overlap_sql}, 0D, (total, part) -> total + part)"),
        )
        .groupBy("scenario")
        .agg(array(*overlap_aggs).alias("common"))
    )
    distance_exprs = (
        f"size + pivots[{i}].size - nvl(common[{i}], 0)" for i in range(len(_AXES))
    )
    joined = study_pivots.join_onto(runs, ["study"]).join(overlaps, "scenario", "left")
    return joined.selectExpr(*runs.columns, *distance_exprs).toDF(*runs.columns, *_AXES)


def _with_z_order(runs: DataFrame) -> DataFrame:
    """Add ``curve``, each run's Z-order index within its study's bounding box."""
    quantized_axes = {
        f"{axis}_step": expr(
            f"zeroifnull(floor({2**_CURVE_BITS - 1}"
            f" * try_divide({axis} - {axis}_low, {axis}_high - {axis}_low)))"
        )
        for axis in _GRID_AXES
    }
    interleaved_bits = " + ".join(
        f"shiftleft({name} & {1 << bit}, {bit * (len(quantized_axes) - 1) + offset})"
        for offset, name in enumerate(quantized_axes)
        for bit in range(_CURVE_BITS)
    )
    return runs.withColumns(quantized_axes).withColumn("curve", expr(interleaved_bits))


def _bounding_box(axes: Sequence[str]) -> list[Column]:
    bounds = (("min", "low"), ("max", "high"))
    return [
        expr(f"{agg}({axis}) AS {axis}_{suffix}")
        for axis in axes
        for agg, suffix in bounds
    ]


def _find_candidate_blocks(
    run_blocks: DataFrame, local_matches: DataFrame
) -> DataFrame:
    """Pair each run with every other ``block`` that may contain a run within its ``radius``.

    A run probes the grid whose cell width is its search diameter rounded up to a power of two, so
    it overlaps at most two cells per axis. Every block is indexed in each grid its study uses.
    """
    radii = local_matches.selectExpr("scenario", "distance AS radius")
    magnitude = col("radius") + col("size") + greatest(*_AXES)
    queries = (
        run_blocks.withColumnRenamed("block", "home")
        .join(radii, "scenario")
        .withColumn("reach", col("radius") + ROUNDING_TOLERANCE * magnitude)
        .withColumn("width", F.pow(2.0, ceil(log2(2 * col("reach")))))
    )
    cell_cols = [expr(f"floor({axis} / width) AS {axis}_cell") for axis in _GRID_AXES]
    grid_index = (
        join_dimension(
            run_blocks, queries.select("study", "width").distinct(), ["study"]
        )
        .groupBy(*_BLOCK, "width", *cell_cols)
        .agg(*_bounding_box(_AXES), collect_list(struct(*_AXES)).alias("residents"))
    )
    probes = queries
    for axis, cell in zip(_GRID_AXES, _CELL):
        cell_bounds_sql = (
            f"floor(({axis} - reach) / width), floor(({axis} + reach) / width)"
        )
        probes = probes.withColumn(
            cell, expr(f"explode(array_distinct(array({cell_bounds_sql})))")
        )
    overlap_conditions = (
        f"{axis} BETWEEN {axis}_low - reach AND {axis}_high + reach" for axis in _AXES
    )
    within_radius_sql = " AND ".join(
        f"abs({axis} - other.{axis}) <= reach" for axis in _AXES
    )
    return (
        join_dimension(probes, grid_index, ["study", "width", *_CELL])
        .filter(" AND ".join(["block != home", *overlap_conditions]))
        .filter(f"exists(residents, other -> {within_radius_sql})")
        .select("scenario", "series_count", "radius", "reach", *_BLOCK)
        .distinct()
    )


def _prune_candidate_blocks(
    visits: DataFrame, areas: DataFrame, residents: DataFrame
) -> DataFrame:
    """Keep the (run, block) candidates with a match in range when comparing only series totals."""
    series_total = array(aggregate("areas", lit(0.0), lambda acc, area: acc + area))
    totals = (df.withColumn("areas", series_total) for df in (areas, residents))
    coarse_matches = _visit(visits.withColumn("radius", col("reach")), *totals)
    return checkpoint_dataframe(
        visits.join(coarse_matches, ["scenario", *_BLOCK], "semi")
    )


def _visit(visits: DataFrame, areas: DataFrame, residents: DataFrame) -> DataFrame:
    """Compare runs with their candidate blocks, salting heavily queried blocks to limit skew."""
    num_salts = ceil(F.sum("series_count") / _BLOCK_SERIES).alias("parties")
    salt_counts = Dimension.measure(visits.groupBy(*_BLOCK).agg(num_salts))
    query_areas = areas.join(salt_counts.join_onto(visits, _BLOCK), "scenario")
    columns = [*_BLOCK, "scenario", "radius", "series", "areas"]

    def group_by_salted_block(df: DataFrame, salt_sql: str) -> GroupedData:
        # Both sides share lineage, so re-alias the columns to keep the cogroup unambiguous.
        aliased_cols = (f"{name} AS {name}" for name in columns)
        return df.selectExpr(*aliased_cols, f"{salt_sql} AS party").groupBy(
            *_BLOCK, "party"
        )

    query_groups = group_by_salted_block(
        query_areas, "pmod(xxhash64(scenario), parties)"
    )
    block_groups = group_by_salted_block(
        salt_counts.join_onto(residents, _BLOCK), "explode(sequence(0L, parties - 1))"
    )
    return query_groups.cogroup(block_groups).applyInArrow(nearest_residents, _PARTNERS)
