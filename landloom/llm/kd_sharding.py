"""Partition documents into size-balanced shards using a k-d tree over metadata columns.

The tree is built one level at a time. Each node is split along its widest dimension at the
byte-weighted median, or at the corresponding quantile if it must produce an odd number of shards.
Each distinct value has its own coordinate: integers are used directly, and other values are ranked
with a distributed sort, regardless of cardinality. Medians are found by iteratively refining
histograms over a narrow coordinate table, so building the tree never shuffles the documents.
Only rows at the median value can fall on both sides of a split. They are divided by a content hash,
which allows a source larger than one shard to be split.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    pmod,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegralType, NumericType, StringType

from landloom.distributed.joins import Dimension
from landloom.distributed.ranking import number_rows
from landloom.distributed.staging import run_concurrently, staged, staged_briefly
from landloom.functions.columns import as_column, prevent_pushdown, long_array
from landloom.llm.columns import (
    MAX_LONG,
    let,
    packed_row,
    search_sorted,
    text_or_empty,
    unpack_rows,
)
from landloom.llm.offsets import with_offsets
from landloom.schema import require_columns

# Per-document overhead in addition to the text: the size of the id.
_ROW_BYTES = 8

_NULL_KEY = -MAX_LONG - 1
_HISTOGRAM_CELLS = 1 << 20
_LEAST_BINS, _MOST_BINS = 16, 2048

# Bits in a double's significand; the remaining bits of a long are used to break ties.
_FRACTION_BITS = 53


@dataclass
class _Node:
    """A k-d tree node whose region must be split into ``shards`` shards.

    A row goes left if its key on ``axis`` is below ``cut``, or equals ``cut`` with a tie-breaker of
    at most ``tie_cut``. While ``searching``, ``low`` and ``high`` bound the median's key, or its
    tie-breaker once ``among_ties`` is set. ``wanted`` is the number of bytes the left child still
    needs from that range.
    """

    first_shard: int
    shards: int
    axis: int = 0
    cut: int = MAX_LONG
    tie_cut: int = MAX_LONG
    searching: bool = False
    among_ties: bool = False
    low: int = 0
    high: int = -1
    wanted: float = 0.0

    def children(self) -> list["_Node"]:
        left_shards = math.ceil(self.shards / 2)
        return [
            _Node(self.first_shard, left_shards),
            _Node(self.first_shard + left_shards, self.shards - left_shards),
        ]

    def narrow(self, bins: np.ndarray, tolerance_bytes: float) -> None:
        """Narrow the search to the median's (low, high, bytes) bin; stop once within tolerance."""
        cumulative_bytes = np.cumsum(bins[:, 2])
        index = min(int(cumulative_bytes.searchsorted(self.wanted)), len(bins) - 1)
        self.low, self.high, bin_bytes = map(int, bins[index])
        self.wanted -= int(cumulative_bytes[index]) - bin_bytes
        if bin_bytes > tolerance_bytes and self.low < self.high:
            return
        if bin_bytes > tolerance_bytes and not self.among_ties:
            self.cut, self.among_ties, self.low, self.high = self.low, True, 0, MAX_LONG
            return
        goes_left = 2 * self.wanted >= bin_bytes
        if self.among_ties:
            self.tie_cut = self.high if goes_left else self.low - 1
        else:
            self.cut, self.tie_cut = (
                (self.high, MAX_LONG) if goes_left else (self.low, -1)
            )
        self.searching, self.low, self.high = False, 0, -1


class _Axis:
    """A dimension that maps column ``value_<n>`` to an order-preserving integer ``key_<n>``."""

    def __init__(self, points: DataFrame, index: int):
        self._number = index
        self._value = f"value_{index}"
        self._key = f"key_{index}"
        self._type = points.schema[self._value].dataType
        self._ranks = None
        if not isinstance(self._type, IntegralType):
            distinct_values = points.select(self._value).dropna().distinct()
            self._ranks = Dimension.of_stored(
                number_rows(distinct_values, [self._value], self._key)
            )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the key and the ``span`` column (numeric value or rank) used to measure widths."""
        value = col(self._value)
        if self._ranks:
            df = self._ranks.join_onto(df, [self._value], "left")
        key = col(self._key) if self._ranks else value
        # Halve the values so that max - min stays finite even for extreme doubles.
        halved = (key if isinstance(self._type, StringType) else value) / 2
        span = when(F.abs(halved) < math.inf, halved)
        return df.withColumn(f"span_{self._number}", span).withColumn(
            self._key, _fill_null_key(key)
        )

    def key_for(self, levels: list[list[_Node]]) -> Column:
        """Build a join-free key that compares to each split point the same way as the real key."""
        value = col(self._value)
        if not self._ranks:
            return _fill_null_key(value).alias(self._key)
        split_keys = {
            node.cut for nodes in levels for node in nodes if node.axis == self._number
        }
        ranks = self._ranks.rows
        split_keys_df = ranks.sparkSession.range(1).select(
            explode(long_array(split_keys)).alias(self._key)
        )
        boundaries = sorted(ranks.join(split_keys_df, self._key, "semi").collect())
        keys = long_array([0, *(key for key, _ in boundaries)])
        values = lit([split_value for _, split_value in boundaries]).cast(
            ArrayType(self._type)
        )

        def lookup_key(index: Column) -> Column:
            return keys[index] + when(get(values, index - 1) < value, 1).otherwise(0)

        routing_key = let(search_sorted(value, values, len(boundaries)), lookup_key)
        return _fill_null_key(when(value.isNotNull(), routing_key)).alias(self._key)


def shard_documents(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    tolerance: float = 0.002,
    progress: str | None = None,
) -> DataFrame:
    """Add each document's ``size`` in bytes, zero-based ``shard`` and zero-based ``slot`` in it.

    Each shard holds about ``target_bytes``, or an equal share of the total if ``shards`` is given.
    Shard sizes deviate by at most the largest document or ``tolerance`` times the target.
    ``dimensions`` lists the metadata columns to split on: numeric columns use a linear scale, and
    other values are evenly spaced in string order. Slots are contiguous and ordered by the
    ``progress`` column, whose values should be spread from 0 to 1, or pseudo-randomly if it is
    omitted. The result is independent of input partitioning.

    ``size`` is the UTF-8 length of the text (0 for null) plus 8. Documents are never split, so a
    very long text or too few rows can leave shards empty. Null and NaN sort first in dimensions and
    in ``progress``; null ids get no special handling. If dimensions are equally wide, the first is
    split. Duplicate rows get consecutive slots in the same shard. Existing columns with the output
    names are overwritten. Empty input produces empty output.
    """
    progress_cols = [progress] if progress else []
    require_columns(
        documents, ["doc_id", "text", *dimensions, *progress_cols], "the documents"
    )
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("sharding needs a dimension and a positive target")
    values = [_comparable(documents, name) for name in dimensions]
    base_cols = [
        (octet_length(text_or_empty()).cast("bigint") + _ROW_BYTES).alias("size"),
        xxhash64("doc_id", "text", *values).alias("content"),
        *(_comparable(documents, name).alias("progress") for name in progress_cols),
        *(value.alias(f"value_{axis}") for axis, value in enumerate(values)),
    ]
    derived_cols = {
        "tie": col("content").bitwiseAND(MAX_LONG),
        "order": _progress_sort_key() if progress else xxhash64("content"),
    }
    with staged_briefly(
        documents.select(*base_cols).withColumns(derived_cols)
    ) as points:
        axes = run_concurrently(
            documents.sparkSession,
            *(partial(_Axis, points, n) for n in range(len(values))),
        )
        for axis in axes:
            points = axis.placed(points)
        points = staged(points.drop(*_get_columns_with_prefix(points, "value_")))
    total_bytes, root_widths = points.agg(
        zeroifnull(F.sum("size")), _axis_widths(points)
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    levels, nodes = [], [_Node(0, shards)]
    while any(node.shards > 1 for node in nodes):
        assigned_points = _assign_nodes(points, levels)
        _choose_axes(assigned_points, nodes, [width or 1.0 for width in root_widths])
        _find_split_points(assigned_points, nodes, tolerance * total_bytes / shards)
        levels.append(nodes)
        nodes = [child for node in nodes for child in node.children()]

    def with_shard(df: DataFrame) -> DataFrame:
        shard = _lookup_by_node([leaf.first_shard for leaf in nodes]).cast("int")
        return _assign_nodes(df, levels).withColumn("shard", prevent_pushdown(shard))

    keys = [axis.key_for(levels) for axis in axes]
    packed = (
        documents.select(packed_row(), *base_cols)
        .withColumns(derived_cols)
        .select("*", *keys)
    )
    sharded = with_offsets(
        with_shard(packed),
        ["shard"],
        "order",
        lit(1),
        "slot",
        outline=with_shard(points),
    )
    return unpack_rows(sharded, "size", "shard", "slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` as a new Parquet table partitioned by shard.

    Multiple tasks may write to one shard. Reading its files in name order yields ascending slots.
    """
    sorted_df = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _comparable(documents: DataFrame, name: str) -> Column:
    data_type = documents.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return as_column(name).cast("bigint")
    if isinstance(data_type, NumericType):
        return nanvl(as_column(name).cast("double"), lit(None).cast("double"))
    return as_column(name).cast("string")


def _fill_null_key(key: Column) -> Column:
    return coalesce(key, lit(_NULL_KEY))


def _progress_sort_key() -> Column:
    """Scale ``progress`` to the full long range so that it is spread as evenly as a hash."""
    num_steps = 1 << _FRACTION_BITS
    tie_bits = 64 - _FRACTION_BITS
    clamped = greatest(least(zeroifnull("progress"), lit(1 - 1 / num_steps)), lit(0.0))
    step = floor(clamped * num_steps) - num_steps // 2
    return shiftleft(step, tie_bits) + pmod("content", lit(1 << tie_bits))


def _get_columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [name for name in df.columns if name.startswith(prefix)]


def _lookup_by_node(values: Sequence[int]) -> Column:
    return long_array(values)[col("node")]


def _key_on_axis(df: DataFrame, nodes: list[_Node]) -> Column:
    return array(*_get_columns_with_prefix(df, "key_"))[
        _lookup_by_node([node.axis for node in nodes])
    ]


def _assign_nodes(df: DataFrame, levels: list[list[_Node]]) -> DataFrame:
    """Add ``node``, the index of the row's tree node in the level below ``levels``."""
    df = df.withColumn("node", lit(0))
    for nodes in levels:
        key = _key_on_axis(df, nodes)
        split_key = _lookup_by_node([node.cut for node in nodes])
        above_tie_split = col("tie") > _lookup_by_node([node.tie_cut for node in nodes])
        goes_right = (key > split_key) | ((key == split_key) & above_tie_split)
        df = df.withColumn("node", 2 * col("node") + goes_right.cast("int"))
    return df


def _axis_widths(points: DataFrame) -> Column:
    return array(
        *(
            zeroifnull(F.max(span) - F.min(span))
            for span in _get_columns_with_prefix(points, "span_")
        )
    )


def _choose_axes(
    points: DataFrame, nodes: list[_Node], root_widths: list[float]
) -> None:
    """Initialise each node's split search on its widest axis, relative to the root."""
    key_cols = _get_columns_with_prefix(points, "key_")
    extents = points.groupBy("node").agg(
        F.sum("size"),
        array(*map(F.min, key_cols)),
        array(*map(F.max, key_cols)),
        _axis_widths(points),
    )
    for node_index, node_bytes, min_keys, max_keys, widths in extents.collect():
        node = nodes[node_index]
        if node.shards > 1:
            axis_scores = list(
                zip(np.divide(widths, root_widths), np.less(min_keys, max_keys))
            )
            node.axis, node.searching = axis_scores.index(max(axis_scores)), True
            node.low, node.high = min_keys[node.axis], max_keys[node.axis]
            node.wanted = node_bytes * node.children()[0].shards / node.shards


def _find_split_points(
    points: DataFrame, nodes: list[_Node], tolerance_bytes: float
) -> None:
    """Find each node's weighted median. The amount collected depends only on the node count."""
    points = points.withColumn("key", _key_on_axis(points, nodes))
    while num_active := sum(node.searching for node in nodes):
        num_bins = min(max(_HISTOGRAM_CELLS // num_active, _LEAST_BINS), _MOST_BINS)
        tie_at_split = when(
            col("key") == _lookup_by_node([node.cut for node in nodes]), col("tie")
        )
        use_tie_breaker = _lookup_by_node([int(node.among_ties) for node in nodes]) == 1
        with_bounds = points.withColumns(
            {
                "at": when(use_tie_breaker, tie_at_split).otherwise(col("key")),
                "low": _lookup_by_node([node.low for node in nodes]),
                "high": _lookup_by_node([node.high for node in nodes]),
                "shift": _lookup_by_node(
                    [((n.high - n.low) // num_bins).bit_length() for n in nodes]
                ),
            }
        )
        # Aggregating out-of-range rows is cheaper than filtering them: Spark would inline the
        # whole tree traversal into the filter once for every reference to the node column.
        bin_index = expr(
            "if(at BETWEEN low AND high, shiftright(at, int(shift)), NULL)"
        )
        bin_stats = (
            with_bounds.groupBy("node", bin_index.alias("bin"))
            .agg(
                F.min("at").alias("low"),
                F.max("at").alias("high"),
                F.sum("size").alias("size"),
            )
            .toArrow()
            .drop_null()
            .sort_by([("node", "ascending"), ("bin", "ascending")])
        )
        node_indices, offsets = np.unique(
            bin_stats["node"].to_numpy(), return_index=True
        )
        histograms = np.column_stack(
            [bin_stats[name].to_numpy() for name in ("low", "high", "size")]
        )
        for node_index, histogram in zip(
            node_indices, np.split(histograms, offsets[1:])
        ):
            nodes[node_index].narrow(histogram, tolerance_bytes)
