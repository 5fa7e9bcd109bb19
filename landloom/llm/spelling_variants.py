"""Group rare spellings in a corpus under much more frequent words at edit distance 1.

Words are indexed in a trie keyed by their letter count in each successive letter group. Each word
searches the trie with a budget of one deficit and one surplus (see ``frequency_trie``). Spark
expands all searches breadth-first, descending only while a node is too large for one task. Each
subtree is then searched depth-first by the words that reached it, and the candidates found in its
leaves are verified. The vocabulary is never collected onto a single machine.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from landloom.distributed.joins import Dimension, join_dimension
from landloom.distributed.staging import staged
from landloom.functions.columns import prevent_pushdown
from landloom.llm.columns import ascii_lower
from landloom.llm.frequency_trie import (
    BUDGET_TRANSITIONS,
    NOTHING_SPENT,
    find_one_edit_pairs,
)
from landloom.llm.tasks import ship_library
from landloom.schema import require_columns


@dataclass(frozen=True)
class SpellingConfig:
    """Settings for word extraction and spelling variant detection.

    A word is a sequence of ``letters`` (a regex character class) with at least ``min_length`` code
    points and ``min_count`` occurrences. A word one edit away can be its canonical form if it is at
    least ``dominance`` times as frequent. ``letter_groups`` is the trie depth and ``task_letters``
    is the approximate subtree size per task; these two affect only partitioning, not results.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    letter_groups: int = 16
    task_letters: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            self.dominance <= 1
            or min(self.min_length, self.letter_groups, self.task_letters) < 1
        ):
            raise ValueError(
                "dominance must exceed 1, and lengths and groups must be positive"
            )


def extract_words(
    documents: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per sequence of at least ``min_length`` letters.

    Only A-Z are lowercased. Null or empty text produces no rows, and long texts and words are not
    truncated. Duplicate rows produce duplicate output, ids may be null, and other columns are
    ignored.
    """
    require_columns(documents, ["doc_id", "text"], "the documents")
    matches = regexp_extract_all(
        "text", lit(f"{config.letters}{{{config.min_length},}}+"), 0
    )
    tokens = documents.select("doc_id", explode(matches).alias("word"))
    return tokens.withColumn("word", ascii_lower(col("word")))


def group_variants(
    tokens: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``.

    ``n`` is the word's frequency. ``n_near`` counts its neighbours: words that differ by one
    inserted, deleted or substituted code point. ``form`` and ``form_n`` are the most frequent
    neighbour and its frequency if it meets the ``dominance`` ratio, and null otherwise. ``root`` is
    the end of the chain of forms, or the word itself if it has no form.

    Ties between neighbours go to the first in code point order. Null, empty, short and rare words
    are dropped, and long words are compared in full. Other columns are ignored. Empty input
    produces no rows.
    """
    require_columns(tokens, ["word"], "the runs")
    word_counts = staged(
        tokens.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= config.min_count)
    ).filter(length("word") >= config.min_length)
    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n)"
    neighbour_stats = (
        find_similar_words(word_counts, config)
        .selectExpr(f"{symmetric_pairs_expr} AS (word, n, other, other_n)")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min(struct((-col("other_n")).alias("rank"), "other", "other_n")).alias(
                "best"
            ),
        )
    )
    is_variant = col("best.other_n") >= config.dominance * col("n")
    word_forms = staged(
        word_counts.join(neighbour_stats, "word", "left").select(
            "word",
            when(is_variant, col("best.other")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(is_variant, col("best.other_n")).alias("form_n"),
        )
    )
    return _with_roots(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_similar_words(
    words: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Find all pairs at edit distance 1 among distinct words with counts (``word``, ``n``).

    Each pair appears once, with either word as ``other`` and ``other_n``. A word has at most two
    neighbours per alphabet letter and position, so the output grows linearly with the vocabulary.
    """
    ship_library(words.sparkSession)
    n_groups = config.letter_groups
    # A plain literal join key for the root would make Spark plan a nested loop join.
    root = prevent_pushdown(lit("")).alias("node")
    frontier = words.select("word", "n", root, lit(NOTHING_SPENT).alias("spent"))
    subtrees = []
    for depth in range(n_groups + 1):
        node_loads = Dimension.measure(
            _compute_node_loads(frontier, config.task_letters)
        )
        searches = node_loads.join_onto(frontier, ["node"]).withColumn(
            "depth", lit(depth)
        )
        if depth == n_groups or node_loads.rows.filter("parties > 1").isEmpty():
            subtrees.append(searches)
            break
        subtrees.append(searches.filter("parties = 1"))
        frontier = staged(
            _expand_to_children(searches.filter("parties > 1"), depth, n_groups)
        )

    tiles = _assign_tiles(reduce(DataFrame.union, subtrees))
    return tiles.groupBy("node", "party", "block").applyInArrow(
        lambda tile: find_one_edit_pairs(tile, n_groups),
        "word string, n bigint, other string, other_n bigint",
    )


def _compute_node_loads(searches: DataFrame, task_letters: int) -> DataFrame:
    """Count the tasks each node needs for its indexed words (``blocks``) and all (``parties``).

    Nodes with no indexed words are dropped, which prunes the searches that reach them.
    """
    n_letters = least(length("word"), lit(task_letters))
    n_indexed_letters = when(col("spent") == NOTHING_SPENT, n_letters)
    node_loads = searches.groupBy("node").agg(
        ceil(F.sum(n_indexed_letters) / task_letters).alias("blocks"),
        ceil(F.sum(n_letters) / task_letters).alias("parties"),
    )
    return node_loads.filter("blocks > 0")


def _expand_to_children(searches: DataFrame, depth: int, n_groups: int) -> DataFrame:
    """Expand each search to every child node that its remaining edit budget allows."""
    count = size(
        F.filter(split("word", ""), lambda char: F.ascii(char) % n_groups == depth)
    )
    transitions = lit(
        [
            list(map(list, BUDGET_TRANSITIONS[state]))
            for state in sorted(BUDGET_TRANSITIONS)
        ]
    )[col("spent")]
    return searches.select(
        "*", count.alias("count"), explode(transitions).alias("move")
    ).select(
        "word",
        "n",
        concat_ws("/", "node", col("count") + col("move")[0]).alias("node"),
        col("move")[1].alias("spent"),
    )


def _assign_tiles(searches: DataFrame) -> DataFrame:
    """Assign one tile per subtree, splitting oversized leaves into one tile per combination of
    probe partition (``party``) and index partition (``block``)."""

    def make_tile(party: Column, block: Column) -> Column:
        return struct(party.alias("party"), block.alias("block"))

    def list_partitions(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    party_id, block_id = (
        pmod(xxhash64("word"), name) for name in ("parties", "blocks")
    )
    is_indexed = col("spent") == NOTHING_SPENT
    probe_tiles = transform(
        list_partitions("blocks"), lambda block: make_tile(party_id, block)
    )
    index_tiles = transform(
        list_partitions("parties"), lambda party: make_tile(party, block_id)
    )
    tiles = when(is_indexed, array_union(probe_tiles, index_tiles)).otherwise(
        probe_tiles
    )
    return searches.select("*", inline(tiles)).select(
        *("node", "party", "block", "depth", "word", "n", "spent"),
        (col("party") == party_id).alias("search"),
        (is_indexed & (col("block") == block_id)).alias("reside"),
    )


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add each word's ``root``, resolving chains of intermediate forms by pointer doubling."""
    distinct_forms = word_forms.select(col("form").alias("word")).distinct()
    intermediate = word_forms.filter("form IS NOT NULL").join(
        distinct_forms, "word", "semi"
    )
    pointers = staged(
        intermediate.selectExpr("word AS form", "form AS root", "true AS moved")
    )
    while not pointers.filter("moved").isEmpty():
        next_hops = Dimension.of_stored(
            pointers.selectExpr("form AS root", "root AS further")
        )
        pointers = staged(
            next_hops.join_onto(pointers, ["root"], "left").selectExpr(
                "form",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    resolved = join_dimension(word_forms, pointers.drop("moved"), ["form"], "left")
    return resolved.withColumn("root", coalesce("root", "form", "word"))
