import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, lit

from landloom.llm.components import connected_components
from landloom.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from landloom.llm.shingle_sets import SimilarityConfig, build_shingle_set
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    settings,
    track_shuffled_rows,
    collect_sorted_tuples,
)


def brute_force_components(rows, config):
    """Return each row's ID, shingle count, component ID and degree by comparing all pairs."""
    shingles = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - config.width + 1, 1) if tokens else 0)
        shingles.append(
            {tuple(tokens[start : start + config.width]) for start in starts}
        )
    groups = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= config.percent * len(
            shingles[a] | shingles[b]
        ):
            degrees[a] += 1
            degrees[b] += 1
            for index in (merged := groups[a] | groups[b]):
                groups[index] = merged
    ids = [{rows[index][0] for index in group} - {None} for group in groups]
    components = (min(member_ids, default=None) for member_ids in ids)
    result = zip((row[0] for row in rows), map(len, shingles), components, degrees)
    return sorted(result, key=lambda row: [(value is not None, value) for value in row])


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = [f"edit{rng.randrange(30)}"]
    return edited


def varied_rows() -> list[tuple]:
    """Build large and small clusters, templated texts, a chain, threshold pairs and edge cases."""
    rng = random.Random(3)
    texts = [
        apply_random_edits(words(90, "crowd"), rng.randrange(4), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(words(20 + 9 * (n % 25), n % 25), n % 4, rng)
        for n in range(150)
    ]
    texts += [
        words(80, "template") + words(rng.randint(5, 16), -n) for n in range(1, 60)
    ]
    texts += [words(400, "chain")[offset : offset + 60] for offset in range(0, 300, 5)]
    texts += [words(count, "boundary") for count in (14, 12, 10)]
    rng.shuffle(texts)
    edge_cases = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É x",
        "é x",
        "a a a a a",
        "a a a a a a a",
    ]
    edge_cases += [
        generate_text(30_000, "long"),
        generate_text(30_000, "long") + " more",
        "two\xa0words",
    ]
    doc_rows = list(enumerate([*map(" ".join, texts), *edge_cases], start=-5))
    doc_rows += [(2**63 - 1, "the largest id"), (None, "the largest id")]
    return [
        *doc_rows,
        doc_rows[7],
        (None, "two words"),
        (None, "alone"),
        (3, "a reused id"),
    ]


@pytest.fixture(scope="module")
def rows():
    return varied_rows()


def test_components_and_links_match_brute_force(spark, rows):
    result_df = find_similar_documents(
        with_conflicting_columns(documents(spark, rows), "size", "keeper")
    )
    assert collect_sorted_tuples(result_df) == brute_force_components(
        rows, SimilarityConfig()
    )


def test_small_tiles_and_custom_threshold_match_brute_force(spark, rows):
    config = SimilarityConfig(width=3, percent=65, orders=4)
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        actual = collect_sorted_tuples(
            find_similar_documents(documents(spark, rows), config, block_nodes=24)
        )
    assert actual == brute_force_components(rows, config)


def test_skipping_connected_pairs_preserves_components(spark, rows):
    result_df = find_similar_documents(
        documents(spark, rows), count_links=False, block_nodes=16
    )
    assert collect_sorted_tuples(result_df) == [
        row[:3] for row in brute_force_components(rows, SimilarityConfig())
    ]


def test_shuffle_size_is_linear_in_near_duplicate_cluster_size(spark):
    text = concat(lit(generate_text(60, "crowd") + " ending"), "id").alias("text")
    cluster_df = spark.range(3000).select(col("id").alias("doc_id"), text)
    with track_shuffled_rows(spark) as shuffled:
        actual = collect_sorted_tuples(
            find_similar_documents(cluster_df, block_nodes=16)
        )
    assert actual == [(doc_id, 57, 0, 2999) for doc_id in range(3000)]
    assert max(shuffled) < 3 * 3000


def make_low_similarity_group(spark, size: int, num_edits: int = 3):
    """Build variants of a 200-word text, replacing words so that few pairs meet the threshold."""
    rng = random.Random(size)
    original = words(200, "loose")
    rows = []
    for doc_id in range(size):
        replacements = {
            index: f"edit{doc_id}" for index in rng.sample(range(200), num_edits)
        }
        rows.append(
            (
                doc_id,
                " ".join(
                    replacements.get(*indexed_word)
                    for indexed_word in enumerate(original)
                ),
            )
        )
    return documents(spark, rows)


@pytest.mark.parametrize("size", [2000, 32_000])
def test_sets_sent_to_tiles_scale_linearly_for_low_similarity_group(
    spark, seated, size
):
    result_df = find_similar_documents(
        make_low_similarity_group(spark, size), count_links=False
    )
    assert result_df.filter("component_id = 0").count() > 0.99 * size
    assert seated.value < 2 * 6 * size


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = generate_text(50, 1)
    rows = [
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (4, None),
        (4, None),
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*rows, (3, "a reused id")]), "stays"
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[1],
        (3, "a reused id"),
        (4, None),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).isEmpty()


def test_shingling_does_not_split_words_at_chunk_boundaries():
    text = " ".join(f"word{index}" for index in range(300_000)).encode()
    assert len(build_shingle_set(text, 5)) == 300_000 - 4
    assert (build_shingle_set(b"  " + text, 5) == build_shingle_set(text, 5)).all()


def test_connected_components_handles_long_sorted_chains(spark):
    edges = (
        spark.range(600).filter("id != 299").selectExpr("id AS node", "id + 1 AS other")
    )
    sizes = connected_components(edges).groupBy("label").count()
    assert collect_sorted_tuples(sizes, "count") == [(300,), (301,)]
