import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from landloom.distributed.joins import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from landloom.llm.chosen_paths import (
    Forest,
    drop_minhash_duplicates,
    find_minhash_groups,
)
from landloom.llm.shingle_sets import SimilarityConfig
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.llm.test_jaccard_join import brute_force_components, varied_rows
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    settings,
    stage_figures,
    collect_sorted_tuples,
)

TRIGRAM_SIMILARITY = SimilarityConfig(width=3, percent=85)


def expected_groups(rows, similarity):
    return [
        (*row[:3], row[0] == row[2]) for row in brute_force_components(rows, similarity)
    ]


def test_groups_match_brute_force(spark):
    corpus = with_conflicting_columns(
        documents(spark, varied_rows()), "size", "keeper", "kept", "path"
    )
    groups = find_minhash_groups(corpus, Forest(TRIGRAM_SIMILARITY))
    assert collect_sorted_tuples(groups) == expected_groups(
        varied_rows(), TRIGRAM_SIMILARITY
    )


def test_deep_trees_and_small_tiles_preserve_groups(spark):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        groups = collect_sorted_tuples(
            find_minhash_groups(documents(spark, varied_rows()), Forest(leaf_sets=8))
        )
    assert groups == expected_groups(varied_rows(), SimilarityConfig())


@pytest.mark.parametrize("recall", [0.6, 0.95])
def test_meets_target_recall_at_similarity_threshold(recall):
    forest = Forest(TRIGRAM_SIMILARITY, recall)
    rng = np.random.default_rng(0)
    roots = np.arange(forest.trees(depth=10))
    detected = []
    for _ in range(500):
        union = rng.integers(-(2**63), 2**63, 200)
        signatures = np.stack(
            [
                np.frombuffer(forest.minwise_tokens(shingles), "u2")
                for shingles in (union[15:], union[:-15])
            ]
        )
        path_sets = []
        for doc_index in range(2):
            paths = roots
            for _ in range(2):
                paths, _ = forest.descend(
                    signatures, np.full(len(paths), doc_index), paths
                )
            path_sets.append(set(paths))
        passes_prefilter = np.equal(*signatures).sum() >= forest.least_agreement
        detected.append(passes_prefilter and bool(path_sets[0] & path_sets[1]))
    assert recall - 0.03 <= np.mean(detected) < 1


def test_many_near_duplicates_form_one_group(spark):
    text = concat(lit(generate_text(60, "crowd") + " ending"), "id").alias("text")
    groups = find_minhash_groups(
        spark.range(3000).select(col("id").alias("doc_id"), text)
    )
    assert collect_sorted_tuples(groups) == [(n, 57, 0, n == 0) for n in range(3000)]


def test_avoids_all_pairs_comparison_of_templated_pages(spark, seated):
    template = generate_text(100, "template")
    rows = [(n, f"{template} page{n} {generate_text(11, n)}") for n in range(1500)]
    rows += [
        (1500, f"{rows[7][1]} more"),
        (1501, f"{template} page9 {generate_text(5, 9)}"),
    ]
    groups = find_minhash_groups(
        documents(spark, rows), Forest(TRIGRAM_SIMILARITY, leaf_sets=16)
    )
    assert collect_sorted_tuples(groups) == expected_groups(rows, TRIGRAM_SIMILARITY)
    assert seated.value < 40 * len(rows)


@pytest.mark.parametrize(
    "limit", [DEFAULT_BROADCAST_BYTES, 10_000], ids=["broadcast", "screened"]
)
def test_signatures_of_unrelated_texts_are_shuffled_only_once(spark, limit):
    rows = [(n, generate_text(8, n)) for n in range(1500)]
    rows += [(1500 + n, f"{generate_text(60, 'crowd')} ending{n}") for n in range(12)]
    rows += [rows[-1], (None, rows[-2][1]), (7, rows[-3][1]), (None, None), (2000, "")]
    forest = Forest(TRIGRAM_SIMILARITY, leaf_sets=8)

    def shuffles_most_signatures(stage):
        min_bytes = 2 * forest.tokens * stage.shuffleWriteRecords()
        return (
            stage.shuffleWriteRecords() > 1000 and stage.shuffleWriteBytes() > min_bytes
        )

    broadcast_settings = {
        BROADCAST_SETTING: limit,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_settings), stage_figures(
        spark, shuffles_most_signatures
    ) as stages:
        groups = collect_sorted_tuples(
            find_minhash_groups(documents(spark, rows), forest)
        )
    assert groups == expected_groups(rows, TRIGRAM_SIMILARITY)
    assert sum(stages) == 1


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(50, 1)
    rows = [
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (4, None),
        (4, None),
    ]
    corpus = with_conflicting_columns(documents(spark, rows), "stays")
    deduplicated = drop_minhash_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        rows[1],
        (4, None),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_minhash_groups(documents(spark, [])).isEmpty()


def test_rejects_signature_too_short_for_target_recall():
    with pytest.raises(ValueError):
        Forest(tokens=2)
