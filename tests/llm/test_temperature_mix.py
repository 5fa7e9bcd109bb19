import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col

from landloom.distributed.joins import BROADCAST_SETTING
from landloom.llm.temperature_mix import (
    MixTarget,
    mix_sources,
    schedule_draws,
    solve_exponent,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    int32_bytes,
    documents,
    generate_text,
    records,
    spark_hash,
    with_conflicting_columns,
)
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    physical_plan,
    settings,
    count_shuffles,
    collect_sorted_tuples,
)

SIZES = np.array([100.0, 1000.0, 20_000.0])
SOURCES = np.array([2.0, 1.0, 1.0])
TARGET = MixTarget(evenness=0.8, max_epochs=9, block_tokens=100)
ROWS = [
    (len(source) * 10_000 + i, generate_text(1 + i % 19, i), None, source)
    for source, n_docs in (("huge", 1500), ("mid", 300), ("xs", 60))
    for i in range(n_docs)
]


def weights(exponent: float) -> np.ndarray:
    powers = np.array([100, 100, 1000, 20_000]) ** exponent
    return powers / powers.sum()


def test_solve_exponent_meets_entropy_target_unless_capped_by_max_epochs():
    uncapped = weights(
        solve_exponent(SIZES, SOURCES, MixTarget(entropy_bits=1.5, max_epochs=99))
    )
    assert -uncapped @ np.log2(uncapped) == pytest.approx(1.5)
    capped = weights(
        solve_exponent(SIZES, SOURCES, MixTarget(entropy_bits=1.5, max_epochs=4))
    )
    assert capped[0] * 21_200 / 100 == pytest.approx(4)


def test_solve_exponent_clamps_or_rejects_infeasible_targets():
    assert solve_exponent(SIZES, SOURCES, MixTarget(entropy_bits=5, max_epochs=99)) == 0
    assert solve_exponent(SIZES, SOURCES, MixTarget(entropy_bits=0)) == 1
    with pytest.raises(ValueError, match="cannot fill the budget"):
        solve_exponent(SIZES, SOURCES, MixTarget(budget_tokens=10**6))


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), TARGET)


@pytest.fixture(scope="module")
def draws(mix):
    return sorted(records(mix.draws), key=lambda row: row["progress"])


def test_each_source_fills_its_weighted_share_of_token_budget(mix, draws):
    available, sampled = Counter(), Counter()
    for _, text, _, source in ROWS:
        available[source] += len(text.split())
    for row in draws:
        sampled[row["source"]] += len(row["text"].split())
    powers = {source: n_tokens**mix.exponent for source, n_tokens in available.items()}
    for source, power in powers.items():
        assert (
            -1 < available.total() * power / sum(powers.values()) - sampled[source] < 20
        )
    assert sampled["huge"] < available["huge"] and sampled["xs"] > 3 * available["xs"]
    assert sum(row["weight"] for row in records(mix.sources)) == pytest.approx(1)


def reference_draws(source: str, quota: int) -> list[tuple]:
    """Return a source's (doc_id, epoch, visit) draws by iterating over its blocks up to the quota."""
    seed = int32_bytes(TARGET.seed)
    source_rows = [row for row in ROWS if row[3] == source]
    hashed_docs = [
        (spark_hash(seed, doc_id, text), doc_id, len(text.split()))
        for doc_id, text, *_ in source_rows
    ]
    n_tokens = sum(length for *_, length in hashed_docs)
    n_blocks = 1 << (math.ceil(n_tokens / TARGET.block_tokens) - 1).bit_length()

    def get_visit_index(block, epoch):
        for step in range(2):
            step_hash = spark_hash(
                seed, spark_hash(source), int32_bytes(epoch), int32_bytes(step)
            )
            block = (block * (step_hash % n_blocks | 1) + (step_hash >> 32)) % n_blocks
            block ^= 0 if step else block >> 1
        return epoch * n_blocks + block

    sampled = []
    for epoch in count():
        for visit, _, doc_id, length in sorted(
            (get_visit_index(row[0] % n_blocks, epoch), *row) for row in hashed_docs
        ):
            if (quota := quota - length) < 0:
                return sampled
            sampled.append((doc_id, epoch, visit))


def test_draws_match_reference_implementation(mix, draws):
    for plan in records(mix.sources):
        visits = {
            draw[:2]: draw[2] for draw in reference_draws(plan["source"], plan["quota"])
        }
        actual = [
            (row["doc_id"], row["epoch"])
            for row in draws
            if row["source"] == plan["source"]
        ]
        assert sorted(actual) == sorted(visits) and actual == sorted(
            actual, key=visits.get
        )


def test_schedule_draws_restores_epochs_and_order(mix, draws):
    stored_df = mix.draws.drop("n_tokens", "epoch", "progress")
    restored = sorted(
        records(schedule_draws(stored_df, TARGET)), key=lambda row: row["progress"]
    )
    progress_by_draw = {(row["doc_id"], row["epoch"]): row["progress"] for row in draws}
    assert sorted((row["doc_id"], row["epoch"]) for row in restored) == sorted(
        progress_by_draw
    )
    xs_progress = [
        progress_by_draw[row["doc_id"], row["epoch"]]
        for row in restored
        if row["source"] == "xs"
    ]
    assert (
        xs_progress == sorted(xs_progress)
        and 0 <= restored[0]["progress"] < restored[-1]["progress"] < 1
    )


def test_epochs_are_reshuffled_and_sources_are_interleaved(draws):
    xs_draws = [(row["epoch"], row["doc_id"]) for row in draws if row["source"] == "xs"]
    first, second = (
        [doc_id for epoch, doc_id in xs_draws if epoch == target_epoch]
        for target_epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second) == list(
        range(20_000, 20_060)
    )
    assert xs_draws == sorted(xs_draws, key=lambda draw: draw[0]) and len(
        set(xs_draws)
    ) == len(xs_draws)
    first_half_count = sum(row["source"] == "xs" for row in draws[: len(draws) // 2])
    assert first_half_count == pytest.approx(len(xs_draws) / 2, rel=0.15)


def test_each_complete_epoch_visits_the_same_blocks_once(draws):
    blocks = defaultdict(set)
    for row in draws:
        if row["source"] == "xs":
            blocks[row["epoch"], row["progress"]].add(row["doc_id"])
    last_epoch, last_progress = max(blocks)
    block_orders = [
        tuple(
            frozenset(ids)
            for (epoch, _), ids in blocks.items()
            if epoch == target_epoch
        )
        for target_epoch in range(last_epoch)
    ]
    assert len(set(block_orders)) == last_epoch > 2 and last_progress < 1
    assert len({frozenset(order) for order in block_orders}) == 1


def test_draws_avoid_shuffle_even_with_many_blocks(spark):
    broadcast_sources_only = FORCE_SHUFFLE_SETTINGS | {BROADCAST_SETTING: 1000}
    with settings(spark, broadcast_sources_only):
        mixed = mix_sources(documents(spark, ROWS), replace(TARGET, block_tokens=1))
        assert count_shuffles(mixed.draws) == 0
    sampled = dict(mixed.draws.groupBy("source").sum("n_tokens").collect())
    assert all(
        0 <= row["quota"] - sampled[row["source"]] < 19
        for row in records(mixed.sources)
    )


def test_listing_matches_draws_without_reading_text_column(mix):
    assert "text" not in physical_plan(mix.listing)
    assert collect_sorted_tuples(mix.listing) == collect_sorted_tuples(
        mix.draws, *mix.listing.columns
    )


def test_draws_are_independent_of_partitioning(spark, mix, nothing_fits):
    repartitioned_mix = mix_sources(documents(spark, ROWS[::-1]).repartition(5), TARGET)
    assert collect_sorted_tuples(repartitioned_mix.draws) == collect_sorted_tuples(
        mix.draws
    )


def test_handles_null_duplicate_and_empty_documents(spark):
    rows = [(None, "a", None, None, 50_000), (1, "b", None, None, 25_000)]
    rows += [rows[1], (2, "c " * 100_000, None, "tie", 100_000)]
    rows += [(3, None, None, "none"), (4, "", None, "tie", 0)]
    corpus_df = with_conflicting_columns(documents(spark, rows), "epoch", "quota")
    mixed = mix_sources(
        corpus_df, MixTarget(budget_tokens=400_000), tokens=col("n_chars")
    )
    actual = records(mixed.draws)
    assert Counter((row["doc_id"], row["epoch"]) for row in actual) == Counter(
        (doc_id, epoch) for doc_id in (None, 1, 1, 2) for epoch in (0, 1)
    )
    assert collect_sorted_tuples(mixed.sources, "source", "weight") == [
        (None, 0.5),
        ("tie", 0.5),
    ]
    assert all(
        row[name] == "extra"
        for row in actual
        for name in (*CONFLICTING_COLUMNS, "quota")
    )


def test_empty_input_produces_empty_mix(spark):
    mixed = mix_sources(documents(spark, []))
    assert mixed.draws.isEmpty() and mixed.listing.isEmpty() and mixed.sources.isEmpty()
