"""Tests for PII detection. All addresses, numbers and keys are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest

from landloom.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    doubled = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rule_spans_match_reference_regex_search(spark):
    rng = random.Random(1)
    fragments = [*"..@@ +-_(é😀a1\n", "0255", "256", "a@b.c", "1.2.3.4"]
    fragments += ["4111 1111-1111 1111", "+4420 79460"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += [None, "", "a@b.c_d@e.f", "😀 10.0.0.1 or x@y.org; " * 3000]
    rows_by_id = collect_by_doc_id(
        find_personal_data(documents(spark, enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id]["rule_spans"] == reference_spans(text)
    assert {
        span["kind"] for row in rows_by_id.values() for span in row["rule_spans"]
    } == {*REFERENCE_RULES}


def test_handles_very_long_runs_and_null_or_duplicate_ids(spark):
    runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "+1" + " " * 200_000,
        "1." * 3,
    ]
    rows = [(None, "a@b.org"), (1, "a@b.org"), (1, "a@b.org"), (1, "clean")]
    rows += [(2, f"{run} ; 1.2.3.4") for run in runs] + [
        (3, "x@" + "y." * 100_000 + "z")
    ]
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "mentions", "rule_spans")
    )
    kinds = [
        (row.doc_id, *(span.kind for span in row.rule_spans))
        for row in result_df.collect()
    ]
    expected = [
        (None, "email"),
        *[(1, "email")] * 2,
        (1,),
        *[(2, "ip")] * 5,
        (3, "email"),
    ]
    assert sorted(kinds, key=str) == sorted(expected, key=str)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))


def collect_learned_spans(spark, texts, **options):
    rows_by_id = collect_by_doc_id(
        find_personal_data(documents(spark, enumerate(texts)), **options)
    )
    return {
        (span["kind"], text[span["start"] : span["end"]])
        for doc_id, text in enumerate(texts)
        for span in rows_by_id[doc_id]["learned_spans"]
    }


LOCAL_PHONE_NUMBERS = [f"020 7946 {number:04d}" for number in range(14)]
BOOTSTRAP_CHAIN_TEXTS = [
    *(
        f"{generate_text(4, n)} call me on +44 20 7946 {n:04d} {generate_text(3, -n)}"
        for n in range(1, 40)
    ),
    *(
        f"{generate_text(4, number)} Call me on {number} {generate_text(3, number + '.')}"
        for number in LOCAL_PHONE_NUMBERS
    ),
    *(
        f"{generate_text(4, number + ':')} fax line: {number} {generate_text(3, number + '!')}"
        for number in LOCAL_PHONE_NUMBERS
    ),
    "é fax line: 555-0199.",
    "seen again: 555-0199",
    "call me on Monday",
    "call me on 4111111111111112",
    "order 88213-77 of 2024",
]


@pytest.mark.parametrize(("iterations", "second_hand"), [(1, []), (5, ["555-0199"])])
def test_bootstrapping_discovers_identifiers_transitively(
    spark, iterations, second_hand
):
    actual = collect_learned_spans(
        spark,
        BOOTSTRAP_CHAIN_TEXTS,
        settings=BootstrapConfig(max_iterations=iterations),
    )
    assert actual == {("phone", number) for number in LOCAL_PHONE_NUMBERS + second_hand}


def reference_bootstrap(texts: list[str]) -> dict[str, float]:
    """Bootstrap "<word> <phone>" texts to a fixed point; return each learned number's confidence."""
    numbers_by_context = defaultdict(set)
    for word, number in (text.split(" ", 1) for text in texts):
        numbers_by_context[word].add(number)
    known = {
        number: 1.0
        for numbers in numbers_by_context.values()
        for number in numbers
        if reference_spans(number)
    }
    while True:
        error_probs = defaultdict(list)
        for numbers in numbers_by_context.values():
            evidence = sum(known.get(number, 0) for number in numbers)
            confidence = evidence / (evidence + 0.25 * len(numbers - known.keys()) + 2)
            for number in numbers - known.keys() if confidence >= 0.75 else ():
                error_probs[number].append(1 - confidence)
        if not error_probs:
            return {number: value for number, value in known.items() if value < 1}
        known |= {number: 1 - math.prod(probs) for number, probs in error_probs.items()}


def test_ten_pattern_chain_converges_to_reference_fixed_point(spark):
    # The context words differ only in their first letter, far from the number.
    contexts = [letter + "x" * 60 for letter in "abcdefghijk"]
    numbers = [[f"+44 20 7946 {n:04d}" for n in range(40)]]
    numbers += [[f"55{step}-{n:04d}" for n in range(8)] for step in range(10)]
    texts = [f"{contexts[0]} {number}" for number in numbers[0]]
    for step, context in enumerate(contexts[:10]):
        texts += [
            f"{context} {n}"
            for n in (*numbers[0][:8], *numbers[step][:8], *numbers[step + 1])
        ]
    texts.append(f"{contexts[10]} 999-0000")
    actual = {
        texts[doc_id][span["start"] : span["end"]]: span["confidence"]
        for doc_id, row in collect_by_doc_id(
            find_personal_data(documents(spark, enumerate(texts)))
        ).items()
        for span in row["learned_spans"]
    }
    assert len(actual) == 80 and actual == pytest.approx(
        reference_bootstrap(texts), abs=1e-4
    )


def test_learns_from_seeds_but_not_duplicates_or_conflicting_evidence(spark):
    keys = [f"zq-{number:06d}" for number in range(10)]
    texts = ["write to a@b.org"] * 50 + ["write to ROOM-12345"]
    texts += [
        f"see also {value}"
        for n in range(12)
        for value in (f"u{n}@b.org", f"10.0.0.{n}")
    ]
    texts += [
        "see also ISO-88591",
        *(f"api key {key}" for key in [*keys, "ab12cd34ef"]),
    ]
    seeds = [("secret", key) for key in keys] + [(None, "ISO-88591"), ("secret", None)]
    actual = collect_learned_spans(
        spark, texts, seeds=spark.createDataFrame(seeds, "kind string, value string")
    )
    assert actual == {("secret", key) for key in [*keys, "ab12cd34ef"]}


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
