import math
from itertools import combinations

import numpy as np
import pytest

from landloom.llm import language_id, output_codes
from landloom.llm.language_id import identify_languages, train_language_model
from landloom.llm.output_codes import LanguageModel, generate_codewords
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import count_shuffles

# Synthetic languages; some share an alphabet and differ only in their character n-grams.
SYLLABLES = {
    "aa": "ka lo mi tu",
    "bb": "ak ol im ut",
    "cc": "sch ung ein ber",
    "dd": "ción que ña os",
    "ee": "ко ли ма ру",
    "ff": "eau oi ch è",
    "gg": "语 言 文 字",
}
TRAINING = [
    (None, generate_text(60, (lang, index), syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for index in range(200 if lang == "aa" else 25)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (1, None, "aa"),
        (2, "", "zz"),
        (3, "123 !", "zz"),
        (4, "no label", None),
    ]
    return train_language_model(
        with_conflicting_columns(
            documents(spark, TRAINING + edge_cases), "seed", "start"
        )
    )


def test_unseen_texts_are_identified_without_a_shuffle(spark, model):
    rows = [
        (doc_id, generate_text(8 + doc_id, doc_id, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for doc_id in range(30)
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    correct = [
        row.lang == row.lang_pred and not row.ambiguous
        for row in predictions_df.collect()
    ]
    assert np.mean(correct) >= 0.98 and count_shuffles(predictions_df) == 0


def test_handles_edge_case_texts(spark, model):
    mixed_text = (
        generate_text(7000, 1, SYLLABLES["aa"])
        + " "
        + generate_text(60_000, 2, SYLLABLES["cc"])
    )
    texts = [None, "", " 12 … ²", mixed_text, "kalo mitu", "kalo mitu"]
    corpus = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "lead"
    )
    rows = records(identify_languages(corpus, model))
    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "cc", "aa", "aa"]
    assert [(row["score"], row["ambiguous"]) for row in rows[:3]] == [(0.0, True)] * 3
    assert rows[4]["score"] == rows[5]["score"] <= 1
    assert all(rows[0][name] == "extra" for name in (*CONFLICTING_COLUMNS, "lead"))


def reference_margins(model, text: str) -> np.ndarray:
    letters = "".join(char if char.isalpha() else " " for char in text.lower())
    symbols = [
        1 if char == " " else ord(char) + 1 for char in f" {' '.join(letters.split())} "
    ]
    buckets = []
    for start in range(len(symbols)):
        ngram_hash = 0
        for symbol in symbols[start : start + 4]:
            ngram_hash = (ngram_hash + symbol) * 0x9E3779B1 % 2**32
            buckets.append(ngram_hash >> 15)
    scale = math.sqrt(min(len(buckets), 1024)) / len(buckets)
    return model.weights[buckets].sum(axis=0, dtype=float) * scale


@pytest.mark.parametrize("chars_at_once", [1, 2, 7, 1 << 15])
def test_margins_and_decoding_match_reference_for_any_chunk_size(
    model, monkeypatch, chars_at_once
):
    monkeypatch.setattr(output_codes, "_CHARS_AT_ONCE", chars_at_once)
    for index, syllables in enumerate(SYLLABLES.values()):
        text = f"{generate_text(index * 9, 1, syllables)} 12, … {generate_text(3, 2, syllables).upper()}"
        margins = reference_margins(model, text)
        assert model.margins(text) == pytest.approx(margins, abs=1e-3)
        losses = [
            sum(
                r * math.log1p(math.exp(-bit * m))
                for bit, r, m in zip(bits, reliability, margins)
            )
            for bits, reliability in zip(model.code, model.reliability)
        ]
        assert model.predict(text)[0] == model.languages[losses.index(min(losses))]


def test_trains_on_more_than_a_thousand_languages(spark):
    rows = [(n, chr(0x4E00 + n) * 9, f"lang{n}") for n in range(1001)]
    trained_model = train_language_model(documents(spark, rows))
    assert len(trained_model.languages) == 1001
    assert (
        np.mean([trained_model.predict(text[:5])[0] == lang for _, text, lang in rows])
        > 0.95
    )


def test_decode_corrects_bit_errors_and_reports_low_confidence_on_ties(model):
    margins = 4.0 * model.code[2]
    margins[:3] *= -1
    assert model.decode(margins)[0] == model.languages[2]
    language, score, runner_up_gap = model.decode(4.0 * (model.code[0] + model.code[1]))
    assert language in model.languages[:2] and score < 0.6 and runner_up_gap < 0.2


@pytest.mark.parametrize(
    ("languages", "least"), [(2, 1), (4, 4), (6, 16), (7, 8), (60, 12)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least):
    codewords = generate_codewords(languages)
    assert (
        min((first != second).sum() for first, second in combinations(codewords, 2))
        >= least
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_id.LanguageModel, "fit", lambda *sample: sample)
    passages, labels = train_language_model(documents(spark, TRAINING), 350)
    repartitioned_df = documents(spark, TRAINING[::-1]).repartition(3)
    assert train_language_model(repartitioned_df, 350) == (passages, labels)
    assert len(passages) == 350 and all(
        25 < labels.count(lang) < 80 for lang in SYLLABLES
    )


def test_sample_includes_end_of_very_long_text(spark, monkeypatch):
    monkeypatch.setattr(language_id.LanguageModel, "fit", lambda *sample: sample)
    passages, _ = train_language_model(
        documents(spark, [(1, "é😀\n" * 10**6 + "z" * 10**6, "aa")])
    )
    assert np.mean(["z" in passage for passage in passages]) > 0.05


def test_handles_single_language_and_empty_training_set(spark):
    assert LanguageModel.fit(["word"], ["aa"]).predict("other")[:2] == ("aa", 1.0)
    empty_model = train_language_model(documents(spark, []))
    assert empty_model.predict("word")[0] == "und"
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
