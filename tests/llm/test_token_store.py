import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landloom.llm import token_encoder
from landloom.llm.token_encoder import WordwiseEncoder, encoder_for
from landloom.llm.token_store import ParquetLayout, TokenStore, write_token_store
from tests.llm.corpus import documents, generate_text, records, with_conflicting_columns
from tests.support import physical_plan

END = 0
ROWS = [(doc_id, generate_text(doc_id % 70, doc_id), "xx") for doc_id in range(10, 400)]
ROWS += [
    (-3, None),
    (2, ""),
    (3, "é  😀\n\n a <|endoftext|>"),
    (4, "twice"),
    (4, "twice"),
]
ROWS += [(5, generate_text(60_000, "long")), (None, "no id")]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def expected(tokenizer):
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END])
        for doc_id, text, *_ in sorted_rows
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "store"
    layout = ParquetLayout(
        request.param, row_group_bytes=8192, page_bytes=1024, page_rows=8
    )
    corpus_df = with_conflicting_columns(documents(spark, ROWS[::-1]), "ids", "start")
    write_token_store(corpus_df, str(path), vocabulary, END, ["lang"], layout)
    return TokenStore(spark, str(path)), path, request.param


def test_writes_token_ids_in_document_order(written, expected):
    store, path, _ = written
    table = pa.concat_tables(
        pq.read_table(file) for file in sorted(path.glob("*/part-*"))
    )
    assert list(zip(table["doc_id"].to_pylist(), table["ids"].to_pylist())) == expected
    offsets = np.cumsum([0] + [len(ids) for _, ids in expected])
    metadata_rows = records(store.metadata().orderBy("start"))
    assert [(row["doc_id"], row["start"]) for row in metadata_rows] == [
        (doc_id, start) for (doc_id, _), start in zip(expected, offsets)
    ]
    assert store.n_tokens == offsets[-1] and metadata_rows[-2]["lang"] == "xx"


def test_applies_parquet_layout(written):
    _, path, encoding = written
    footer = pq.read_metadata(min(path.glob("*/part-*")))
    row_group = footer.row_group(0)
    ids_column = row_group.column(row_group.num_columns - 1)
    assert (
        footer.num_row_groups > 1
        and ids_column.has_column_index
        and ids_column.has_offset_index
    )
    assert ids_column.has_dictionary_page == (encoding == "dictionary")
    assert ("DELTA_BINARY_PACKED" in ids_column.encodings) == (encoding == "delta")


def test_reads_arbitrary_token_ranges(written, expected):
    store, *_ = written
    all_tokens = [token for _, ids in expected for token in ids]
    size = len(all_tokens)
    for start, stop in [
        (0, 1),
        (3, 50),
        (size - 9000, size - 7),
        (size - 2, size + 5),
        (9, 9),
    ]:
        rows = records(store.tokens(start, stop).orderBy("start"))
        assert [token for row in rows for token in row["ids"]] == all_tokens[start:stop]
    assert "ids" not in physical_plan(store.metadata())
    assert "EqualTo(doc_id,7)" in physical_plan(store.documents().filter("doc_id = 7"))


def test_reads_empty_store_and_rejects_incomplete_store_or_overwrite(
    spark, vocabulary, tmp_path
):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), vocabulary, END
    )
    assert (
        store.n_tokens == 0
        and store.documents().isEmpty()
        and store.tokens(0, 5).isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []), str(tmp_path / "store"), vocabulary, END
        )


SNIPPETS = [*"  \n\t\xa0　\x85\x1caé7'.<😀語", "'s", " the", "<|endoftext|>"]
SNIPPETS += [*',?)"', "...", "a.", "s\n", "'l", "<|endoftext", "|>"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(SNIPPETS)).map("".join), min_size=1))
def test_wordwise_encoder_matches_tokenizer(vocabulary, tokenizer, texts):
    encoder = encoder_for(vocabulary.read_text(), False)
    assert isinstance(encoder, WordwiseEncoder)
    assert_encodes_like(encoder, tokenizer, texts)


def test_added_tokens_with_punctuation_are_not_split(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    tokenizer.add_tokens(["e.g.", "[role:user]"])
    texts = ["See e.g. this, or that.", "a[role:user]b, e", ".g. why?"]
    assert_encodes_like(WordwiseEncoder(tokenizer), tokenizer, texts)


def test_full_word_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(token_encoder, "_MEMORY_BYTES", 3000)
    encoder = WordwiseEncoder(tokenizer)
    for seed in range(5):
        assert_encodes_like(encoder, tokenizer, [generate_text(80, seed)])


def test_other_tokenizer_types_fall_back_to_full_text_encoding(vocabulary):
    tokenizer_json = vocabulary.with_name("word_bpe_49k.json").read_text()
    encoder = encoder_for(tokenizer_json, False)
    assert not isinstance(encoder, WordwiseEncoder)
    assert_encodes_like(
        encoder, Tokenizer.from_str(tokenizer_json), ["Two  Words", "", "more"]
    )


def assert_encodes_like(encoder, tokenizer, texts):
    ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
