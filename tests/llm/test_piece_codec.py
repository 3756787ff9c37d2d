"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_dicts,
    tokenizer_path,
    with_clashing_columns,
)
from windsift.llm import piece_codec
from windsift.llm.agenda import GAP, MergeTable
from windsift.llm.batches import sizes_to_bounds

TOKENIZER_PATH = tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)

edge_case_texts = st.lists(
    st.sampled_from([*"ae ▁\n\0é語🦩", " " * 21, "the", "tion" * 20])
    | st.text(max_size=4)
).map("".join)
merge_tables = st.dictionaries(
    *[st.tuples(st.integers(0, 3), st.integers(0, 3))] * 2, min_size=1
)


def reference_bpe_merge(word, merges):
    while candidates := [
        (merges[pair][0], pos, pair)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in merges
    ]:
        _, pos, pair = min(candidates)
        word = [*word[:pos], merges[pair][1], *word[pos + 2 :]]
    return word


@given(
    merge_tables,
    st.lists(st.lists(st.integers(0, 3), max_size=90), min_size=1, max_size=8),
)
@settings(deadline=None)
def test_single_and_batch_merges_pick_best_ranked_leftmost_pair(merges, words):
    table = MergeTable(merges)
    expected = [reference_bpe_merge(word, merges) for word in words]
    assert [
        [symbol for symbol in table.merge_word(word) if symbol != GAP] for word in words
    ] == expected
    symbols, bounds = table.merge_words(
        np.array(sum(words, []), np.int32),
        sizes_to_bounds(np.array(list(map(len, words)))),
    )
    assert [part.tolist() for part in np.split(symbols, bounds[1:-1])] == expected


@given(st.lists(edge_case_texts, min_size=1, max_size=5))
@settings(deadline=None, max_examples=200)
def test_encode_matches_reference_tokenizer(texts):
    assert piece_codec.load_codec(TOKENIZER_PATH).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.integers(0, 31_999) | st.just(28705)),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300)
def test_decode_matches_reference_tokenizer(id_lists):
    decoded = piece_codec.load_codec(TOKENIZER_PATH).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def test_reference_check_detects_incorrect_merge(monkeypatch):
    monkeypatch.setattr(
        MergeTable, "merge_words", lambda self, symbols, bounds: (symbols, bounds)
    )
    with pytest.raises(RuntimeError, match="otherwise"):
        piece_codec.load_codec(TOKENIZER_PATH).encode(pa.array(["the"]))


def test_decode_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        piece_codec.load_codec(TOKENIZER_PATH).decode(
            pa.array([[32_000]], pa.list_(pa.int32()))
        )


def test_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(100_000), "a" * 100_000]),
        (None, "x"),
        *[(3, "twice")] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    for result_df in (
        piece_codec.round_trip(docs_df),
        piece_codec.decode(piece_codec.encode(docs_df, check=False)),
    ):
        actual = collect_dicts(result_df)
        assert len(actual) == len(rows)
        for row in actual:
            ids = REFERENCE_TOKENIZER.encode(row["text"] or "")
            assert (row["ids"], row["decoded"], row["_fields"]) == (
                ids,
                REFERENCE_TOKENIZER.decode(ids),
                "my _fields",
            )


def test_null_ids_decode_to_empty_string(spark):
    ids_df = spark.sql(
        f"SELECT explode(array(NULL, array(NULL, {REFERENCE_TOKENIZER.piece_to_id('▁the')}))) AS ids"
    )
    assert [row["decoded"] for row in collect_dicts(piece_codec.decode(ids_df))] == [
        "",
        "the",
    ]


def test_empty_input(spark):
    assert collect_dicts(piece_codec.round_trip(documents(spark, []))) == []
