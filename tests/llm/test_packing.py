"""Tests for tokenization, chunking and first-fit-decreasing sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_dicts,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted
from windsift.llm import word_tokenizer
from windsift.llm.packing import (
    TournamentTree,
    assemble_sequences,
    tokenize_and_chunk,
    pack,
)

TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
INTERNAL_COLUMNS = ["_draw", "_place", "_copies", "_group", "offset"]

edge_case_texts = st.lists(
    st.sampled_from(
        [*"aAzÉéßÿ×.,!$'|<> \n\t\xa0̸́;1İΣ", "'s", "<|endoftext|>", "The", "word"]
    )
    | st.text(max_size=2)
).map("".join)


def ids_in(blob):
    return np.frombuffer(blob, "<u4").tolist()


def library_ids(text, library=REFERENCE_TOKENIZER):
    return library.encode(text or "", add_special_tokens=False).ids


@given(st.lists(edge_case_texts, min_size=1, max_size=5))
@settings(deadline=None, max_examples=400)
def test_cached_encoding_matches_reference_tokenizer(texts):
    encoded = word_tokenizer.load_tokenizer(TOKENIZER_PATH).encode(pa.array(texts))
    assert list(map(ids_in, encoded.to_pylist())) == list(map(library_ids, texts))


def test_latin_letter_normalization_matches_reference_tokenizer():
    text = " ".join(
        f"{chr(code_point)}x{chr(code_point)}," for code_point in range(33, 0x250)
    )
    assert ids_in(
        word_tokenizer.load_tokenizer(TOKENIZER_PATH)
        .encode(pa.array([text]))[0]
        .as_py()
    ) == library_ids(text)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_tokenizer, "CACHED_WORDS", 20)
    tokenizer = word_tokenizer.WordTokenizer(TOKENIZER_PATH)
    for text in (
        random_text(num_words, num_words, 60) for num_words in (5, 100, 12, 30)
    ):
        assert ids_in(tokenizer.encode(pa.array([text]))[0].as_py()) == library_ids(
            text
        )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = tokenizer_path("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:]
    encoded = word_tokenizer.WordTokenizer(path).encode(pa.array(texts))
    reference = Tokenizer.from_file(path)
    assert list(map(ids_in, encoded.to_pylist())) == [
        library_ids(text, reference) for text in texts
    ]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_tournament_tree_finds_first_fit_bin(lengths):
    tree = TournamentTree(len(lengths), 20)
    loads = [0] * len(lengths)
    for length in lengths:
        first_fit = next(i for i, load in enumerate(loads) if load + length <= 20)
        assert tree.place(length) == (first_fit, loads[first_fit])
        loads[first_fit] += length


def test_single_group_is_packed_longest_first(spark):
    pieces_df = make_df(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate([2, 5, 4, 7, 1, 3, 8])],
    )
    packed = collect_sorted(
        pack(pieces_df, capacity=10), "sequence_id", "offset", "length"
    )
    assert packed == [
        (0, 0, 8),
        (0, 8, 2),
        (1, 0, 7),
        (1, 7, 3),
        (2, 0, 5),
        (2, 5, 4),
        (2, 9, 1),
    ]


def test_grouped_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    pieces_df = make_df(
        spark,
        PIECES_SCHEMA,
        [
            (doc_id, 0, min(256, int(rng.expovariate(1 / 60)) + 1))
            for doc_id in range(4000)
        ],
    )
    packed = collect_sorted(pack(pieces_df, 256, group_sequences=100))
    assert packed == collect_sorted(
        pack(pieces_df.repartition(5), 256, group_sequences=100)
    )
    assert packed != collect_sorted(pack(pieces_df, 256, group_sequences=100, seed=1))
    assert sum(row[2] for row in packed) > 0.99 * 256 * len({row[3] for row in packed})


def test_heavily_duplicated_row_does_not_skew_groups(spark):
    pieces_df = make_df(
        spark,
        PIECES_SCHEMA,
        [*[(None, 0, 5)] * 1000, *((doc_id, 0, 5) for doc_id in range(2000))],
    )
    packed = collect_sorted(pack(pieces_df, 10, group_sequences=100))
    num_groups = 15
    assert [row[:3] for row in packed] == collect_sorted(pieces_df) and len(
        {row[3:] for row in packed}
    ) == 3000
    assert (
        max(Counter(row[3] % num_groups for row in packed).values())
        < 1.3 * 3000 / num_groups
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(40_000), "a " * 95, "a " * 96]),
        (None, random_text(70)),
        *[(50, random_text(9))] * 2,
    ]
    pieces_df = tokenize_and_chunk(
        with_clashing_columns(documents(spark, rows)), capacity=96
    )
    packed_df = pack(
        with_clashing_columns(pieces_df, INTERNAL_COLUMNS), 96, group_sequences=50
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(packed_df, 96, pad_id=-1))
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(collect_dicts(packed_df), key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["_group"] == "my _group"
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        ids = sequences[piece["sequence_id"]]["input_ids"][piece["offset"] :][
            : piece["length"]
        ]
        actual[piece["doc_id"], piece["start"], piece["doc_tokens"], *ids] += 1

    encoded_docs = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    expected = [
        (doc_id, start, len(ids), *ids[start : start + 96])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 96)
    ]
    assert actual == Counter(expected)
    for sequence_id, num_tokens in sequence_lengths.items():
        padding = 0 if num_tokens.bit_count() == 1 else 96 - num_tokens
        assert (
            num_tokens <= 96
            and sequences[sequence_id]["input_ids"][num_tokens:] == [-1] * padding
        )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), capacity=10)


def test_empty_input(spark):
    assert (
        collect_dicts(
            assemble_sequences(pack(tokenize_and_chunk(documents(spark, []))))
        )
        == []
    )


def test_idle_worker_evicts_cached_tokenizer(monkeypatch):
    monkeypatch.setattr(word_tokenizer, "_IDLE_SECONDS", 0.5)
    with word_tokenizer.borrowed_tokenizer(TOKENIZER_PATH) as first:
        pass
    with word_tokenizer.borrowed_tokenizer(TOKENIZER_PATH) as second:
        assert second is first
    word_tokenizer._eviction_timers[-1].join()
    assert word_tokenizer.load_tokenizer.cache_info().currsize == 0
