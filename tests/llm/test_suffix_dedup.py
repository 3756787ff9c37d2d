"""Tests for suffix sorting and repeated substring removal against brute-force references."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    collect_dicts,
    with_clashing_columns,
)
from windsift.llm import word_symbols
from windsift.llm.batches import sizes_to_bounds
from windsift.llm.difference_cover import BlockwiseSorter, difference_cover
from windsift.llm.minimizers import find_anchor_runs
from windsift.llm.suffix_dedup import remove_repeated_substrings

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 9, b"a" * 45]), max_size=25
).map(b"".join)


def brute_force(texts, length):
    """Map each UTF-8 encoded text to its removed spans and remaining bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    results = {}
    for text in texts:
        removed = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            removed[pos : pos + length] |= counts[text[pos : pos + length]] > 1
        edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        results[text] = (
            list(zip(edges[::2], edges[1::2])),
            np.frombuffer(text, np.uint8)[~removed].tobytes(),
        )
    return results


def repeated_passage_masks(texts, num_words):
    """Return a mask per text marking the bytes in repeated passages of `num_words` words."""

    def iter_ngrams(text):
        words = list(re.finditer(rb"\S+", text))
        for window in zip(*[words[shift:] for shift in range(num_words)]):
            yield tuple(word[0] for word in window), slice(
                window[0].start(), window[-1].end()
            )

    texts = [(text or "").encode() for text in texts]
    counts = Counter(ngram for text in texts for ngram, _ in iter_ngrams(text))
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for ngram, span in iter_ngrams(text):
            mask[span] |= counts[ngram] > 1
    return masks


def assert_matches_brute_force(docs, length, **options):
    texts = [row["text"] for row in collect_dicts(docs)]
    expected = brute_force(texts, length)
    result = collect_dicts(remove_repeated_substrings(docs, length, **options))
    assert Counter(row["text"] for row in result) == Counter(texts)
    for row in result:
        text = (row["text"] or "").encode()
        assert (
            [(span["start"], span["stop"]) for span in row["spans"]],
            row["kept"],
        ) == expected[text]
        assert (row["n_bytes"], row["n_removed"]) == (
            len(text),
            len(text) - len(row["kept"]),
        )
    return result


@pytest.mark.parametrize("period", range(1, 40))
def test_difference_cover_has_shift_for_every_position_pair(period):
    covered, shifts = difference_cover(period)
    a, b = np.indices(shifts.shape)
    assert (covered[(a + shifts) % period] & covered[(b + shifts) % period]).all()
    assert covered.sum() <= 2 * period**0.5


@given(repetitive_bytes, st.integers(1, 100), st.sampled_from([1, 7, 1000]))
@settings(deadline=None, max_examples=200)
def test_concatenated_buckets_match_suffix_array(text, depth, bucket_suffixes):
    text += b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    sorter = BlockwiseSorter(np.frombuffer(text, np.uint8), starts, depth)
    tie_groups = [
        {suffix for suffix, _ in group}
        for suffixes, labels in sorter.buckets(bucket_suffixes)
        for _, group in groupby(zip(suffixes, labels), lambda pair: pair[1])
    ]

    def get_prefix(pos):
        return text[pos : pos + depth]

    assert tie_groups == [
        set(group) for _, group in groupby(sorted(starts, key=get_prefix), get_prefix)
    ]


@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4),
    st.integers(1, 30),
    st.integers(0, 30),
)
@settings(deadline=None)
def test_anchor_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length, max_offset
):
    length = anchor_length + max_offset
    data = b"".join(texts)
    bounds = sizes_to_bounds(np.array([len(text) for text in texts]))
    runs = find_anchor_runs(
        np.frombuffer(data, np.uint8), bounds, length, anchor_length
    )
    windows = [
        (pos, anchor - pos)
        for _, start, count, anchor in zip(*runs)
        for pos in range(start, start + count)
    ]
    assert [pos for pos, _ in windows] == [
        pos for a, b in zip(bounds, bounds[1:]) for pos in range(a, b - length + 1)
    ]
    offsets = {}
    for pos, offset in windows:
        assert (
            0
            <= offsets.setdefault(data[pos : pos + length], offset)
            == offset
            <= max_offset
        )


def test_edge_cases_duplicates_and_repeated_passages_match_brute_force(spark):
    passage = random_text(90, 1)
    at_threshold = (
        "x" + random_text(99, 2).encode("ascii", "ignore").decode()[:398] + "y"
    )
    below_threshold = "z" * 399
    long_text = random_text(30_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(80, 4)] * 3,
        *[
            f"{random_text(40, seed)} {passage} {random_text(70, seed + 1)}"
            for seed in range(10, 16)
        ],
        *[
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"5{below_threshold}6",
            f"7{below_threshold}8",
            "q" * 400,
            "r" * 401,
            "ab" * 3000,
        ],
        f"{random_text(70, 5)}|{random_text(70, 6)}|{random_text(70, 5)}",
        long_text,
        apply_random_edits(long_text[50_000:120_000], 60, 7),
        random_text(60, 8)[:300],
        random_text(60, 8)[300:],
        random_text(60, 8),
    ]
    duplicate_row = (500, random_text(80, 20))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (500, random_text(80, 21)),
        (None, passage),
        (None, random_text(80, 22)),
    ]
    result = assert_matches_brute_force(
        with_clashing_columns(documents(spark, rows)), 400
    )
    passthrough_columns = set(CLASHING_COLUMNS) - {
        "spans",
        "n_bytes",
        "n_removed",
        "kept",
    }
    assert all(result[0][name] == f"my {name}" for name in passthrough_columns)


def test_skewed_buckets_are_split_down_to_single_strings(spark, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    passage = random_text(7, 1)
    texts = [
        f"{random_text(9, seed, 3)} {passage} {random_text(9, seed + 1000, 3)}"
        for seed in range(150)
    ]
    assert_matches_brute_force(documents(spark, texts), 64, bucket_fragments=2)


def test_word_level_dedup_matches_brute_force(spark, either_join):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(20, seed, 2)} {random_text(9, 1)} {random_text(9, seed + 1000, 12)}"
            for seed in range(150)
        ),
    ]
    masks = repeated_passage_masks(texts, 12)
    result = collect_dicts(
        remove_repeated_substrings(
            documents(spark, texts), words=12, bucket_fragments=2
        )
    )
    assert len(result) == len(texts) and any(row["n_removed"] for row in result)
    for row in result:
        assert (
            row["kept"]
            == np.frombuffer((row["text"] or "").encode(), np.uint8)[
                ~masks[row["doc_id"]]
            ].tobytes()
        )


@given(st.lists(st.text("aé日1_.«🦩\x00", min_size=1, max_size=5), max_size=12))
@settings(deadline=None)
def test_symbols_map_one_to_one_to_prefixes_words_and_suffixes(words):
    symbols = np.frombuffer(
        word_symbols.encode(pa.array([" " + " ".join(words)]))[0].as_py(), "<u4"
    ).tolist()
    match_prefix = re.compile(r"\W*\w*").match
    parts = [
        part
        for word in words
        for part in enumerate(
            [match_prefix(word)[0], word, match_prefix(word[::-1])[0]]
        )
    ]
    assert (
        len(set(zip(symbols, parts, strict=True)))
        == len(set(symbols))
        == len(set(parts))
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # On each side of the passage, the two texts have different characters that share one of their two UTF-8 bytes.
    docs = documents(spark, ["é0123456789é one", "ĩ0123456789è two"])
    assert {
        row["kept"]
        for row in collect_dicts(
            remove_repeated_substrings(docs, 10, whole_characters=True)
        )
    } == {b" one", b" two"}


def test_empty_input(spark):
    assert collect_dicts(remove_repeated_substrings(documents(spark, []))) == []
