"""Tests for spot signatures and pruned near-duplicate matching, checked against a reference implementation."""

import random
from itertools import combinations
from zlib import crc32

import pytest
import regex

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import sort_rows, physical_plan, collect_sorted
from windsift.llm.spotsigs import SpotSigs


def random_article(num_words, seed=0):
    stopwords = ["the", "", "of", "", "is a", "", "", "and the"]
    return " ".join(
        f"{stopwords[i % 8]} {word}".strip()
        for i, word in enumerate(random_text(num_words, seed).split())
    )


def reference_signatures(text, spotsigs):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stopwords = spotsigs.anchors | spotsigs.skipped

    def build_chain(following):
        return tuple(
            following[spotsigs.distance - 1 :: spotsigs.distance][: spotsigs.chain]
        )

    chains = [
        (
            word,
            build_chain([x for x in words[pos + 1 : pos + 50] if x not in stopwords]),
        )
        for pos, word in enumerate(words)
    ]
    signatures = {
        (word, following)
        for word, following in chains
        if word in spotsigs.anchors and following
    }
    for pos, word in enumerate(words):
        no_nearby_anchor = spotsigs.anchors.isdisjoint(
            words[max(pos - 11, 0) : max(pos + 1, 12)]
        )
        if no_nearby_anchor and word not in stopwords and crc32(word.encode()) % 2 == 0:
            signatures.add((word, build_chain(words[pos + 1 : pos + 50])))
    return frozenset(signatures or {text or ""})


@pytest.mark.parametrize(
    "spots", [SpotSigs(), SpotSigs(chain=3, distance=2)], ids=["default", "spaced"]
)
def test_signature_overlap_matches_reference_on_edge_case_rows(spark, spots):
    texts = [
        *EDGE_CASE_TEXTS,
        "the",
        "the of a",
        "The cat.",
        "the CAT",
        "!!",
        random_article(60),
        apply_random_edits(random_article(60), 6, 1),
    ]
    rows = [
        *enumerate(texts),
        (None, random_article(30_000)),
        *[(3, random_text(9))] * 2,
    ]
    result_df = spots.fingerprint(
        with_clashing_columns(documents(spark, rows), ["signatures", "size"])
    )
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow")
    )

    rows_with_expected = [
        (row, reference_signatures(row["text"], spots))
        for row in collect_dicts(result_df)
    ]
    assert len(rows_with_expected) == len(rows)
    for (a, expected_a), (b, expected_b) in combinations(rows_with_expected, 2):
        assert len(a["signatures"]) == len(a["fingerprint"].split()) == len(expected_a)
        assert len({*a["signatures"]} & {*b["signatures"]}) == len(
            expected_a & expected_b
        )
        assert (a["fingerprint"] == b["fingerprint"]) == (expected_a == expected_b)


def test_navigation_boilerplate_does_not_change_fingerprint(spark):
    docs_df = documents(
        spark,
        [
            random_article(84),
            f"Home | Sport | Weather\n{random_article(84)}\nContact | Imprint",
        ],
    )
    assert len(set(collect_sorted(SpotSigs().fingerprint(docs_df), "fingerprint"))) == 1


@pytest.mark.parametrize(
    ("words", "footer"),
    [
        (12, "See the licence terms."),
        (550, "See the licence terms.\n" * 60),
        (550, random_article(12, 3)),
    ],
    ids=["short", "repeated", "sparse"],
)
def test_shared_footer_does_not_make_texts_without_anchors_similar(
    spark, words, footer
):
    # The texts and their footers are synthetic.
    docs_df = documents(
        spark, [f"{random_text(words, seed)}\n{footer}" for seed in (1, 2)]
    )
    signatures_a, signatures_b = (
        set(row["signatures"]) for row in collect_dicts(SpotSigs().fingerprint(docs_df))
    )
    assert len(signatures_a & signatures_b) / len(signatures_a | signatures_b) < 0.2


def test_single_word_edit_changes_only_nearby_signatures(spark):
    rng, texts = random.Random(0), []
    for seed in range(300):
        words = random_text(245, seed).split()
        for pos in rng.sample(range(245), seed % 30):
            words[pos] = "the"
        edited_words = words.copy()
        pos = words.index("the") if seed % 30 and seed % 4 == 0 else rng.randrange(245)
        edited_words[pos] = (
            "other" if words[pos] == "the" else rng.choice(["the", "of", "other"])
        )
        texts += [" ".join(words), " ".join(edited_words)]
    signature_rows = collect_sorted(
        SpotSigs().fingerprint(documents(spark, texts)), "doc_id", "signatures"
    )
    for (_, before), (_, after) in zip(signature_rows[::2], signature_rows[1::2]):
        assert len({*before} ^ {*after}) <= 2 * 12 + 4
        assert len({*before} & {*after}) / len({*before} | {*after}) > 0.7


@pytest.mark.parametrize("percent", [75, 44])
def test_banding_and_pruning_preserve_all_matches(spark, percent):
    spotsigs = SpotSigs(percent=percent)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_article(num_words) for num_words in range(4, 130, 3)),
    ]
    texts += [
        apply_random_edits(random_article(100, seed), num_edits, num_edits)
        for seed in (1, 2)
        for num_edits in range(25)
    ]
    signature_sets = [reference_signatures(text, spotsigs) for text in texts]
    edges_df, membership_df = spotsigs.near_duplicates(documents(spark, texts))
    assert collect_sorted(membership_df) == [
        (doc_id, signature_sets.index(signatures))
        for doc_id, signatures in enumerate(signature_sets)
    ]
    assert collect_sorted(edges_df) == sort_rows(
        (signature_sets.index(a), signature_sets.index(b), len(a & b) / len(a | b))
        for a, b in combinations(dict.fromkeys(signature_sets), 2)
        if 100 * len(a & b) >= percent * len(a | b)
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert [
        collect_dicts(result_df)
        for result_df in (
            SpotSigs().fingerprint(docs_df),
            *SpotSigs().near_duplicates(docs_df),
        )
    ] == [[]] * 3
