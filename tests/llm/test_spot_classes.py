"""Tests for SpotSigs near-duplicate classes, checked against an all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    with_clashing_columns,
)
from tests.llm.test_recovery import losing_shuffle_files
from tests.llm.test_spotsigs import random_article, reference_signatures
from tests.support import sort_rows, collect_sorted
from windsift.llm import spot_classes
from windsift.llm.spotsigs import SpotSigs


def reference_classes(rows, spotsigs=SpotSigs()):
    signature_sets = [reference_signatures(text, spotsigs) for _, text in rows]
    class_of = {signatures: {signatures} for signatures in signature_sets}
    for a, b in combinations(class_of, 2):
        if class_of[a] is not class_of[b] and 100 * len(
            a & b
        ) >= spotsigs.percent * len(a | b):
            merged = class_of[a] | class_of[b]
            class_of.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, signatures)
        for (doc_id, _), signatures in zip(rows, signature_sets)
        if doc_id is not None
    ]
    return sort_rows(
        (
            doc_id,
            min(
                (
                    other_id
                    for other_id, other_signatures in docs_with_id
                    if other_signatures in class_of[signatures]
                ),
                default=None,
            ),
        )
        for (doc_id, _), signatures in zip(rows, signature_sets)
    )


def text_with_signatures(signature_ids):
    """Build a text with one spot signature per ID."""
    return " ".join(
        f"the head{signature_id} tail{signature_id}" for signature_id in signature_ids
    )


def random_overlapping_rows(num_rows, seed):
    """Generate rows with small, randomly overlapping signature sets.

    Transitive matches and near misses are common, so comparing against hubs resolves few rows.
    """
    rng = random.Random(seed)
    return [
        (doc_id, text_with_signatures(rng.sample(range(18), rng.randint(3, 11))))
        for doc_id in range(num_rows)
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of signature set pairs compared in each round."""
    pair_counts = []
    original_matching = spot_classes._matching

    def matching_spy(spots, sets, pairs):
        pair_counts.append(pairs.count())
        return original_matching(spots, sets, pairs)

    monkeypatch.setattr(spot_classes, "_matching", matching_spy)
    return pair_counts


@pytest.mark.parametrize("percent", [75, 44])
def test_edge_case_rows_and_cross_band_chains_match_brute_force(spark, percent):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_article(num_words) for num_words in range(4, 130, 9)),
        random_article(30_000, 5),
    ]
    texts += [
        apply_random_edits(random_article(100, seed), num_edits, num_edits)
        for seed in (1, 2)
        for num_edits in range(0, 40, 3)
    ]
    rows = [
        *enumerate(texts),
        (None, apply_random_edits(random_article(30_000, 5), 9, 0)),
        (None, "alone"),
        *[(3, random_article(100, 2))] * 2,
    ]
    spotsigs = SpotSigs(percent=percent)
    docs_df = with_clashing_columns(
        documents(spark, rows),
        ["signatures", "class_id", "digest", "set_id", "id", "root"],
    )
    assert collect_sorted(spot_classes.classes(docs_df, spotsigs)) == reference_classes(
        rows, spotsigs
    )


def test_later_rounds_find_all_edges_missed_by_hubs(
    spark, either_join, compared, monkeypatch
):
    monkeypatch.setattr(spot_classes, "_STRAYS_PER_LANE", 5)
    rows = random_overlapping_rows(260, 1)
    expected = reference_classes(rows)
    assert (
        collect_sorted(spot_classes.classes(documents(spark, rows), growth=6))
        == expected
    )
    assert len(compared) > 3 and 20 < len({class_id for _, class_id in expected}) < 240


def test_large_cluster_needs_few_comparisons_per_document(spark, compared):
    rows = [
        (doc_id, apply_random_edits(random_article(120), 1 + doc_id % 14, doc_id))
        for doc_id in range(1500)
    ]
    expected = reference_classes(rows)
    assert collect_sorted(spot_classes.classes(documents(spark, rows))) == expected
    assert 1000 < sum(class_id == 0 for _, class_id in expected) < len(rows)
    assert sum(compared) < 3 * len(rows)


def test_shuffle_file_loss_does_not_change_classes(spark):
    rows = random_overlapping_rows(30, 2) + [
        (100 + i, apply_random_edits(random_article(80), 1, i)) for i in range(10)
    ]
    with losing_shuffle_files(spark) as affected_stages:
        assert collect_sorted(
            spot_classes.classes(documents(spark, rows))
        ) == reference_classes(rows)
    assert affected_stages


def test_accepts_empty_input_and_rejects_non_terminating_growth(spark):
    assert collect_sorted(spot_classes.classes(documents(spark, []))) == []
    with pytest.raises(ValueError, match="reach further"):
        spot_classes.classes(documents(spark, []), growth=1)
