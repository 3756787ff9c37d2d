"""Test the Jaccard similarity join and its signature trees against an all-pairs comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted
from windsift.llm import batches
from windsift.llm.batches import sizes_to_bounds
from windsift.llm.jaccard_join import JaccardJoin
from windsift.llm.signature_tree import (
    SignatureTree,
    filter_by_overlap_bound,
    find_similar_pairs,
    token_bitmaps,
)
from windsift.llm.tiles import Tile


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def is_similar(a, b, percent=75):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def brute_force(rows, width=5, percent=75):
    sets = [shingle_set(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and is_similar(sets[a], sets[b], percent):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def min_doc_id(label):
        return min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )

    return sort_rows(
        (row[0], len(shingles), min_doc_id(label))
        for row, shingles, label in zip(rows, sets, labels)
    )


def near_duplicate_rows():
    """Generate edited copies on both sides of the similarity threshold and a transitive chain of overlapping texts.

    Also includes distinct documents and near-duplicate pairs that share a common passage.
    """
    rng = random.Random(0)
    texts = [
        apply_random_edits(random_text(120, base_seed), rng.randrange(5), rng.random())
        for base_seed in range(3)
        for _ in range(30)
    ]
    words = random_text(400, 7).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text(100, 8)} {random_text(rng.randrange(5, 40), seed)}"
        for seed in range(100, 140)
    ]
    texts += [
        f"{random_text(100, 9)} {random_text(22, seed)} {suffix}"
        for seed in range(200, 215)
        for suffix in ("so", "thus")
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def as_bitmaps(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    return (
        token_bitmaps(
            np.array([token for tokens in sets for token in tokens]),
            sizes_to_bounds(sizes),
        ),
        sizes,
    )


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.integers(1, 100),
    st.data(),
)
@settings(deadline=None)
def test_dual_traversal_finds_exactly_the_similar_pairs(sets, percent, data):
    sets = [
        frozenset(token * 10 + offset for token in tokens for offset in range(10))
        for tokens in sets
    ]
    indices = np.arange(len(sets))
    split = data.draw(st.integers(0, len(sets)))
    expected = [
        (a, b)
        for a, b in combinations(indices, 2)
        if is_similar(sets[a], sets[b], percent)
    ]
    self_join_pairs = find_similar_pairs(*as_bitmaps(sets), percent, indices)
    assert sorted(tuple(sorted(pair)) for pair in self_join_pairs.T) == expected
    cross_pairs = find_similar_pairs(
        *as_bitmaps(sets), percent, indices[:split], indices[split:]
    )
    assert sorted(map(tuple, cross_pairs.T)) == [
        (a, b) for a, b in expected if a < split <= b
    ]


@pytest.mark.parametrize(
    "others", [range(100, 120), range(200)], ids=["by overlap", "by size"]
)
def test_dissimilar_trees_are_pruned_at_root(others):
    bitmaps, sizes = as_bitmaps([range(20)] * 8 + [others] * 8)
    left_tree, right_tree = (
        SignatureTree(indices, bitmaps, sizes, 3)
        for indices in np.arange(16).reshape(2, 8)
    )
    roots = np.ones((2, 1), int)
    assert (
        filter_by_overlap_bound(left_tree, left_tree, roots, 75).size
        and not filter_by_overlap_bound(left_tree, right_tree, roots, 75).size
    )


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    words = random_text(104, 1).split()
    long_text = random_text(60_000, 2)
    other_words = random_text(104, 3).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
        "école",
        "École",
        long_text,
        apply_random_edits(long_text, 500, 4),
    ]
    texts += [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(other_words),
        " ".join(other_words[:78]),
    ]
    duplicate_row = (100, random_text(50, 5))
    rows = [*enumerate(texts), duplicate_row, duplicate_row, (100, random_text(50, 6))]
    rows += [(None, random_text(50, 6)), (None, random_text(50, 7)), (-3, "one")]
    assert collect_sorted(
        JaccardJoin().classes(with_clashing_columns(documents(spark, rows)))
    ) == brute_force(rows)


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(tile_sets=4), JaccardJoin(width=2, percent=90)],
    ids=["tiled", "bigrams"],
)
def test_classes_match_brute_force_connected_components(spark, conf, join):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = near_duplicate_rows()
    assert collect_sorted(join.classes(documents(spark, rows))) == brute_force(
        rows, join.width, join.percent
    )


def test_pairs_returns_all_edges_between_distinct_sets(spark):
    rows = near_duplicate_rows()
    min_id_by_set = {shingle_set(text): doc_id for doc_id, text in reversed(rows)}
    edges, membership = JaccardJoin(tile_sets=8).pairs(documents(spark, rows))
    assert collect_sorted(membership) == [
        (doc_id, min_id_by_set[shingle_set(text)]) for doc_id, text in rows
    ]
    assert collect_sorted(edges) == sort_rows(
        sorted([min_id_by_set[a], min_id_by_set[b]])
        for a, b in combinations(min_id_by_set, 2)
        if is_similar(a, b)
    )


@given(
    st.lists(
        st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1), min_size=1, max_size=9
    )
)
def test_tile_pack_unpack_round_trip(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = [token for tokens in sets for token in sorted(tokens)]
    tile = Tile(
        -np.arange(len(sets)), sizes + 3, sizes_to_bounds(sizes), np.array(tokens)
    )
    assert [field.tolist() for field in Tile.unpack(tile.pack())] == [
        field.tolist() for field in tile
    ]


def test_templated_texts_cluster_exactly_with_shuffle_smaller_than_input(
    spark, monkeypatch
):
    texts = [apply_random_edits(random_text(200), 5, seed) for seed in range(8000)]
    shuffled_bytes = []

    def map_stream_spy(rows, function, schema, map_stream=batches.map_stream):
        if "meeting" in rows.columns:
            shuffled_bytes.append(rows.selectExpr("sum(length(packed))").first()[0])
        return map_stream(rows, function, schema)

    monkeypatch.setattr(batches, "map_stream", map_stream_spy)
    labels = np.array(
        [
            label
            for _, _, label in collect_sorted(
                JaccardJoin().classes(documents(spark, texts))
            )
        ]
    )
    print(f"{shuffled_bytes[0]} bytes sent for {sum(map(len, texts))}")
    assert shuffled_bytes[0] < sum(map(len, texts))

    sets = [shingle_set(text) for text in texts]
    shared_shingles = [
        shingle for shingle, doc_freq in Counter(chain(*sets)).items() if doc_freq > 1
    ]
    incidence = np.array(
        [[x in shingles for x in shared_shingles] for shingles in sets], np.float32
    )
    sizes = np.array([*map(len, sets)])
    a, b = np.nonzero(
        175 * (incidence @ incidence.T)
        >= 75 * np.add.outer(sizes, sizes).astype(np.float32)
    )
    expected_labels = np.arange(len(texts))
    while (expected_labels[a] != expected_labels[b]).any():
        np.minimum.at(expected_labels, a, expected_labels[b])
    assert labels.tolist() == expected_labels.tolist() and 1 < len(
        set(expected_labels)
    ) < len(texts)


def test_heavily_duplicated_row_is_fully_labelled_and_deduplicated(spark):
    docs = spark.range(70_001).selectExpr(
        "least(id, 1) AS doc_id", "if(id = 0, 'one text', 'another') AS text"
    )
    assert collect_sorted(
        JaccardJoin().classes(docs).groupBy("doc_id", "component_id").count()
    ) == [(0, 0, 1), (1, 1, 70_000)]
    assert collect_sorted(JaccardJoin().keep_one_per_class(docs)) == [
        (0, "one text"),
        (1, "another"),
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert [
        collect_sorted(result)
        for result in (JaccardJoin().classes(docs), *JaccardJoin().pairs(docs))
    ] == [[]] * 3


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        JaccardJoin(percent=0)
