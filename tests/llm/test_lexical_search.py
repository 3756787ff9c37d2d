"""Test the automaton's term counts and BM25 ranking against all-pairs scoring. All texts are synthetic."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted
from windsift.llm.lexical_search import LexicalSearch, TermAutomaton

TEXTS = st.lists(st.text("abAB1é É_.\n\x00🦩", max_size=25), min_size=1, max_size=5)


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(docs, items, top=20, k1=12, b=25):
    term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(term_counts)
    total_length = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)

    def bm25_score(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // total_length
        idf_tf_pairs = [
            (
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[x] + 1))),
                counts[x],
            )
            for x in terms
        ]
        return sum(
            idf * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for idf, tf in idf_tf_pairs
            if tf
        )

    rows = []
    for item_id, text in items:
        hits = sorted(
            (
                -bm25_score(extract_terms(text), counts),
                doc_id is None,
                doc_id or 0,
                doc_id,
            )
            for doc_id, counts in term_counts
        )
        rows += [
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(hits[:top], 1)
            if hit[0]
        ]
    return sort_rows(rows)


def make_items_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@given(TEXTS, TEXTS)
@settings(deadline=None)
def test_automaton_counts_whole_terms_only(items, texts):
    automaton = TermAutomaton(list(enumerate(items)))
    matches = automaton.scan(pa.array(texts))
    assert matches.lengths.tolist() == [len(extract_terms(text)) for text in texts]
    for i, text in enumerate(texts):
        overlaps = [0] * len(items)
        doc_slice = slice(*matches.bounds[i : i + 2])
        for term, count in zip(matches.terms[doc_slice], matches.counts[doc_slice]):
            for posting in range(*automaton.bounds[term : term + 2]):
                overlaps[automaton.holders[posting]] += (
                    count * automaton.repeats[posting]
                )
        assert overlaps == [
            sum(map(extract_terms(text).count, extract_terms(item))) for item in items
        ]


@pytest.mark.parametrize(
    "search",
    [
        LexicalSearch(),
        LexicalSearch(top=3, k1_tenths=20, b_percent=100, block_bytes=700),
    ],
    ids=["usual", "in blocks"],
)
def test_edge_cases_and_ties_match_brute_force(spark, search):
    duplicate_text = random_text(30, 1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(5 + seed, seed, 60) for seed in range(70)),
        *[duplicate_text] * 90,
        random_text(700_000, 2),
    ]
    docs = [
        *enumerate([*texts, "cat cats concat CAT_cat"]),
        (None, duplicate_text),
        (None, "cat"),
        *[(-1, duplicate_text)] * 2,
    ]
    items = [
        *enumerate([*EDGE_CASE_TEXTS, duplicate_text, "cat cat, at", "nowhere"]),
        (None, random_text(4, 3, 60)),
        *[(50, "ba de")] * 2,
    ]
    clashing_columns = ["item", "rank", "score", "size", "term"]
    input_dfs = [
        with_clashing_columns(df, clashing_columns)
        for df in (documents(spark, docs), make_items_df(spark, items))
    ]
    assert collect_sorted(search.rank(*input_dfs)) == brute_force(
        docs, items, search.top, search.k1_tenths, search.b_percent
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], ["cat"]), (["cat"], []), ([None, "?"], ["cat"]), (["cat"], ["?"])],
)
def test_input_without_terms_returns_no_rows(spark, docs, items):
    result = LexicalSearch().rank(documents(spark, docs), make_items_df(spark, items))
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted(result) == []


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        LexicalSearch(b_percent=101)
