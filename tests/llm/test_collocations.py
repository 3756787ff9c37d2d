"""Test Misra-Gries summaries, frequent phrases and collocation ranking against exact counts. Texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support import make_df, sort_rows, collect_sorted
from windsift.llm import misra_gries
from windsift.llm.collocations import mine_collocations, score_phrases
from windsift.llm.frequent_phrases import frequent_phrases


def count_all_phrases(rows, max_words=4):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words, lang = re.findall("[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            counts[lang, ()] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*[words[offset:] for offset in range(n)])
                )
    return counts


def brute_force(rows, min_count, max_words=4, top=2000):
    counts = count_all_phrases(rows, max_words)
    candidates = {
        (lang, words): count
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for stop in range(len(words) + 1)
        for start in range(stop)
        if stop - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:stop]]
    }
    by_lang = {}
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (2_000_000 * count // (left + right), k, left, right)
            for k, left, right in splits
        )
        by_lang.setdefault(lang, []).append(
            (-score, -count, " ".join(words).encode(), left, right)
        )
    return sort_rows(
        (
            lang,
            rank,
            phrase.decode(),
            -neg_count,
            left,
            right,
            counts[lang, ()],
            -neg_score,
        )
        for lang, scored_phrases in by_lang.items()
        for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
            sorted(scored_phrases)[:top], 1
        )
    )


def table(spark, rows):
    return make_df(spark, "lang string, text string", rows).repartition(3)


def edge_case_rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *[
            "New York\tCITY! new york, York city",
            "la la la la la la",
            "ｚ last",
            "🦩 last",
        ]
        * 5,
    ]
    rows = [("en", text) for text in texts] + [
        (lang, "just enough; not quite") for lang in [None] * 3 + ["und"]
    ]
    rows += [
        ("und", "just enough"),
        *[("", "four of five")] * 8,
        *[("", "four of")] * 2,
        *[("", "of five")] * 3,
    ]
    rows += [
        (rng.choice(["de", "fr"]), random_text(60, seed, 12).replace("ba ", "ba. "))
        for seed in range(40)
    ]
    return [
        *rows,
        ("es", random_text(60_000, 1, 300)),
        ("es", random_text(60_000, 2, 300).replace("de ", "de\n")),
    ]


@given(
    st.lists(st.lists(st.integers(0, 12), min_size=1, max_size=30), max_size=8),
    st.integers(1, 20),
    st.data(),
)
@settings(deadline=None)
def test_merged_summaries_retain_all_frequent_keys(streams, threshold, data):
    counts = Counter(key for stream in streams for key in stream)
    split = data.draw(st.integers(0, len(streams)))
    capacity = counts.total() // threshold + 1
    exact_summaries = [
        misra_gries.Summary(np.array(stream, np.uint32), np.ones(len(stream), np.int64))
        for stream in streams
    ]
    summary = misra_gries.merge(
        [
            misra_gries.merge(group, capacity)
            for group in (exact_summaries[:split], exact_summaries[split:])
        ],
        capacity,
    )
    estimates = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(summary.keys) <= capacity and summary.error < threshold
    assert all(
        0 <= count - estimates.get(key, 0) <= summary.error
        for key, count in counts.items()
    )
    assert {key for key in counts if counts[key] >= threshold} <= set(
        summary.may_reach(threshold).tolist()
    )


def test_phrase_occurring_once_per_block_is_counted_exactly(spark):
    rows = [
        (
            "en",
            f"{random_text(300, seed, 10**6)}. {'thinly spread' if seed else 'thinly'}",
        )
        for seed in range(31)
    ]
    rows += [("en", "one short")] * 29
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in count_all_phrases(rows).items()
        if count >= 30
    ]
    assert ("en", "thinly spread", 30) in expected
    assert collect_sorted(
        frequent_phrases(table(spark, rows), 30, 4, block_bytes=3000)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "options", [{}, {"max_words": 5, "top": 7}], ids=["usual", "longer and fewer"]
)
def test_edge_cases_match_brute_force(spark, conf, options):
    if options:
        conf("spark.sql.autoBroadcastJoinThreshold", "-1")
        conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = with_clashing_columns(
        table(spark, edge_case_rows()), ["block", "keys", "phrase", "count", "rank"]
    )
    result = mine_collocations(
        docs, min_count=5, block_bytes=2000 if options else 1 << 20, **options
    )
    assert collect_sorted(result) == brute_force(edge_case_rows(), 5, **options)


def test_scores_are_exact_beyond_64_bits(spark):
    count, left, right = 2**62 - 1, 2**62, 2**63 - 1
    rows = [("en", "x y", count), ("en", "x", left), ("en", "y", right)]
    scored_df = score_phrases(
        make_df(spark, "lang string, phrase string, count bigint", rows)
    )
    assert collect_sorted(scored_df) == [
        ("en", "x y", count, left, right, 2_000_000 * count // (left + right))
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", "...")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_rows(spark, rows):
    assert collect_sorted(mine_collocations(table(spark, rows), min_count=1)) == []
