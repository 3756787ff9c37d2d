"""Tests for the quality metrics and the rule cascade."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_sorted
from windsift.llm.quality_rules import (
    RULES,
    Rule,
    greedy_rule_order,
    evaluate_quality,
    filter_by_quality,
    compute_base_metrics,
    order_rules,
    run_cascade,
)
from windsift.llm.toxicity import Lexicon

WORDS = random_text(120).split()
# Synthetic low-quality and abusive texts, one per rule.
LOW_QUALITY_TEXTS = {
    "base": "again and again " * 30,
    "symbols": " | ".join(WORDS),
    "word_length": " ".join(word * 5 for word in WORDS),
    "duplicate_lines": "\n".join(
        f"{random_text(12, seed)}\nReply\nShare" for seed in range(20)
    ),
    "shouting": random_text(120).upper(),
    "numbers": " ".join(f"{word} {i**5}" for i, word in enumerate(WORDS)),
    "bullets": "\n- ".join(random_text(5, seed) for seed in range(30)),
    "ellipses": "...\n".join(random_text(9, seed) for seed in range(12)),
    "placeholder": f"Lorem ipsum {random_text(120)}",
    "abuse": f"{random_text(60)} you stupid Idiots! {random_text(60, 1)}",
}
ALL_RULES = (*RULES, Rule("abuse", Lexicon(("idiots", "stupid", "trash")).rejects))


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


@given(
    st.lists(st.text("ab#é \n\r\t\x0b\x1c\xa0", max_size=80), min_size=1, max_size=6)
)
@settings(deadline=None, max_examples=300)
def test_base_metrics_match_reference(texts):
    for text, row in zip(texts, compute_base_metrics(pa.array(texts)).to_pylist()):
        assert reference_metrics(text).items() <= row.items()


def test_each_rule_rejects_its_example_regardless_of_order():
    texts = pa.array(
        [
            *LOW_QUALITY_TEXTS.values(),
            random_text(200),
            f"{random_text(100)} take out the trash",
        ]
    )
    for rules in (ALL_RULES, ALL_RULES[::-1]):
        assert run_cascade(rules, texts).field("rejected_by").to_pylist() == [
            *LOW_QUALITY_TEXTS,
            None,
            None,
        ]


def test_cascade_skips_already_rejected_texts():
    batch_sizes = []

    def reject_first(texts):
        batch_sizes.append(len(texts))
        return np.arange(len(texts)) == 0

    results = run_cascade(
        [Rule(name, reject_first) for name in "abcd"],
        pa.array(["short", *[random_text(60)] * 3]),
    )
    assert batch_sizes == [3, 2, 1]
    assert results.field("rejected_by").to_pylist() == ["base", "a", "b", "c"]


def test_greedy_order_counts_only_marginal_rejections():
    # Rule 1 rejects more rows than rule 2, but the cheaper rule 0 already rejects all of them.
    outcomes = {
        frozenset({0, 1}): 50,
        frozenset({2}): 10,
        frozenset({3}): 30,
        frozenset(): 100,
    }
    assert greedy_rule_order([1, 2, 2, 60], outcomes) == [0, 2, 3, 1]


def test_order_rules_prioritizes_rule_that_rejects_sampled_rows(spark):
    docs_df = documents(spark, [LOW_QUALITY_TEXTS["shouting"], random_text(100)] * 100)
    assert order_rules(docs_df, sample_rows=50)[0].name == "shouting"


def test_edge_case_rows(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *LOW_QUALITY_TEXTS.values(),
                random_text(49),
                random_text(50),
            ]
        )
    ]
    rows += [(None, random_text(700_000)), *[(7, random_text(80))] * 2]
    docs_df = with_clashing_columns(documents(spark, rows))
    evaluated = collect_dicts(evaluate_quality(docs_df))
    assert len(evaluated) == len(rows)
    assert all(
        reference_metrics(row["text"]).items() <= row.items() and row["row"] == "my row"
        for row in evaluated
    )
    filtered_df = filter_by_quality(docs_df, ALL_RULES)
    assert filtered_df.schema == docs_df.schema
    assert collect_sorted(filtered_df, "doc_id", "kept") == [
        (doc_id, "my kept") for doc_id in (None, 7, 7, len(rows) - 4)
    ]
    assert physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_empty_input(spark):
    assert collect_dicts(evaluate_quality(documents(spark, []))) == []
