"""Heuristic document quality filtering with a short-circuiting cascade of rules.

Base metrics are computed for every text. Texts that pass the base check are evaluated against each rule in turn until
one rejects them. Rules are ordered greedily on a sample, always picking the rule that rejects the most remaining texts
per second of CPU time. The order affects the cost and which rule a rejection is attributed to, but never whether a
text is kept.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from time import thread_time
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from windsift.llm import batches
from windsift.llm.expressions import text_or_empty, expand_struct
from windsift.llm.toxicity import fit_lexicon

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 2000

# Characters typical of menus, tables and spam.
SYMBOLS = "#*$%&|<>"

_TRIAL_ROWS = 500
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, rejected_by string"
)


class Rule(NamedTuple):
    """A named quality check. `rejects` takes a batch with `text` and the base metrics and returns a rejection mask."""

    name: str
    rejects: Callable[[pa.RecordBatch], np.ndarray]


def _ratio(
    texts: pa.RecordBatch, numerator_col: str, denominator_col: str
) -> np.ndarray:
    return texts[numerator_col].to_numpy() / texts[denominator_col].to_numpy()


def _count_matches(texts: pa.RecordBatch, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(texts["text"], pattern).to_numpy()


def _match_rate(
    texts: pa.RecordBatch, pattern: str, denominator_col: str
) -> np.ndarray:
    return _count_matches(texts, pattern) / texts[denominator_col].to_numpy()


def _has_abnormal_word_length(texts: pa.RecordBatch) -> np.ndarray:
    mean_length = _ratio(texts, "word_chars", "n_words")
    return (mean_length < 2) | (mean_length > 15)


RULES = (
    Rule("symbols", lambda texts: _ratio(texts, "n_symbols", "n_words") > 0.1),
    Rule("word_length", _has_abnormal_word_length),
    Rule(
        "duplicate_lines", lambda texts: _ratio(texts, "n_dup_lines", "n_lines") > 0.5
    ),
    Rule("shouting", lambda texts: _match_rate(texts, r"\p{Lu}{2,}", "n_words") > 0.3),
    Rule("numbers", lambda texts: _match_rate(texts, r"\pN", "word_chars") > 0.4),
    Rule(
        "bullets", lambda texts: _match_rate(texts, r"\n[ \t]*[-•‣◦] ", "n_lines") > 0.9
    ),
    Rule(
        "ellipses",
        lambda texts: _match_rate(texts, r"(?m)(?:\.\.\.|…)[ \t\r]*$", "n_lines") > 0.3,
    ),
    Rule("placeholder", lambda texts: _count_matches(texts, r"(?i)lorem ipsum") > 0),
)


def with_abuse_rule(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Return the default rules plus an abuse rule fitted on `docs` and `labels` (see `toxicity`)."""
    return [*RULES, Rule("abuse", fit_lexicon(docs, labels).rejects)]


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add quality metrics and a verdict for each row's `text`, replacing any columns with the same names.

    Words are delimited by ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in words),
    `n_symbols`, `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines that duplicate an earlier one) and
    `n_repeat_words` (words covered by a repeated trigram). `base_failed` flags too few words or too many repeated
    words. `kept` is true if every check passed; otherwise `rejected_by` is "base" or the name of the rejecting rule.

    Null and empty texts have all-zero metrics and fail the base check. Long texts are not truncated and need about
    20 times their size in task memory. Rows are evaluated independently, so duplicates get the same verdict and other
    columns have no effect. Empty input returns an empty DataFrame.
    """
    return expand_struct(
        docs, _verdict_column(docs, order_rules(docs, rules, sample_rows))
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, without adding any columns."""
    return docs.where(
        _verdict_column(docs, order_rules(docs, rules, sample_rows))["kept"]
    )


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order the rules by rejections per second, profiled on a random sample of about `sample_rows` texts."""
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0).select(
        text_or_empty().alias("text")
    )
    # With only a few rows per task, the timings would measure nothing but call overhead.
    sample = sample.repartition(-(-sample_rows // _TRIAL_ROWS))
    schema = "seconds array<double>, rejecters array<array<int>>"
    seconds, rejection_counts = np.zeros(len(rules)), Counter()
    for profile in batches.map_slices(
        sample, partial(_profile_rules, rules), schema
    ).collect():
        seconds += profile.seconds
        rejection_counts.update(map(frozenset, profile.rejecters))
    return [rules[index] for index in greedy_rule_order(seconds, rejection_counts)]


def greedy_rule_order(
    costs: Sequence[float], rejection_counts: Mapping[frozenset[int], int]
) -> list[int]:
    """Order rules greedily, given their costs and how many texts each set of rules rejected. Ties go to the cheapest."""
    order: list[int] = []

    def score_rule(rule: int) -> tuple[float, float]:
        new_rejections = sum(
            count
            for rules, count in rejection_counts.items()
            if rule in rules and rules.isdisjoint(order)
        )
        return new_rejections / max(costs[rule], 1e-9), -costs[rule]

    while candidates := [rule for rule in range(len(costs)) if rule not in order]:
        order.append(max(candidates, key=score_rule))
    return order


def compute_base_metrics(texts: pa.Array) -> pa.RecordBatch:
    """Return a batch of the texts with their base metrics and `base_failed` flag. Texts must be non-null."""
    words = batches.Words.split(texts)
    word_bytes, byte_bounds = batches.to_bytes(words.distinct)
    symbol_counts = batches.segment_sums(
        np.isin(word_bytes, list(SYMBOLS.encode())), byte_bounds
    )
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeat_words(words)
    n_lines, n_dup_lines = _count_lines(texts)
    return pa.record_batch(
        {
            "text": texts,
            "n_words": n_words,
            "word_chars": batches.segment_sums(
                pc.utf8_length(words.distinct).to_numpy()[words.codes], words.bounds
            ),
            "n_symbols": batches.segment_sums(symbol_counts[words.codes], words.bounds),
            "n_lines": n_lines,
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words,
            "base_failed": (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        }
    )


def run_cascade(rules: Sequence[Rule], texts: pa.Array) -> pa.StructArray:
    """Return metrics and verdicts for non-null texts. Each rule runs only on texts that passed all earlier checks."""
    metrics = compute_base_metrics(texts)
    kept = ~metrics["base_failed"].to_numpy(zero_copy_only=False)
    rejected_by = np.where(kept, None, "base")
    remaining = metrics.filter(kept)
    for rule in rules:
        if len(remaining) and (reject_mask := rule.rejects(remaining)).any():
            rejected_indices = np.flatnonzero(kept)[reject_mask]
            kept[rejected_indices], rejected_by[rejected_indices] = False, rule.name
            remaining = remaining.filter(~reject_mask)
    metric_columns = {
        name: metrics[name] for name in metrics.schema.names if name != "text"
    }
    return batches.to_struct(
        **metric_columns, kept=kept, rejected_by=pa.array(rejected_by, pa.string())
    )


def _verdict_column(docs: DataFrame, rules: Sequence[Rule]) -> Column:
    return batches.text_udf(
        docs.sparkSession, partial(run_cascade, rules), _VERDICT_SCHEMA
    )(text_or_empty())


def _profile_rules(rules: Sequence[Rule], sample: pa.RecordBatch) -> pa.RecordBatch:
    """Profile the texts that pass the base check. Return one row: CPU time per rule and rejecting rules per text."""
    metrics = compute_base_metrics(sample["text"])
    texts = metrics.filter(pc.invert(metrics["base_failed"]))
    seconds = []
    reject_masks = np.zeros((len(texts), len(rules)), bool)
    for index, rule in enumerate(rules):
        start_time = thread_time()
        reject_masks[:, index] = rule.rejects(texts)
        seconds.append(thread_time() - start_time)
    rejecting_rules = [np.flatnonzero(mask).tolist() for mask in reject_masks]
    return pa.record_batch(
        {
            "seconds": pa.array([seconds], pa.list_(pa.float64())),
            "rejecters": pa.array([rejecting_rules], pa.list_(pa.list_(pa.int32()))),
        }
    )


def _count_repeat_words(words: batches.Words) -> np.ndarray:
    doc_indices = batches.segment_ids(words.bounds)
    vocab_size = len(words.distinct)
    # Factorising the bigrams keeps the collision-free (document, trigram) key within 64 bits.
    bigram_codes = pd.factorize(
        (doc_indices[:-2] * vocab_size + words.codes[:-2]) * vocab_size
        + words.codes[1:-1]
    )[0]
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_codes = (bigram_codes * vocab_size + words.codes[2:])[starts]
    repeated_starts = starts[pd.Index(trigram_codes).duplicated(keep=False)]
    covered = np.zeros(len(doc_indices), bool)
    covered[np.add.outer(repeated_starts, [0, 1, 2])] = True
    return batches.segment_sums(covered, words.bounds)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts[:, index] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]
