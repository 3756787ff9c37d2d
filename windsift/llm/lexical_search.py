"""BM25 ranking of a corpus against a set of query items, without indexing the corpus.

The query terms are compiled into one Aho-Corasick automaton, which is broadcast. Separator characters are normalized
to spaces and every term is padded with a space on each side, so a single pass over a text finds exactly the whole-term
matches. The automaton outputs term ids, which an inverted index maps to the items that contain the term.

The corpus is scanned twice and never shuffled: once to compute statistics and once to score, with each task keeping
only its top-k documents per item. Items are processed in bounded blocks to limit the broadcast size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import floor, log
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.llm import batches
from windsift.llm.batches import BatchStream
from windsift.llm.expressions import text_or_empty
from windsift.llm.runtime import store, top_per_group

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + _SEPARATORS,
    ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPACE_BYTE = ord(" ")
# Per-item overhead added to the text size when filling a block, since every task keeps a top-k list per item.
_ITEM_BYTES = 64
_SCORES_PER_BATCH = 1 << 19
# Sentinel term ids used to aggregate the corpus totals together with the document frequencies.
_DOCUMENTS, _LENGTH = -2, -1
_HITS_SCHEMA = "item long, doc_id long, score long"


class TermFrequencies(NamedTuple):
    """Each text's length in terms (`lengths`), with ragged arrays of its matched query `terms` and their `counts`."""

    lengths: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class CorpusStatistics(NamedTuple):
    """The number of `documents` with at least one term, their total `length`, and the query terms' IDF `weights`."""

    documents: int
    length: int
    weights: np.ndarray


class TermAutomaton:
    """Matches the terms of a block of query items against texts.

    Attributes:
        items: the items' numeric ids.
        bounds, holders, repeats: inverted index in CSR layout: term offsets, indices into `items`, and term counts.
    """

    def __init__(self, items: Sequence[tuple[int, str]]) -> None:
        self.items = np.array([item_id for item_id, _ in items], np.int64)
        words = batches.Words.split(
            batches.translate(
                pa.array([text for _, text in items], pa.string()), _NORMALIZATION_TABLE
            )
        )
        unique_codes, term_ids = np.unique(words.codes, return_inverse=True)
        pairs, self.repeats = np.unique(
            term_ids * len(items) + batches.segment_ids(words.bounds),
            return_counts=True,
        )
        self.bounds = batches.sizes_to_bounds(np.bincount(pairs // len(items)))
        self.holders = pairs % len(items)
        self.n_terms = len(unique_codes)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(
            words.distinct.take(unique_codes).cast(pa.large_binary()).to_pylist()
        ):
            self._automaton.add_word(_decode_and_pad(term), term_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> TermFrequencies:
        """Compute each text's length in terms and its query term frequencies. Texts must be non-null."""
        data, bounds = batches.to_bytes(batches.translate(texts, _NORMALIZATION_TABLE))
        padded = np.insert(data, bounds[:-1], _SPACE_BYTE)
        term_starts = np.flatnonzero(
            (padded[:-1] == _SPACE_BYTE) & (padded[1:] != _SPACE_BYTE)
        )
        lengths = np.diff(np.searchsorted(term_starts, bounds + np.arange(len(bounds))))

        matches = [
            self._terms_in(text.tobytes()) for text in np.split(data, bounds[1:-1])
        ]
        text_indices = batches.segment_ids(
            batches.sizes_to_bounds([len(terms) for terms in matches])
        )
        pairs, counts = np.unique(
            text_indices << 32 | np.concatenate(matches), return_counts=True
        )
        return TermFrequencies(
            lengths,
            np.searchsorted(pairs >> 32, np.arange(len(bounds))),
            pairs & 0xFFFFFFFF,
            counts,
        )

    def _terms_in(self, text: bytes) -> np.ndarray:
        return np.fromiter(
            map(
                itemgetter(1),
                self._automaton.iter(_decode_and_pad(text)) if self.n_terms else (),
            ),
            np.int64,
        )


@dataclass(frozen=True)
class LexicalSearch:
    """BM25 search using integer arithmetic, so scores do not depend on summation order.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given `N` documents with `L`
    terms in total, a term with document frequency `df` has weight `floor(1000 * ln((2N + 2) / (2df + 1)))`. For each
    occurrence of the term in an item, a document of length `n` with term frequency `tf` scores that weight times
    `tf / (tf + k1 * (1 - b + b * n * N / L))` in millionths, with the inner bracket in whole percent. Divisions floor.

    Attributes:
        top: number of documents to return per item.
        k1_tenths: term frequency saturation parameter `k1`, in tenths.
        b_percent: document length normalization parameter `b`, in percent.
        block_bytes: maximum item text per automaton, unless a single item is larger. This does not affect results.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            self.top < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
            or self.block_bytes < 1
        ):
            raise ValueError(f"Impossible parameters: {self}")

    def rank(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the `rank`, `doc_id` and `score` of the top `docs` for each row of `items` (`item_id`, `text`).

        Only positive scores are returned, so an item may get fewer than `top` documents or none. Ties are broken by
        ascending id, nulls last. A null or empty text has no terms. Long texts are not truncated and need about 10
        times their size in task memory. Every row is a separate document or item, including duplicates and rows with
        null ids. Other columns are ignored, regardless of their names. If either input is empty, so is the result.
        """
        indexed_items = items.select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            text_or_empty().alias("text"),
        )
        indexed_items = store(indexed_items, "items")
        empty_df = docs.sparkSession.createDataFrame(
            [], f"{_HITS_SCHEMA}, rank int"
        ).limit(0)
        ranked = reduce(
            DataFrame.union,
            (self._rank_block(docs, block) for block in self._blocks(indexed_items)),
            empty_df,
        )
        return ranked.join(indexed_items, "item").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _blocks(self, items: DataFrame) -> Iterator[TermAutomaton]:
        with_sizes = items.select(
            "item", "text", (F.octet_length("text") + _ITEM_BYTES).alias("size")
        )
        total_bytes = with_sizes.agg(F.zeroifnull(F.sum("size"))).first()[0]
        block, used_bytes = [], 0
        for item_id, text, size in with_sizes.repartition(
            total_bytes // self.block_bytes + 1, "item"
        ).toLocalIterator():
            if block and used_bytes + size > self.block_bytes:
                yield TermAutomaton(block)
                block, used_bytes = [], 0
            block.append((item_id, text))
            used_bytes += size
        if block:
            yield TermAutomaton(block)

    def _rank_block(self, docs: DataFrame, automaton: TermAutomaton) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)
        try:
            hits = batches.map_stream(
                texts,
                partial(
                    self._best_hits,
                    automaton_bc,
                    _compute_corpus_statistics(texts, automaton_bc),
                ),
                _HITS_SCHEMA,
            )
            return store(
                top_per_group(
                    hits,
                    "item",
                    [F.desc("score"), F.asc_nulls_last("doc_id")],
                    self.top,
                ),
                "ranked",
            )
        finally:
            automaton_bc.destroy()

    def _best_hits(
        self, shared: Broadcast, corpus_stats: CorpusStatistics, stream: BatchStream
    ) -> BatchStream:
        automaton = shared.value
        top_k = _TopKAccumulator(len(automaton.items), self.top)
        for docs in batches.text_slices(stream):
            term_freqs = automaton.scan(docs["text"])
            doc_costs = batches.segment_sums(
                np.diff(automaton.bounds)[term_freqs.terms], term_freqs.bounds
            ) + len(automaton.items)
            for doc_slice in batches.slices_by_size(doc_costs, _SCORES_PER_BATCH):
                top_k.offer(
                    docs["doc_id"][doc_slice],
                    self._scores(automaton, corpus_stats, term_freqs, doc_slice),
                )
        yield top_k.as_batch(automaton.items)

    def _scores(
        self,
        automaton: TermAutomaton,
        corpus_stats: CorpusStatistics,
        term_freqs: TermFrequencies,
        doc_slice: slice,
    ) -> np.ndarray:
        """Return a score matrix with one row per document in `doc_slice` and one column per item."""
        bounds = term_freqs.bounds[doc_slice.start : doc_slice.stop + 1]
        n_items = len(automaton.items)
        terms = term_freqs.terms[bounds[0] : bounds[-1]]
        counts = term_freqs.counts[bounds[0] : bounds[-1]]
        doc_indices = batches.segment_ids(bounds)
        scaled_lengths = (
            term_freqs.lengths[doc_slice].astype(object)
            * self.b_percent
            * corpus_stats.documents
            // max(corpus_stats.length, 1)
        )
        length_norms = self.k1_tenths * (
            100 - self.b_percent + scaled_lengths.astype(np.int64)
        )
        term_scores = corpus_stats.weights[terms] * (
            10**9 * counts // (1000 * counts + length_norms[doc_indices])
        )

        n_postings = automaton.bounds[terms + 1] - automaton.bounds[terms]
        posting_indices = np.repeat(
            automaton.bounds[terms] - batches.sizes_to_bounds(n_postings)[:-1],
            n_postings,
        ) + np.arange(n_postings.sum())
        flat_indices = (
            np.repeat(doc_indices * n_items, n_postings)
            + automaton.holders[posting_indices]
        )
        scores = np.zeros(len(length_norms) * n_items, np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(term_scores, n_postings) * automaton.repeats[posting_indices],
        )
        return scores.reshape(-1, n_items)


class _TopKAccumulator:
    """Tracks the `top` highest-scoring documents seen so far for each item."""

    def __init__(self, n_items: int, top: int) -> None:
        self._top = top
        self._least = np.ones(n_items, np.int64)
        # One column per hit. The rows are the sort keys: item, negated score, null-id flag and document id.
        self._hits = np.empty((4, 0), np.int64)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        doc_indices, item_indices = np.nonzero(scores >= self._least)
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        ids = doc_ids.fill_null(0).to_numpy()
        if len(doc_indices):
            self._hits = np.hstack(
                [
                    self._hits,
                    [
                        item_indices,
                        -scores[doc_indices, item_indices],
                        null_mask[doc_indices],
                        ids[doc_indices],
                    ],
                ]
            )
        if self._hits.shape[1] > 2 * self._top * len(self._least):
            self._trim()

    def as_batch(self, item_ids: np.ndarray) -> pa.RecordBatch:
        self._trim()
        item_indices, negated_scores, null_mask, ids = self._hits
        return pa.record_batch(
            {
                "item": item_ids[item_indices],
                "doc_id": pa.array(ids, mask=null_mask > 0),
                "score": -negated_scores,
            }
        )

    def _trim(self) -> None:
        hits = self._hits[:, np.lexsort(self._hits[::-1])]
        ranks = np.arange(1, hits.shape[1] + 1) - np.searchsorted(hits[0], hits[0])
        self._hits, kth_hits = hits[:, ranks <= self._top], hits[:, ranks == self._top]
        self._least[kth_hits[0]] = -kth_hits[1]


def _decode_and_pad(normalized: bytes) -> str:
    return f" {normalized.decode('latin-1')} "


def _compute_corpus_statistics(texts: DataFrame, shared: Broadcast) -> CorpusStatistics:
    partial_counts = batches.map_stream(
        texts.select("text"),
        partial(_count_document_frequencies, shared),
        "term long, count long",
    )
    totals = store(
        partial_counts.groupBy("term").agg(F.sum("count").alias("count")), "statistics"
    ).toArrow()
    counts = np.zeros(shared.value.n_terms + 2, np.int64)
    counts[totals["term"].to_numpy()] = totals["count"].to_numpy()
    *doc_freqs, n_docs, total_length = counts.tolist()
    weights = [
        floor(1000 * log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return CorpusStatistics(n_docs, total_length, np.array(weights, np.int64))


def _count_document_frequencies(shared: Broadcast, stream: BatchStream) -> BatchStream:
    counts = np.zeros(shared.value.n_terms + 2, np.int64)
    for docs in batches.text_slices(stream):
        term_freqs = shared.value.scan(docs["text"])
        np.add.at(counts, term_freqs.terms, 1)
        counts[[_DOCUMENTS, _LENGTH]] += (
            np.count_nonzero(term_freqs.lengths),
            term_freqs.lengths.sum(),
        )
    yield pa.record_batch({"term": np.flatnonzero(counts), "count": counts[counts > 0]})
