"""Encode text as fixed-width symbols, so that passages with the same word count have the same length.

Words are delimited by ASCII whitespace. Each is encoded as three 32-bit hashes: its head, the whole word, and its tail.
The head and tail extend inward to the nearest internal punctuation, so those of `said:"Stop` are `said` and `Stop`.
A passage starts at a tail and ends at a head, so it matches regardless of the quotes or brackets attached to its ends.
"""

import re
from collections.abc import Iterator
from functools import cache
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windsift.llm import batches

SYMBOL_BYTES = 4

_SYMBOLS_PER_WORD = 3
_HEAD_PATTERN = re.compile(r"\W*\w*")
_IS_SPACE = np.isin(np.arange(256), list(whitespace.encode()))
_HASH_BASE = 0x9E3779B97F4A7C15


def encode(texts: pa.Array) -> pa.Array:
    """Encode each non-null UTF-8 text as one binary value containing its symbols."""
    words = batches.Words.split(texts.cast(pa.string()))
    symbols = _symbols(words.distinct).take(words.codes, axis=0)
    return batches.from_bytes(symbols.ravel(), _SYMBOLS_PER_WORD * words.bounds).cast(
        pa.binary()
    )


def passage_length(n_words: int) -> int:
    """Return the number of symbols in a passage of two or more words."""
    return _SYMBOLS_PER_WORD * (n_words - 2) + 2


def passage_spans(
    text: bytes, n_words: int, start_ranges: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the byte spans of duplicate passages, given the maximal symbol ranges where a duplicate substring starts.

    The first and last words are included in full if they match in full, otherwise only their tail or head is included.
    """
    is_space = _IS_SPACE.take(np.frombuffer(b" %b " % text, np.uint8))
    word_spans = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)
    for start, stop in start_ranges:
        first = start // _SYMBOLS_PER_WORD
        last = stop // _SYMBOLS_PER_WORD - 1
        if first > last:
            continue
        (begin, first_end), (last_begin, end) = (
            word_spans[first].tolist(),
            word_spans[last + n_words - 1].tolist(),
        )
        if start % _SYMBOLS_PER_WORD == _SYMBOLS_PER_WORD - 1:
            begin = first_end - len(_tail(text[begin:first_end].decode()).encode())
        if stop % _SYMBOLS_PER_WORD == 0:
            end = last_begin + len(_head(text[last_begin:end].decode()).encode())
        yield begin, end


def _symbols(words: pa.Array) -> np.ndarray:
    """Return one row of hashes per word, computed from the prefix sums of a single polynomial rolling hash."""
    code_points = np.frombuffer(
        batches.to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    bounds = batches.sizes_to_bounds(pc.utf8_length(words).to_numpy())
    starts, stops = bounds[:-1], bounds[1:]
    transitions = np.diff(
        _word_character_mask().take(code_points), prepend=np.int8(0), append=np.int8(0)
    )
    run_starts = transitions > 0
    run_stops = transitions < 0
    run_starts[bounds] = run_stops[bounds] = True
    run_starts = np.flatnonzero(run_starts)
    run_stops = np.flatnonzero(run_stops)
    head_stops = run_stops[np.searchsorted(run_stops, np.minimum(starts + 1, stops))]
    tail_starts = run_starts[
        np.searchsorted(run_starts, np.maximum(stops - 1, starts), "right") - 1
    ]

    powers, inv_powers = (
        np.cumprod(
            np.full(len(code_points) + 1, pow(_HASH_BASE, sign, 1 << 64), np.uint64)
        )
        for sign in (1, -1)
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum((code_points + 1) * powers[1:], out=prefix_sums[1:])
    begins = np.stack([starts, starts, tail_starts], axis=1)
    ends = np.stack([head_stops, stops, stops], axis=1)
    # Seed each symbol type differently so that matching sequences start at the same position within a word.
    hashes = (prefix_sums[ends] - prefix_sums[begins]) * inv_powers[begins] + np.arange(
        _SYMBOLS_PER_WORD, dtype=np.uint64
    )
    for _ in range(2):
        hashes = (hashes ^ hashes >> 29) * np.uint64(_HASH_BASE)
    return (hashes >> 32).astype("<u4")


@cache
def _word_character_mask() -> np.ndarray:
    """Return a lookup table by code point that is 1 for letters, digits and the underscore."""
    return np.fromiter(
        (char.isalnum() or char == "_" for char in map(chr, range(0x110000))), np.int8
    )


def _head(word: str) -> str:
    return _HEAD_PATTERN.match(word).group()


def _tail(word: str) -> str:
    return _head(word[::-1])[::-1]
