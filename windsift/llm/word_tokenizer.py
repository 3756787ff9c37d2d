"""Encode texts with a `tokenizers` file, caching token ids per word to avoid repeated tokenization."""

import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from windsift.llm import batches

CACHED_WORDS = 600_000
_IDLE_SECONDS = 3
_eviction_timers: list[Timer] = []

# The serialized pipeline steps of a tokenizer that ignores case and whitespace and splits words at punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_TRAILING_PUNCTUATION = "!#$%&*,.:;?"
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class WordTokenizer:
    """Produces the same ids as `tokenizers` with no special tokens added, as little-endian 32-bit integers.

    If the tokenizer config shows that words are encoded independently, ids are cached per word.
    Otherwise, full texts are passed to the underlying tokenizer.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text("utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(config_json))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as one binary value containing its token ids."""
        if not self._wordwise:
            return self._ask(texts.to_pylist())
        words = batches.Words.split(texts)
        # "Word", "word" and "word," can share a cache entry: the tokenizer lowercases and splits punctuation anyway.
        stems = pc.ascii_rtrim(words.distinct, _TRAILING_PUNCTUATION)
        is_latin = pc.match_substring_regex(stems, _LATIN_WORD)
        data, bounds = batches.to_bytes(
            pc.if_else(is_latin, pc.utf8_lower(words.distinct), words.distinct)
        )
        split_offsets = np.repeat(bounds, 2)[1:]
        split_offsets[1::2] = (
            bounds[:-1]
            + pc.binary_length(pc.if_else(is_latin, stems, words.distinct)).to_numpy()
        )
        stems_and_suffixes = batches.from_bytes(data, split_offsets).view(
            pa.large_string()
        )
        parts = batches.Words.encode(stems_and_suffixes, 2 * np.arange(len(bounds)))
        ids_by_word = batches.decode_codes(
            self._recall(parts.distinct), parts.codes, parts.bounds
        )
        return batches.decode_codes(ids_by_word, words.codes, words.bounds)

    def _recall(self, distinct: pa.Array) -> pa.Array:
        words = distinct.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(ids, None))
        ids[misses] = self._ask(words[misses].tolist()).to_numpy(zero_copy_only=False)
        if len(self._known) + len(misses) > CACHED_WORDS:
            # Evict the newest entries: frequent words are cached early, so later ones are less likely to be reused.
            for _ in range(min(len(misses), len(self._known))):
                self._known.popitem()
        self._known.update(zip(words[misses[:CACHED_WORDS]], ids[misses]))
        return pa.array(ids, pa.large_binary())

    def _ask(self, texts: list[str]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        batch_results = (
            encode(texts[i : i + 4096], add_special_tokens=False)
            for i in range(0, len(texts), 4096)
        )
        token_ids = [encoding.ids for encoding in chain.from_iterable(batch_results)]
        bounds = batches.sizes_to_bounds(
            np.fromiter(map(len, token_ids), np.int64, len(token_ids))
        )
        return batches.from_bytes(
            np.fromiter(chain.from_iterable(token_ids), "<u4", bounds[-1]), bounds
        )


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """Load the worker's tokenizer, reusing its word cache across tasks. It uses one core, matching a task's share."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


@contextmanager
def borrowed_tokenizer(path: str) -> Iterator[WordTokenizer]:
    """Yield the worker's tokenizer for one task, then evict it and its word cache after an idle timeout."""
    while _eviction_timers:
        _eviction_timers.pop().cancel()
    try:
        yield load_tokenizer(path)
    finally:
        eviction_timer = Timer(_IDLE_SECONDS, _evict_tokenizers)
        eviction_timer.daemon = True
        eviction_timer.start()
        _eviction_timers.append(eviction_timer)


def _evict_tokenizers() -> None:
    load_tokenizer.cache_clear()
    batches.release_memory()


def _is_wordwise(config: dict) -> bool:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and pre_tokenizers[:1] == [_WORDWISE_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
