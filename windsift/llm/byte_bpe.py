"""Byte-level BPE tokenizer loaded from a merge ranks file."""

import re
from base64 import b64decode
from functools import lru_cache
from pathlib import Path

import tiktoken

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# The pre-tokenization the ranks were trained with: contractions, letters, digits, other symbols, whitespace.
PRE_TOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# tiktoken's regex engine overflows its stack on a million consecutive spaces, unless they end the text.
_SAFE_LENGTH = 500_000
_WHITESPACE_SPLIT_PATTERN = re.compile(
    r"(?<=[^\S\x1c-\x1f]{8})(?=[^\S\x1c-\x1f][\S\x1c-\x1f])"
)


class ByteTokenizer:
    """BPE tokenizer without special tokens. `size` is the first token id not used by the ranks file."""

    def __init__(self, path: str) -> None:
        lines = Path(path).read_bytes().splitlines()
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            path,
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.size = self._encoding.n_vocab

    def encode(self, text: str) -> list[int]:
        """Encode a text of any length as token ids."""
        if len(text) < _SAFE_LENGTH:
            return self._encoding.encode_ordinary(text)
        return [
            token
            for chunk in _WHITESPACE_SPLIT_PATTERN.split(text)
            for token in self._encoding.encode_ordinary(chunk)
        ]


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> ByteTokenizer:
    """Load the tokenizer, cached per worker process."""
    return ByteTokenizer(path)
