"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Merges are applied by `agenda.MergeTable`, once per distinct word in an Arrow batch. The sentencepiece library loads
the model file and validates each batch: the job fails if the library encodes any word differently.
"""

import re
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from windsift.llm import batches
from windsift.llm.agenda import MergeTable
from windsift.llm.expressions import text_or_empty, expand_struct
from windsift.llm.runtime import resolve_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_CODE_POINTS = 0x110000
_SPACE = ord(" ")
_WORDS_PER_CHECK = 8
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encoder and decoder for one SentencePiece model, without BOS/EOS ids or sampling.

    The model must use BPE with byte fallback, add a dummy prefix space, and apply no other normalisation.
    """

    def __init__(self, path: str) -> None:
        self._library = processor = SentencePieceProcessor(model_file=path)
        self._size = processor.get_piece_size()
        pieces = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in range(self._size)
        ]
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece_id, piece in enumerate(pieces)
            if processor.is_byte(piece_id)
        }
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_pieces = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if (
            len(self._byte_ids) != 256
            or processor.normalize(" Ａ  b\t") != "  Ａ  b\t".replace(" ", SPACE_MARK)
            or any(" " in piece.lstrip(" ") for piece in normal_pieces)
        ):
            raise ValueError(
                f"{path} normalises text, has pieces that span words, or lacks byte fallback"
            )

        # Out-of-vocabulary characters also get symbol ids, offset by the vocabulary size.
        self._symbols = np.arange(self._size, self._size + _CODE_POINTS, dtype=np.int32)
        symbols = {
            char: self._size + ord(char) for piece in normal_pieces for char in piece
        } | normal_pieces
        for char in filter(lambda piece: len(piece) == 1, normal_pieces):
            self._symbols[ord(char)] = normal_pieces[char]
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(self._size)],
            return_inverse=True,
        )[1].tolist()
        self._merges = MergeTable(
            {
                (symbols[piece[:split]], symbols[piece[split:]]): (
                    ranks[piece_id],
                    piece_id,
                )
                for piece, piece_id in normal_pieces.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            }
        )

        surfaces = [
            (piece if piece in normal_pieces else processor.decode([piece_id])).encode()
            for piece_id, piece in enumerate(pieces)
        ]
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        stripped_surfaces = [
            text.removeprefix(b" ") if piece in normal_pieces else text
            for piece, text in zip(pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + stripped_surfaces, pa.large_binary())
        self._visible = np.array(list(map(bool, surfaces)))

    def encode(self, texts: pa.Array, check: bool = True) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        words = _split_words(texts)
        chars = batches.to_bytes(words.distinct)[0].tobytes().decode()
        symbols = self._symbols[np.frombuffer(chars.encode("utf-32-le"), "<u4")]
        bounds = batches.sizes_to_bounds(pc.utf8_length(words.distinct).to_numpy())
        ids_by_word = self._as_ids(*self._merges.merge_words(symbols, bounds))
        if check:
            self._check(words.distinct, ids_by_word)
        data, byte_bounds = batches.to_bytes(
            batches.decode_codes(ids_by_word, words.codes, words.bounds)
        )
        return batches.to_lists(data.view(np.int32), byte_bounds // 4)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to text. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        ids, bounds = batches.from_lists(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"Ids must be from 0 to {self._size - 1}")
        # Strip the prefix space added during encoding from the first visible piece of each text.
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, bounds[:-1])
        ]
        codes = ids.copy()
        codes[first_visible[first_visible < bounds[1:]]] += self._size
        raw = batches.decode_codes(self._surfaces, codes, bounds)
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                _ESCAPED_BYTE.sub("�", text.decode(errors="surrogateescape"))
                for text in raw.to_pylist()
            )

    def _as_ids(self, symbols: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return each word's token ids as one binary value, using byte fallback for out-of-vocabulary characters."""
        unique_symbols, codes = np.unique(symbols, return_inverse=True)
        known_ids = unique_symbols[unique_symbols < self._size]
        oov_code_points = unique_symbols[unique_symbols >= self._size] - self._size
        fallback_ids = [
            [self._byte_ids[byte] for byte in chr(code_point).encode()]
            for code_point in oov_code_points
        ]
        ids = np.concatenate([known_ids, *fallback_ids], dtype=np.int32)
        sizes = np.concatenate(
            [np.ones(len(known_ids), int), np.fromiter(map(len, fallback_ids), int)]
        )
        return batches.decode_codes(
            batches.from_bytes(ids, batches.sizes_to_bounds(sizes)), codes, bounds
        )

    def _check(self, words: pa.Array, ids: pa.Array) -> None:
        """Validate `ids` against sentencepiece, in phrases of a few words. A word ending in a space must end its phrase."""
        data, bounds = batches.to_bytes(words)
        is_phrase_end = data[bounds[1:] - 1] == _SPACE
        is_phrase_end[::-_WORDS_PER_CHECK] = True
        phrases = batches.from_bytes(
            data, np.append(0, bounds[1:][is_phrase_end])
        ).view(pa.large_string())
        # sentencepiece adds the leading space back, unless the remaining text is empty.
        encoded = self._library.encode(
            [text[1:] for text in phrases.to_numpy(zero_copy_only=False)], num_threads=1
        )
        expected = chain.from_iterable(
            phrase_ids or [self._symbols[_SPACE]] for phrase_ids in encoded
        )
        if not np.array_equal(
            np.fromiter(expected, np.int32), batches.to_bytes(ids)[0].view(np.int32)
        ):
            raise RuntimeError(
                "The sentencepiece library encodes this batch otherwise; is it a merge-type model?"
            )


@lru_cache(maxsize=1)
def load_codec(path: str) -> PieceCodec:
    """Load the codec, cached per worker process."""
    return PieceCodec(path)


def encode(
    docs: DataFrame, model_path: str | None = None, check: bool = True
) -> DataFrame:
    """Add or replace an `ids` column with the token ids of each row's full `text`.

    A null or empty text yields an empty list. Rows are encoded independently, so duplicates are kept and other columns
    have no effect. Ties between merges with equal scores go to the leftmost. `check` validates every word against the
    sentencepiece library. A long text needs tens of times its size in task memory. Empty input returns an empty
    DataFrame.
    """
    encode_fn = partial(
        _encode, resolve_tokenizer_path(model_path, DEFAULT_MODEL), check
    )
    return docs.withColumn(
        "ids",
        batches.text_udf(docs.sparkSession, encode_fn, "array<int>")(text_or_empty()),
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace a `decoded` column with the text decoded from each row's `ids`.

    A null list is treated as empty, null ids are skipped, and out-of-range ids raise an error. Rows are decoded
    independently. Empty input returns an empty DataFrame.
    """
    decode_fn = partial(_decode, resolve_tokenizer_path(model_path, DEFAULT_MODEL))
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return df.withColumn(
        "decoded", batches.text_udf(df.sparkSession, decode_fn, "string")(ids)
    )


def round_trip(
    docs: DataFrame, model_path: str | None = None, check: bool = True
) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF."""
    round_trip_fn = partial(
        _round_trip, resolve_tokenizer_path(model_path, DEFAULT_MODEL), check
    )
    round_trip_udf = batches.text_udf(
        docs.sparkSession, round_trip_fn, "ids array<int>, decoded string"
    )
    return expand_struct(docs, round_trip_udf(text_or_empty()))


def _encode(path: str, check: bool, texts: pa.Array) -> pa.Array:
    return load_codec(path).encode(texts, check)


def _decode(path: str, ids: pa.Array) -> pa.Array:
    return load_codec(path).decode(ids)


def _round_trip(path: str, check: bool, texts: pa.Array) -> pa.Array:
    ids = _encode(path, check, texts)
    return batches.to_struct(ids=ids, decoded=_decode(path, ids))


def _split_words(texts: pa.Array) -> batches.Words:
    """Prefix each non-empty text with a space and split before each run of spaces. No piece crosses these splits."""
    data, bounds = batches.to_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    non_empty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][non_empty], _SPACE)
    bounds = bounds + batches.sizes_to_bounds(non_empty)
    is_word_start = data == _SPACE
    is_word_start &= batches.run_start_mask(is_word_start)
    is_word_start[bounds[:-1][non_empty]] = True
    word_bounds = np.append(np.flatnonzero(is_word_start), len(data))
    return batches.Words.encode(
        batches.from_bytes(data, word_bounds).view(pa.large_string()),
        np.searchsorted(word_bounds, bounds),
    )
