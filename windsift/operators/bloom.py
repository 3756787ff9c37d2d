"""Bloom filter membership tests against a key set of any size, without shuffling the filtered rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An 8 MB filter. The false positive rate is about 1% with five million keys and one in six with sixteen million.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


def bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    how: str = "left_semi",
    n_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return the rows whose key may be in `keys_df` or, with "left_anti", those whose key definitely is not.

    Builds a blocked Bloom filter in which each key sets a few bits in one of `n_words` 64-bit words. The filter is a
    table with one row per non-empty word, so its broadcast size is bounded regardless of the number of keys. More keys
    only raise the false positive rate. Because the test is a broadcast semi-join, it is pushed down to the scans.
    """
    word_index, mask = _place(
        [F.col(key).try_cast(dict(df.dtypes)[key]) for key in on], n_words
    )
    filter_df = keys_df.groupBy(word_index.alias("_bloom_word")).agg(
        F.bit_or(mask).alias("_bloom_bits")
    )
    word_index, mask = _place([F.col(key) for key in on], n_words)
    missing_bits = mask.bitwiseAND(F.bitwise_not(filter_df["_bloom_bits"]))
    return df.join(
        F.broadcast(filter_df),
        (word_index == filter_df["_bloom_word"]) & (missing_bits == 0),
        how,
    )


def _place(key: Sequence[Column], n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    return F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(n_words)), mask
