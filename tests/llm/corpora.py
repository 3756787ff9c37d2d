"""Small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\tTHREE\n",
    "  leading and trailing  ",
    "no break spaces\u0085are\x1cnot white space here",
    "naïve ÉCOLE Straße İstanbul ΟΔΟΣ é J̌",
    "日本語の文章には空白がありません。二つ目の文、そして終わり。",
    "emoji 👩‍👩‍👧 🦩 and \x00 a null byte �",
    "▁ marks ▁▁spaces▁ <s> </s> <unk> <0x41>",
    "a<|endoftext|>b <|startoftext|>. <|ENDOFTEXT|> it's we'LL 12,345.6!?",
]

# Column names the operators use for intermediate and output columns, for testing name collisions.
CLASHING_COLUMNS = (
    "row piece size digest owner set_id bucket fragment start length group side kept spans n_words n_bytes ids "
    "n_removed rest count _key _ranges _fields _place _draw _group"
).split()


def random_text(n_words, seed=0, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def _make_word(word_id):
    syllables = "ba de fi go hu ka lé mi no pu ra sü ti vo wa zen".split()
    return "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")


def apply_random_edits(text, n_edits, seed):
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = _make_word(rng.randrange(10**6))
    return " ".join(words)


def documents(spark, rows, n_partitions=3):
    """Build a (`doc_id`, `text`) DataFrame from tuples, or from plain texts with their index as the id."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, "doc_id bigint, text string", rows).repartition(n_partitions)


def with_clashing_columns(df, names=CLASHING_COLUMNS):
    return df.withColumns({name: F.lit(f"my {name}") for name in names})


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def collect_dicts(df):
    return df.toArrow().to_pylist()
