"""Learn a language-agnostic toxicity lexicon from labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsift.llm import batches
from windsift.llm.expressions import text_or_empty
from windsift.llm.runtime import store
from windsift.llm.shingles import shingle_sets

SAMPLE_ROWS = 10_000
MAX_CUES = 5000
MIN_CUES, WORDS_PER_CUE = 2, 500

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_LEAST_TOXIC, _LEAST_RATIO = 4, 30


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of `cues`: lowercase words, delimited by ASCII whitespace or punctuation, that indicate toxicity."""

    cues: tuple[str, ...]

    def rejects(self, texts: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask of the toxic texts, for use as a quality rule. Texts must be non-null.

        Most cues also have a benign meaning, so a text needs at least two distinct cues and one match per 500 words.
        """
        words = _split_lowercase_words(texts["text"])
        vocab_cue_ids = pc.index_in(
            words.distinct, pa.array(self.cues, words.distinct.type)
        )
        cue_ids = vocab_cue_ids.fill_null(-1).to_numpy()[words.codes]
        positions = np.flatnonzero(cue_ids >= 0)
        row_indices = np.searchsorted(words.bounds, positions, "right") - 1
        n_distinct_cues = np.bincount(
            np.unique(row_indices << 32 | cue_ids[positions]) >> 32,
            minlength=len(texts),
        )
        meets_density = WORDS_PER_CUE * np.bincount(
            row_indices, minlength=len(texts)
        ) >= np.diff(words.bounds)
        return (n_distinct_cues >= MIN_CUES) & meets_density


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> Lexicon:
    """Fit a lexicon of the words whose document frequency is at least 30 times higher in toxic than in clean texts.

    `docs` has `doc_id` and `text`, and `labels` has `doc_id` and `toxic` (0 or 1). At most `sample_rows` labelled ids
    are sampled. A cue must appear in at least four toxic texts. Texts are deduplicated by their minimum shingle, so
    that ordinary words in a heavily duplicated text don't become cues. Label rows with nulls are ignored, and an id
    with conflicting labels is treated as toxic. Null texts have no words, long texts are not truncated, and other
    columns are never read. The lexicon is empty unless both classes are present.
    """
    labels_by_id = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    sample = (
        labels_by_id.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("text", text_or_empty())
    )
    features = batches.map_slices(
        texts, _extract_features, "toxic boolean, family long, words string"
    )
    deduped = store(
        features.groupBy("toxic", "family").agg(F.min("words").alias("words")),
        "labelled",
    )

    count_aggs = [
        F.count_if("toxic").alias("toxic"),
        F.count_if(~F.col("toxic")).alias("clean"),
    ]
    n_toxic, n_clean = deduped.agg(*count_aggs).first()
    doc_freq = (
        deduped.select("toxic", F.explode(F.split("words", " ")).alias("word"))
        .groupBy("word")
        .agg(*count_aggs)
    )
    meets_ratio = F.col("toxic") * n_clean >= _LEAST_RATIO * n_toxic * (
        F.col("clean") + 1
    )
    cues = (
        doc_freq.filter((F.col("toxic") >= _LEAST_TOXIC) & meets_ratio)
        .orderBy(F.desc("toxic"), "word")
        .take(MAX_CUES)
    )
    return Lexicon(tuple(row.word for row in cues))


def _split_lowercase_words(texts: pa.Array) -> batches.Words:
    words = batches.Words.split(batches.translate(texts, _SEPARATORS_TO_SPACES))
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def _extract_features(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = _split_lowercase_words(docs["text"])
    vocab = words.distinct.to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "toxic": docs["toxic"],
            "family": np.array(
                [shingles[:1].sum() for shingles in shingle_sets(docs["text"], 5)]
            ),
            "words": [
                " ".join(sorted(set(vocab[codes])))
                for codes in np.split(words.codes, words.bounds[1:-1])
            ],
        }
    )
