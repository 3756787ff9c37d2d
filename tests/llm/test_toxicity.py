"""Tests for the toxicity lexicon on synthetic texts and held-out labels."""

import os

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df
from windsift.llm.queries import read_table
from windsift.llm.toxicity import Lexicon, fit_lexicon

LABELS_SCHEMA = "doc_id bigint, toxic int"
# All abusive text in this module is synthetic test data.
INSULTS = ("clown", "crétin", "trash")


def test_cues_are_words_shared_by_distinct_toxic_texts(spark):
    toxic_texts = [
        f"{random_text(40, seed, 50)} Trash, CRÉTIN, clown! {random_text(9, seed, 10**6)}"
        for seed in range(12)
    ]
    toxic_texts += ["you are trash said the much copied zebra"] * 50
    texts = [
        *toxic_texts,
        *(random_text(50, seed, 50) for seed in range(100, 200)),
        *EDGE_CASE_TEXTS,
        random_text(300_000),
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] * 2 + [(None, 1), (70, None), (0, 0)]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "nobody")]),
        ["toxic", "family", "words"],
    )
    assert sorted(
        fit_lexicon(docs, make_df(spark, LABELS_SCHEMA, labels)).cues
    ) == list(INSULTS)


def test_single_cue_in_benign_context_is_not_rejected():
    benign_texts = [
        f"Trash is collected on Mondays. Put your trash out by seven. {random_text(55)}",
        f"The clown came on, and then another clown. {random_text(55)}",
        f"A clown {random_text(2000)} took out the trash",
        "",
    ]
    batch = pa.record_batch(
        {"text": [*benign_texts, f"{random_text(55)} you Clown, you TRASH!"]}
    )
    assert Lexicon(INSULTS).rejects(batch).tolist() == [False] * len(benign_texts) + [
        True
    ]
    assert not Lexicon(()).rejects(batch).any()
    assert Lexicon(INSULTS).rejects(batch[:0]).tolist() == []


@pytest.mark.parametrize(
    "labels", [[], [1] * 9, [0] * 9], ids=["no labels", "all toxic", "none toxic"]
)
def test_lexicon_is_empty_without_both_label_classes(spark, labels):
    docs = documents(
        spark, [f"trash {random_text(20, seed)}" for seed in range(len(labels))]
    )
    assert fit_lexicon(
        docs, make_df(spark, LABELS_SCHEMA, enumerate(labels))
    ) == Lexicon(())


def test_precision_and_recall_on_held_out_labels(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    labelled_df = docs.join(labels, "doc_id").selectExpr(
        "*", "crc32(left(text, 40)) % 3 = 0 AS held_out"
    )
    held_out = labelled_df.filter("held_out").toArrow().combine_chunks().to_batches()[0]
    is_rejected = fit_lexicon(docs, labelled_df.filter("NOT held_out")).rejects(
        held_out
    )
    is_toxic = held_out["toxic"].to_numpy() == 1
    print(
        f"{len(is_toxic)} texts: precision {is_toxic[is_rejected].mean():.3f}, recall {is_rejected[is_toxic].mean():.3f}"
    )
    assert is_toxic[is_rejected].mean() >= 0.97 and is_rejected[is_toxic].mean() >= 0.8
