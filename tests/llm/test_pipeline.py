"""Tests for the corpus pipeline, per stage and end to end. All documents are synthetic."""

from string import ascii_letters

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    random_text,
    collect_dicts,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted

PASSAGE = random_text(80, 99)
LONG_TEXT = random_text(40_000, 1)
ROWS = [
    (0, LONG_TEXT),
    (1, random_text(200, 2)),
    (2, random_text(200, 2)),
    (3, apply_random_edits(random_text(200, 2), 2, 0)),
    (4, f"{random_text(100, 3)}({PASSAGE}){random_text(100, 4)}"),
    (5, f"{random_text(100, 5)}[{PASSAGE}]{random_text(100, 6)}"),
    (6, "too short"),
    (7, None),
    (8, ""),
    (None, random_text(100, 7)),
    *[(9, random_text(100, 8))] * 2,
]
ROWS_WITHOUT_PASSAGE = [
    (doc_id, text.replace(PASSAGE, "")) for doc_id, text in ROWS[4:6]
]


def table(spark, rows):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_columns)


@pytest.mark.parametrize(
    ("stage", "rows", "expected"),
    [
        (corpus_pipeline.drop_low_quality, ROWS, [*ROWS[:6], *ROWS[9:]]),
        (corpus_pipeline.drop_near_duplicates, ROWS, [*ROWS[:2], *ROWS[4:-1]]),
        (
            corpus_pipeline.cut_repeated_passages,
            [*ROWS[:3], *ROWS[4:]],
            [ROWS[0], *ROWS_WITHOUT_PASSAGE, *ROWS[6:10]],
        ),
    ],
    ids=["quality", "copies", "passages"],
)
def test_stage_returns_expected_rows_and_preserves_schema(spark, stage, rows, expected):
    docs_df = with_clashing_columns(table(spark, rows))
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    passthrough_values = [f"my {name}" for name in CLASHING_COLUMNS]
    expected_rows = [
        (doc_id, text, None, None if text is None else len(text), *passthrough_values)
        for doc_id, text in expected
    ]
    assert collect_sorted(result_df) == sort_rows(expected_rows)


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    letters = " ".join(ascii_letters[:51])
    short_words = random_text(51, 30, 16)
    fifty_words = random_text(50, 31, 16)
    unspaced = random_text(80, 32).replace(" ", "")
    assert (
        len(letters) == 101
        and len(short_words.encode()) < 200
        and len(unspaced.encode()) >= 400
    )
    removal_cases = [
        (template, passage)
        for passage in (letters, unspaced)
        for template in ("one({})two", "three[{}]four")
    ]
    removal_cases += [
        ("five {} six", f"{short_words}."),
        ("seven\n{}\neight", f"{short_words}.".replace(" ", "\r\n")),
    ]
    unchanged = [f"nine {fifty_words} ten", f"eleven {fifty_words} twelve"]
    texts = [
        *(template.format(passage) for template, passage in removal_cases),
        *unchanged,
        f" {short_words}.\t",
    ]
    expected = [*(template.format("") for template, _ in removal_cases), *unchanged]
    result_df = corpus_pipeline.cut_repeated_passages(spark, table(spark, texts), "")
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, text, None, len(text)) for doc_id, text in enumerate(expected)
    )


def test_pipeline_packs_exactly_the_retained_text(spark, tmp_path):
    with_clashing_columns(table(spark, ROWS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens_by_doc = {}
    for piece in sorted(
        collect_dicts(corpus_pipeline.run(spark, str(tmp_path))),
        key=lambda piece: piece["start"],
    ):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    retained_rows = [*ROWS[:2], *ROWS_WITHOUT_PASSAGE, *ROWS[9:11]]
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in retained_rows
    }


def test_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
