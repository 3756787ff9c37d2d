"""Tests for incremental token counts against re-encoding the full text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import MonkeyPatch
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_dicts,
    tokenizer_path,
    with_clashing_columns,
)
from windsift.llm import token_counts
from windsift.llm.byte_bpe import DEFAULT_RANKS, load_tokenizer
from windsift.llm.runtime import store
from windsift.llm.token_counts import SegmentTree, apply_edits, count_tokens

encode = load_tokenizer(tokenizer_path(DEFAULT_RANKS)).encode
# Load the same vocabulary with a different library as an independent reference.
REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
REFERENCE_TOKENIZER.encode_special_tokens = True

edge_case_texts = st.lists(
    st.sampled_from([*"as1 \n\t\r\x1c\xa0'.,é語。_", "'ll", "  ", "word"]), max_size=40
).map("".join)


def reference_token_count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@given(
    edge_case_texts,
    st.lists(
        st.tuples(st.integers(0, 99), st.integers(0, 12), edge_case_texts), max_size=6
    ),
    st.integers(1, 6),
)
@settings(deadline=None, max_examples=400)
def test_root_count_matches_full_recount_after_edits(text, edits, segment_chars):
    with MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "SEGMENT_CHARS", segment_chars)
        tree = SegmentTree.of(text, encode)
        assert tree.tokens[1] == reference_token_count(text)
        for position, num_removed, replacement in edits:
            start = position % (len(text) + 1)
            expected = text[:start] + replacement + text[start + num_removed :]
            text, _ = tree.edit(
                text, start, min(start + num_removed, len(text)), replacement, encode
            )
            assert (text, tree.chars[1], tree.tokens[1]) == (
                expected,
                len(expected),
                reference_token_count(expected),
            )


def test_edit_reencodes_only_nearby_text():
    text, encoded_parts = random_text(20_000), []
    tree = SegmentTree.of(text, encode)
    edited, reencoded_chars = tree.edit(
        text,
        50_000,
        50_003,
        "new",
        lambda part: encoded_parts.append(part) or encode(part),
    )
    assert tree.tokens[1] == reference_token_count(edited)
    assert len("".join(encoded_parts)) == reencoded_chars < 500


def test_encodes_very_long_whitespace_run():
    assert encode("a" + "\n" * 1_100_001 + "b") == [
        *encode("a"),
        *encode("\n\n") * 550_000,
        *encode("\nb"),
    ]


def test_apply_edits_handles_edge_cases_with_stored_trees(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(60_000)]),
        (None, random_text(90)),
        *[(3, "twice over")] * 2,
    ]
    counted_df = store(
        count_tokens(
            with_clashing_columns(documents(spark, rows), ["tree", "_fields"])
        ),
        "counted",
    )
    edits = F.expr(
        "array((2, 4, 'XY Z'), (3, 1, ' '), NULL, (NULL, 3, 'no'), (-5, NULL, '<'), (1, 2, NULL), (9999999, 0, '>'))"
    ).cast("array<struct<start: int, stop: int, replacement: string>>")
    extra_columns = {
        "old_text": F.col("text"),
        "old_count": F.col("n_tokens"),
        "edits": edits,
    }
    nullable_tree = F.when(F.col("doc_id") != 5, F.col("tree"))

    result = collect_dicts(
        apply_edits(counted_df.withColumns({**extra_columns, "tree": nullable_tree}))
    )
    assert len(result) == len(rows)
    for row in result:
        text = row["old_text"] or ""
        text = f"{text[:2]}XY Z{text[4:]}"
        text = f"<{text[1:3]} {text[3:]}>"
        assert (row["old_count"], row["text"], row["n_tokens"]) == (
            reference_token_count(row["old_text"]),
            text,
            reference_token_count(text),
        )
        assert row["reencoded_chars"] < 2500 and row["_fields"] == "my _fields"


def test_null_edits_and_empty_input(spark):
    null_edits = F.lit(None).cast(
        "array<struct<start: int, stop: int, replacement: string>>"
    )
    counted_df = count_tokens(documents(spark, ["left alone"])).withColumn(
        "edits", null_edits
    )
    assert [
        (row["n_tokens"], row["reencoded_chars"])
        for row in collect_dicts(apply_edits(counted_df))
    ] == [(2, 0)]
    assert (
        collect_dicts(
            apply_edits(
                count_tokens(documents(spark, [])).withColumn("edits", null_edits)
            )
        )
        == []
    )
