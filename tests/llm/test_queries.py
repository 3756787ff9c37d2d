"""Tests for the full-table queries on a sample corpus, checked against reference libraries and brute force."""

import os
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import (
    test_jaccard_join,
    test_packing,
    test_piece_codec,
    test_quality_rules,
    test_suffix_dedup,
)
from tests.llm.corpora import documents, random_text, collect_dicts
from tests.llm.test_chat import reference_perspectives
from tests.llm.test_sharding import assert_contiguous
from tests.llm.test_spot_classes import reference_classes
from tests.support import assert_matches, sort_rows, physical_plan, collect_sorted
from windsift.llm import queries
from windsift.specs import build_spec_sql


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="module")
def docs(folder):
    return read_stored_rows(folder, "documents", "doc_id", "text")


def read_stored_rows(folder, table_name, *columns):
    return sort_rows(
        row.values()
        for row in pq.read_table(f"{folder}/{table_name}.parquet")
        .select(columns)
        .to_pylist()
    )


def digest(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def test_piece_round_trip(spark, folder, docs):
    tokenizer = test_piece_codec.REFERENCE_TOKENIZER
    encoded = [(doc_id, tokenizer.encode(text)) for doc_id, text in docs]
    assert collect_sorted(queries.piece_round_trip(spark, folder)) == [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_quality_verdicts_match_labels(spark, folder, docs):
    actual = collect_sorted(queries.quality_verdicts(spark, folder))
    expected_metrics = [
        (doc_id, *test_quality_rules.reference_metrics(text).values())
        for doc_id, text in docs
    ]
    assert [row[:-1] for row in actual] == expected_metrics
    verdicts = {row[0]: row[-1] for row in actual if not row[-2]}
    labels = read_stored_rows(folder, "labels", "doc_id", "quality", "toxic")
    assert all(
        verdicts[doc_id] == quality
        for doc_id, quality, toxic in labels
        if doc_id in verdicts and not toxic
    )


def test_archived_pages(spark, folder):
    pages = [
        (page_id, html.encode())
        for page_id, html in read_stored_rows(folder, "pages", "page_id", "html")
    ]
    assert collect_sorted(queries.archived_pages(spark, folder)) == [
        (page_id, len(html), b32encode(sha1(html).digest()).decode(), "response", None)
        for page_id, html in pages
    ]


def test_near_duplicate_classes(spark, folder, docs):
    assert collect_sorted(
        queries.near_duplicate_classes(spark, folder)
    ) == test_jaccard_join.brute_force(docs)


def test_chat_perspectives(spark, folder):
    expected = reference_perspectives(
        read_stored_rows(folder, "conversations", "conv_id", "turn", "role", "text")
    )
    assert (
        collect_sorted(
            queries.chat_perspectives(spark, folder), "conv_id", "perspective", "text"
        )
        == expected
    )


def test_document_shards(spark, folder, docs):
    result_df = queries.document_shards(spark, folder)
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert (
        collect_sorted(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    loads = assert_contiguous(collect_dicts(result_df))
    assert (
        sorted(loads) == list(range(16))
        and max(loads.values()) - min(loads.values()) <= 1
    )
    assert "Python" not in physical_plan(result_df)


def test_packed_pieces(spark, folder, docs):
    encoded = [
        (doc_id, np.array([*test_packing.library_ids(text), 2], "<u4"))
        for doc_id, text in docs
    ]
    actual = collect_sorted(queries.packed_pieces(spark, folder))
    assert [row[:5] for row in actual] == [
        (doc_id, start, len(ids[start:][:4096]), crc32(ids[start:][:4096]), len(ids))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 4096)
    ]
    assert len({row[5] for row in actual}) <= sum(row[2] for row in actual) // 4096 + 2


def test_repeated_passages(spark, folder, docs):
    removals = test_suffix_dedup.brute_force([text for _, text in docs], 400)
    expected = []
    for doc_id, text in docs:
        (spans, retained_bytes), size = removals[text.encode()], len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                digest(retained_bytes),
            )
        )
    assert [
        row[:5] for row in collect_sorted(queries.repeated_passages(spark, folder))
    ] == expected


def test_fingerprint_classes_match_brute_force(spark, folder, docs):
    expected = reference_classes(docs)
    assert any(class_id < doc_id for doc_id, class_id in expected)
    assert collect_sorted(queries.fingerprint_classes(spark, folder)) == expected


def test_repeated_passage_below_removal_threshold_is_still_reported(spark, tmp_path):
    # Pairs of synthetic texts that share passages of 51, 50 and 200 short words.
    passages = [random_text(num_words, num_words, 16) for num_words in (51, 50, 200)]
    texts = [f"start{i} {passages[i // 2]} end{i}" for i in range(6)]
    documents(spark, [*texts, None]).write.parquet(f"{tmp_path}/documents.parquet")
    removals = test_suffix_dedup.brute_force(texts, 400)
    masks = test_suffix_dedup.repeated_passage_masks(texts, 51)
    assert 0 < masks[0].sum() < 400 and not masks[2].any()
    expected = [
        (doc_id, digest(removals[text.encode()][1]), mask.sum(), mask.any())
        for doc_id, (text, mask) in enumerate(zip(texts, masks))
    ]
    result_df = queries.repeated_passages(spark, str(tmp_path))
    columns = "doc_id", "kept_sha256", "n_passage_bytes", "has_repeated_passage"
    assert collect_sorted(result_df, *columns) == [*expected, (6, digest(""), 0, False)]


@pytest.mark.parametrize(
    "query",
    [queries.repeated_lines, queries.benchmark_matches, queries.strongest_phrases],
)
def test_query_matches_sql_spec(spark, sample, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(build_spec_sql(query.__name__)).to_arrow_table()
    assert expected.num_rows > 0
    assert_matches(query(spark, sample), expected)
