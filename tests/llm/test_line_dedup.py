"""Test line deduplication and its index of sorted runs against a dict-based reference. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import executed_plan, sort_rows, physical_plan, collect_sorted
from windsift.llm.line_dedup import LineIndex, remove_repeated_lines
from windsift.storage.folder import Folder

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "kept")


def normalize_line(line):
    return line.encode().strip().lower().decode()


def brute_force(*batches, min_chars=10):
    """Return the expected output rows for each batch."""
    first_seen, results = {}, []
    for batch_id, rows in enumerate(batches):
        result = []
        for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
            lines, doc_key = (text or "").split("\n"), (batch_id, doc_id)
            kept_lines = [
                x
                for x in lines
                if len(normalize_line(x)) < min_chars
                or first_seen.setdefault(normalize_line(x), doc_key) == doc_key
            ]
            result.append(
                (
                    doc_id,
                    len(lines),
                    len(lines) - len(kept_lines),
                    "\n".join(kept_lines),
                )
            )
        results.append(sort_rows(result))
    return results


def random_batch(seed, size=12):
    rng = random.Random(seed)
    return [
        (
            rng.randrange(1000),
            "\n".join(random_text(3, rng.randrange(150)) for _ in range(5)),
        )
        for _ in range(size)
    ]


def edge_case_rows():
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ten chars!\nnine char",
        " \tTEN Chars!\x0b\x0c\r\nNine char\n\nten chars!",
    ]
    texts += [
        "école primaire",
        "ÉCOLE PRIMAIRE",
        "éCOLE PRIMAIRE",
        "🦩" * 9,
        "🦩" * 9,
        "🦩" * 10,
        "🦩" * 10,
    ]
    texts += ["said only here\nsaid only here", "\xa0ten chars!"]
    texts += [
        "\n".join(f"line number {i * step}" for i in range(40_000)) for step in (2, 3)
    ]
    rows = [
        *enumerate(texts),
        *[(100, "a repeated row\nten chars!")] * 60,
        (100, "a repeated row\nunder one id"),
    ]
    return [
        *rows,
        (None, "ten chars!\nwithout any id"),
        (None, "without any id"),
        (-5, "line number 6"),
    ]


def test_edge_cases_match_brute_force(spark, either_join):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()),
        ["kept", "lines", "row", "copies", "_key", "_places"],
    )
    result = remove_repeated_lines(docs)
    assert [collect_sorted(result, *RESULT_COLUMNS)] == brute_force(edge_case_rows())
    assert set(collect_sorted(result, "row", "_key", "_places")) == {
        ("my row", "my _key", "my _places")
    }
    assert not re.findall("Python|Arrow", physical_plan(result))


@pytest.mark.parametrize(("batches", "min_chars"), [(1, 10), (5, 0)])
def test_result_is_independent_of_batch_count(spark, batches, min_chars):
    rows = [*random_batch(0, 60), (2000, "\n"), (2001, None)]
    result = remove_repeated_lines(documents(spark, rows), min_chars, batches, fanout=2)
    assert [collect_sorted(result, *RESULT_COLUMNS)] == brute_force(
        rows, min_chars=min_chars
    )


def test_empty_input(spark):
    assert collect_sorted(remove_repeated_lines(documents(spark, []))) == []


def test_compaction_promotes_runs_and_keeps_hashes_sorted_and_unique(spark, tmp_path):
    batches = [random_batch(seed) for seed in range(5)]
    runs_per_level = []
    for rows, expected in zip(batches, brute_force(*batches)):
        index = LineIndex(spark, f"{tmp_path}/it's an index", fanout=2, buckets=3)
        assert (
            collect_sorted(index.add(documents(spark, rows)), *RESULT_COLUMNS)
            == expected
        )
        runs_per_level.append([len(level) for level in index.manifest().levels])
    assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]

    runs_dir = tmp_path / "it's an index" / "runs"
    files = [
        file
        for name in index.manifest().runs
        for file in (runs_dir / name).glob("*.parquet")
    ]
    hashes = [pq.read_table(file)["high"].to_pylist() for file in files]
    assert len(files) <= 6 and all(
        file_hashes == sorted(file_hashes) for file_hashes in hashes
    )
    distinct_lines = {
        line for rows in batches for _, text in rows for line in text.split("\n")
    }
    assert sum(map(len, hashes)) == len(distinct_lines)
    assert len(index.superseded()) == len(list(runs_dir.iterdir())) - 2
    assert not spark.catalog.listTables(pattern="windsift_*")


def test_index_lookup_shuffles_and_sorts_only_the_batch(spark, conf, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    for seed in range(2):
        index.add(documents(spark, random_batch(seed)))
    conf("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
    hashes = spark.range(100).select(
        F.col("id").alias("high"), (-F.col("id")).alias("low")
    )
    plan = executed_plan(index.unseen(hashes, index.manifest()))
    assert [
        plan.count(operator)
        for operator in ("SortMergeJoin", "Exchange", "- Sort [", ") Sort [")
    ] == [2, 1, 0, 1]


def test_retrying_failed_or_committed_batch_is_idempotent(spark, tmp_path, monkeypatch):
    batches = [random_batch(seed) for seed in range(3)]
    index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2)
    expected = brute_force(*batches)
    index.add(documents(spark, batches[0]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "publish_text", None)
        index.add(documents(spark, batches[1]))
    for batch_id in (1, 1, 2):
        assert (
            collect_sorted(
                index.add(documents(spark, batches[batch_id]), batch_id),
                *RESULT_COLUMNS,
            )
            == expected[batch_id]
        )
    assert index.manifest().batches == 3
    with pytest.raises(ValueError, match="lacks the batch"):
        index.add(documents(spark, batches[0]), 5)
    with pytest.raises(ValueError, match="at least 10 characters"):
        LineIndex(spark, str(tmp_path), min_chars=5)
