"""Test the lookup of each row's predecessor in id order against a sorted list."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import sort_rows, collect_sorted
from windsift.llm.neighbours import with_next_lower

ROWS = [(i // 3 * 2**55, f"text {i}") for i in range(-100, 100)]
NULL_ID_ROWS = [(None, "b"), (None, None), (None, "a")]


@pytest.mark.parametrize(
    "rows",
    [
        [*ROWS, *ROWS[-2:], *enumerate(EDGE_CASE_TEXTS), *NULL_ID_ROWS],
        NULL_ID_ROWS,
        ROWS[:1],
        [],
    ],
    ids=["odd rows", "no ids", "one", "none"],
)
def test_pairs_each_row_with_its_predecessor_and_wraps_around(spark, rows):
    docs = with_clashing_columns(documents(spark, rows), ["_block", "_guest"])
    result = with_next_lower(
        docs, ["text", "twin"], lambda df: df.withColumn("twin", F.col("doc_id"))
    )
    sorted_rows = sort_rows(rows)
    expected = [
        (*row, *sorted_rows[i - 1], "my _block") for i, row in enumerate(sorted_rows)
    ]
    assert collect_sorted(
        result, "doc_id", "text", "next_twin", "next_text", "_block"
    ) == sort_rows(expected)
