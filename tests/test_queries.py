"""Tests that each named query with a SQL spec matches the result of running that spec in DuckDB."""

import re

import pytest

from tests.support import run_sql
from windsift.catalog import QUERIES
from windsift.specs import has_spec, build_spec_sql

QUERIES_WITH_SPECS = [name for name in QUERIES if has_spec(name)]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("location_catalog", ["loc_name"]),
        ("sort_table", ["loc_name", "loc_id"]),
        ("sort_series", ["stnum", "datetime", "seq"]),
    ],
)
def test_sorted_queries_return_rows_in_order(spark, messy, name, order):
    actual = QUERIES[name](spark, messy).toArrow().select(order)
    assert (
        actual.to_pylist()
        == run_sql(messy, build_spec_sql(name)).select(order).to_pylist()
    )
