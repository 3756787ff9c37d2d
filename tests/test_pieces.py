"""Tests that packing rows into encoded chunks and unpacking them is lossless."""

from datetime import datetime
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tests.support import at, make_df, sort_rows, collect_sorted
from windsift.operators import arrays, days
from windsift.operators.pieces import shuffle_by_key, keep_newest


@pytest.mark.parametrize("bounds", [[0, 500], [0, 1, 2, 250, 499, 500]])
def test_encode_decode_round_trip_is_bit_exact(bounds):
    random_bits = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 492)
    doubles = [
        nan,
        inf,
        -inf,
        -0.0,
        5e-324,
        38.815,
        0.1 + 0.2,
        -1e12,
        *random_bits.view(np.float64),
    ]
    batch = pa.record_batch(
        {
            "whole": [2**63 - 1, -(2**63), None, 0, -1, 63, 64, -65, *random_bits],
            "double": doubles,
        }
    )
    chunk_indices, decoded = arrays.decode(
        arrays.encode(batch, np.array(bounds)), batch.schema
    )
    assert decoded["whole"].equals(batch["whole"])
    assert decoded["double"].view(pa.int64()).equals(batch["double"].view(pa.int64()))
    assert np.bincount(chunk_indices).tolist() == np.diff(bounds).tolist()


def test_shuffle_by_key_preserves_nulls_duplicates_and_subsecond_precision(spark):
    rows = [
        (None, None, None, None),
        *[(1, datetime(1500, 1, 1, 0, 0, 0, 7), 0.1, True)] * 2,
        (1, None, -2.5, False),
    ]
    series_df = make_df(
        spark, "key bigint, time timestamp_ntz, value double, flag boolean", rows
    )
    assert collect_sorted(
        shuffle_by_key(series_df.coalesce(1), ["key"], ["time"])
    ) == sort_rows(rows)


def test_deduplicates_versions_across_batches_and_chunks(spark, conf, monkeypatch):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    monkeypatch.setattr(days, "BUNDLE_ROWS", 2)
    time = at("23:59:59", "1969-12-31")
    rows = [
        (key, time, seq, value)
        for key in (1, 2)
        for seq, value in [(None, 1), (5, 2), (9, 3), (-1, 4), (2, 5)]
    ]
    versions_df = make_df(
        spark, "key bigint, datetime timestamp_ntz, seq bigint, value double", rows
    ).coalesce(1)
    assert collect_sorted(keep_newest(versions_df, ["key", "datetime"], ["seq"])) == [
        (1, time, 9, 3),
        (2, time, 9, 3),
    ]
    packed_df = days.pack_days(
        versions_df, ["key"], "value", ["seq"], make_df(spark, "key bigint", [])
    )
    assert collect_sorted(
        days.unpack_days(packed_df, ["value"]), "key", "datetime", "value"
    ) == [(1, time, 3), (2, time, 3)]
