"""Tests for consistent hashing with bounded loads."""

from bisect import bisect_left
from collections import Counter
from itertools import count, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_sorted
from windsift.llm.sharding import (
    assign_shards,
    shard_capacities,
    build_hash_ring,
    allocate_on_ring,
)


def assert_contiguous(assignments):
    loads = Counter(row["shard"] for row in assignments)
    expected_slots = [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in assignments) == expected_slots
    return loads


@given(
    st.lists(st.integers(0, 10**12), min_size=12, max_size=12),
    st.sampled_from([0, 0.25]),
)
def test_ring_allocation_assigns_every_row_within_capacity(rows_per_arc, slack):
    owners = [shard for _, shard in build_hash_ring(4, 3)]
    capacities = shard_capacities(sum(rows_per_arc), 4, slack)
    allocations = allocate_on_ring(rows_per_arc, owners, capacities)
    assert [
        sum(alloc.rows for alloc in allocations if alloc.arc == arc)
        for arc in range(12)
    ] == rows_per_arc
    assert all(
        sum(alloc.rows for alloc in allocations if alloc.shard == shard)
        <= capacities[shard]
        for shard in range(4)
    )


@pytest.mark.parametrize("slack", [0, 0.05])
def test_clockwise_probing_skips_only_full_shards(spark, slack):
    result_df = assign_shards(
        spark.range(5003).withColumn("hash", F.xxhash64("id")),
        7,
        "id",
        slack,
        virtual_nodes=8,
    )
    assert not any(
        keyword in physical_plan(result_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    assignments, (positions, owners), capacities = (
        collect_dicts(result_df),
        zip(*build_hash_ring(7, 8)),
        shard_capacities(5003, 7, slack),
    )
    loads = assert_contiguous(assignments)
    assert all(loads[shard] <= capacities[shard] for shard in loads) and any(
        row["hops"] for row in assignments
    )
    for row in assignments:
        *skipped_shards, final_shard = [
            owners[(bisect_left(positions, row["hash"]) + hop) % 56]
            for hop in range(row["hops"] + 1)
        ]
        assert final_shard == row["shard"] and all(
            loads[shard] == capacities[shard] for shard in skipped_shards
        )


def test_assignments_match_row_by_row_reference(spark):
    tiebreaker = F.shiftrightunsigned(F.xxhash64(F.col("id").cast("string")), 1)
    (positions, owners), remaining_capacity = zip(
        *build_hash_ring(5, 6)
    ), shard_capacities(1003, 5, 0)
    keys = collect_sorted(spark.range(1003).select(F.xxhash64("id"), tiebreaker, "id"))
    ring_rows = sorted(
        (bisect_left(positions, key_hash) % 30, *rest) for key_hash, *rest in keys
    )
    assignments = {}
    for hops, shard in product(range(30), range(5)):
        candidates = [
            row
            for row in ring_rows
            if row not in assignments and owners[(row[0] + hops) % 30] == shard
        ]
        num_slots = min(remaining_capacity[shard], len(candidates))
        # Free slots are spread evenly over the candidates, and each arc assigns its quota to its first rows.
        arc_quotas = Counter(
            row[0]
            for i, row in enumerate(candidates)
            if (i + 1) * num_slots % len(candidates) < num_slots
        )
        for row in candidates:
            if arc_quotas[row[0]]:
                arc_quotas[row[0]] -= 1
                assignments[row] = shard, hops
        remaining_capacity[shard] -= num_slots
    slot_counters = {shard: count() for shard in range(5)}
    expected = [
        (row[2], shard, next(slot_counters[shard]), hops)
        for row, (shard, hops) in sorted(assignments.items())
    ]
    assert collect_sorted(
        assign_shards(spark.range(1003), 5, "id", virtual_nodes=6)
    ) == sorted(expected)


def test_adding_a_shard_moves_few_keys_and_repartitioning_moves_none(spark, conf):
    before = collect_sorted(assign_shards(spark.range(20_000), 16, "id"))
    after = collect_sorted(assign_shards(spark.range(20_000), 17, "id"))
    assert sum(old[1] != new[1] for old, new in zip(before, after)) < 2 * 20_000 / 17
    conf("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sorted(assign_shards(spark.range(20_000).repartition(5), 16, "id"))
        == before
    )


def test_edge_case_rows_with_hot_key(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(100_000)]),
        *[(None, None)] * 40,
        *((7, str(i)) for i in range(300)),
    ]
    assignments = collect_dicts(
        assign_shards(
            with_clashing_columns(documents(spark, rows), ["shard", "_draw", "_place"]),
            16,
        )
    )
    loads = assert_contiguous(assignments)
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(rows)
    assert len(loads) == 16 and max(loads.values()) - min(loads.values()) == 1
    assert {row["_draw"] for row in assignments} == {"my _draw"}


def test_fewer_rows_than_shards_and_empty_input(spark):
    assert set(
        assert_contiguous(
            collect_dicts(assign_shards(documents(spark, "abc"), 16))
        ).values()
    ) == {1}
    assert collect_dicts(assign_shards(documents(spark, []), 16)) == []
