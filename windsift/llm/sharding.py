"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), without UDFs.

Each shard has many virtual nodes on a hash ring, and a key maps to the first node clockwise from its hash. Rows that
exceed a shard's capacity overflow clockwise to the next node whose shard has spare capacity. All rows in an arc (the
range between two adjacent nodes) follow the same probe sequence, so the allocation is computed from a fixed number of
per-arc row counts. A row's rank within its arc then determines its shard.
"""

from collections import defaultdict
from collections.abc import Sequence
from hashlib import sha256
from itertools import accumulate, pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsift.llm.expressions import count_below, long_array, unique_column_name
from windsift.llm.runtime import task_count

VIRTUAL_NODES = 128
MAX_CELLS = 1 << 16

_BYTES_PER_TASK = 64 << 20


class ShardAllocation(NamedTuple):
    """The number of `rows` from `arc` that are assigned to `shard`, `hops` nodes past their home node."""

    arc: int
    hops: int
    shard: int
    rows: int


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return the (position, shard) of each virtual node in ring order. Adding shards never moves existing nodes."""
    return sorted(
        (
            int.from_bytes(
                sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
            ),
            shard,
        )
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return per-shard row capacities that differ by at most one and sum to `num_rows` plus a `slack` fraction."""
    base_capacity, remainder = divmod(num_rows + ceil(num_rows * slack), num_shards)
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def allocate_on_ring(
    arc_counts: Sequence[int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[ShardAllocation]:
    """Allocate rows to shards one hop at a time. An oversubscribed shard takes rows from each arc proportionally."""
    pending, capacities, allocations = (
        {arc: count for arc, count in enumerate(arc_counts) if count},
        list(capacities),
        [],
    )
    for hops in range(len(node_shards)):
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[node_shards[(arc + hops) % len(node_shards)]].append(arc)
        for shard, arcs in arcs_by_shard.items():
            cumulative_counts = list(
                accumulate((pending[arc] for arc in arcs), initial=0)
            )
            accepted = min(capacities[shard], cumulative_counts[-1])
            capacities[shard] -= accepted
            for arc, (low, high) in zip(
                arcs,
                pairwise(
                    total * accepted // cumulative_counts[-1]
                    for total in cumulative_counts
                ),
            ):
                if high > low:
                    allocations.append(ShardAllocation(arc, hops, shard, high - low))
                    pending[arc] -= high - low
        pending = {arc: count for arc, count in pending.items() if count}
    return sorted(allocations)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's `shard`, `slot` (contiguous 0-based index in the shard) and `hops` (distance from its home node).

    With no `slack`, shard row counts differ by at most one. With 0.1, a shard may exceed the mean by 10%, and fewer
    rows are reassigned when shards or rows are added. Existing columns with the same names are replaced.

    A null key is treated like any other key. Rows with the same key start at the same node and overflow as needed,
    ordered by a hash of all their columns. Duplicate rows each get their own slot. Empty input returns an empty
    DataFrame. `df` is evaluated twice and must be deterministic. Only the row counts of a bounded number of cells are
    collected to the driver.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    positions, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    # Range-partition each arc into cells by row hash so that no single task ranks all rows of a hot key.
    cells_per_arc = max(
        1,
        min(MAX_CELLS, len(node_shards) * task_count(df, _BYTES_PER_TASK))
        // len(node_shards),
    )
    hash_col, cell_col, index_col, allocation_col = (
        unique_column_name(df, name) for name in ("_draw", "_cell", "_place", "_share")
    )
    string_columns = [F.col(f"`{name}`").cast("string") for name in df.columns]
    hashed = df.withColumn(
        hash_col, F.shiftrightunsigned(F.xxhash64(*string_columns), 1)
    )
    arc = count_below(positions, F.xxhash64(key)) % len(node_shards)
    with_cells = hashed.withColumn(
        cell_col,
        arc * cells_per_arc
        + F.shiftright(F.shiftright(hash_col, 32) * cells_per_arc, 31).cast("int"),
    )

    cell_counts = dict(with_cells.groupBy(cell_col).count().collect())
    cell_starts = list(
        accumulate(
            (
                cell_counts.get(cell, 0)
                for cell in range(len(node_shards) * cells_per_arc)
            ),
            initial=0,
        )
    )
    arc_counts = [
        stop - start for start, stop in pairwise(cell_starts[::cells_per_arc])
    ]
    allocations = allocate_on_ring(
        arc_counts, node_shards, shard_capacities(sum(arc_counts), num_shards, slack)
    ) or [ShardAllocation(0, 0, 0, 0)]

    # With rows indexed in ring order, each allocation covers a contiguous range of both row indices and slots.
    allocation_starts = list(
        accumulate((allocation.rows for allocation in allocations), initial=0)
    )
    shard_sizes, slot_offsets = [0] * num_shards, []
    for start, allocation in zip(allocation_starts, allocations):
        slot_offsets.append(shard_sizes[allocation.shard] - start)
        shard_sizes[allocation.shard] += allocation.rows

    rank = F.row_number().over(Window.partitionBy(cell_col).orderBy(hash_col, key)) - 1
    indexed = with_cells.withColumn(
        index_col, long_array(cell_starts)[F.col(cell_col)] + rank
    )
    indexed = indexed.withColumn(
        allocation_col, count_below(allocation_starts[1:], F.col(index_col) + 1)
    )
    output_columns = {
        "shard": long_array([allocation.shard for allocation in allocations])[
            F.col(allocation_col)
        ].cast("int"),
        "slot": long_array(slot_offsets)[F.col(allocation_col)] + F.col(index_col),
        "hops": long_array([allocation.hops for allocation in allocations])[
            F.col(allocation_col)
        ].cast("int"),
    }
    return indexed.withColumns(output_columns).drop(
        hash_col, cell_col, index_col, allocation_col
    )
