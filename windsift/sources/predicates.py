"""Build batched SQL predicates that push a key set of any size down to a database."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

# A standalone predicate counts as this many IN-list keys, because databases optimize long OR chains poorly.
_KEYS_PER_PREDICATE = 50

Key = int | str


class KeyBatch(NamedTuple):
    """A SQL `condition` that matches the requested keys from `first` to `last`, inclusive."""

    condition: str
    first: Key
    last: Key


def to_sql_literal(value: int | str | date, dtype: str) -> str:
    """Format an integer, string or date as a SQL literal for comparison with a column of Spark type `dtype`."""
    if dtype == "date":
        return f"{{d '{value}'}}"
    if dtype.startswith("timestamp"):
        return f"{{ts '{value} 00:00:00'}}"
    return (
        "'{}'".format(str(value).replace("'", "''"))
        if dtype == "string"
        else str(value)
    )


def iter_key_batches(
    keys: DataFrame, dtype: str, batch_size: int
) -> Iterator[KeyBatch]:
    """Yield bounded-length predicates that cover a column of distinct keys, stored in the database as `dtype`.

    A JDBC read takes its predicates as strings, so the keys are sorted in Spark and streamed to the driver one
    partition at a time. Each batch therefore covers a narrow range of the database index. It lists up to `batch_size`
    keys, and a long run of consecutive integers becomes a single range predicate regardless of its length.
    """
    [column], pending_ranges, remaining_capacity = keys.columns, [], batch_size
    sorted_keys = (
        key for (key,) in keys.orderBy(column).toLocalIterator(prefetchPartitions=True)
    )
    for first, last in (
        _iter_key_ranges(sorted_keys)
        if dtype != "string"
        else ((key, key) for key in sorted_keys)
    ):
        cost = 1 if _can_use_in_list(first, last) else _KEYS_PER_PREDICATE
        if pending_ranges and cost > remaining_capacity:
            yield _build_key_batch(column, dtype, pending_ranges)
            pending_ranges = []
            remaining_capacity = batch_size
        pending_ranges.append((first, last))
        remaining_capacity -= cost
    if pending_ranges:
        yield _build_key_batch(column, dtype, pending_ranges)


def _iter_key_ranges(sorted_keys: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Yield `(first, last)` for each long run of consecutive keys, and `(key, key)` for all other keys."""

    def to_key_ranges(run: range) -> Iterable[tuple[int, int]]:
        return [(run[0], run[-1])] if len(run) > _KEYS_PER_PREDICATE else zip(run, run)

    run = range(0)
    for key in sorted_keys:
        if key != run.stop:
            yield from to_key_ranges(run)
            run = range(key, key)
        run = range(run.start, key + 1)
    yield from to_key_ranges(run)


def _can_use_in_list(first: Key, last: Key) -> bool:
    return first == last and "\\" not in str(first)


def _build_key_batch(
    column: str, dtype: str, ranges: Sequence[tuple[Key, Key]]
) -> KeyBatch:
    in_list = ", ".join(
        to_sql_literal(first, dtype)
        for first, last in ranges
        if _can_use_in_list(first, last)
    )
    predicates = [f"{column} IN ({in_list})"] if in_list else []
    predicates += [
        f"{column} BETWEEN {first} AND {last}"
        for first, last in ranges
        if first != last
    ]
    # Some databases treat a backslash as an escape character, so match it with a LIKE wildcard instead.
    predicates += [
        f"{column} LIKE " + to_sql_literal(key, dtype).replace("\\", "_")
        for key, _ in ranges
        if "\\" in str(key)
    ]
    return KeyBatch(" OR ".join(predicates), ranges[0][0], ranges[-1][1])
