"""Executor-side Arrow batch functions that encode time series into binary chunks and decode them; see `pieces`."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_DAY_SECONDS = 86_400
# Approximate number of encoded bytes to decode at a time.
_SLICE_BYTES = 1 << 20
_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def bundle(
    batches: Batches,
    keys: Sequence[str],
    order: Sequence[str],
    rank: Sequence[str],
    max_rows: int,
) -> Batches:
    """Buffer about `max_rows` rows at a time and encode them as one chunk per key, in the `piece` column."""
    for batch in _coalesce_batches(batches, max_rows):
        rows = _sort_and_deduplicate(batch, [*keys, *order], rank)
        bounds = np.flatnonzero(np.r_[True, _differs_from_next(rows, keys), True])
        yield rows.select(keys).take(bounds[:-1]).append_column(
            "piece", encode(rows.drop_columns(keys), bounds)
        )


def unbundle(batches: Batches, schema: pa.Schema) -> Batches:
    """Decode each chunk in the `piece` column into rows, with the key columns first."""
    for batch in _slice_batches(batches):
        parent_indices, rows = decode(batch["piece"], schema)
        yield _concat_columns(batch.drop_columns("piece").take(parent_indices), rows)


def firsts(batches: Batches, keys: Sequence[str]) -> Batches:
    """Keep the first row of each run of consecutive rows with equal `keys`."""
    previous_key = None
    for rows in filter(len, batches):
        is_new_key = [rows[key][0] for key in keys] != previous_key
        yield rows.filter(np.r_[is_new_key, _differs_from_next(rows, keys)])
        previous_key = [rows[key][-1] for key in keys]


def bundle_days(
    batches: Batches, keys: Sequence[str], rank: Sequence[str], max_rows: int
) -> Batches:
    """Apply `bundle` by key and `day` to rows with a `datetime` column."""
    return bundle(
        map(_split_datetime, _coalesce_batches(batches, max_rows)),
        [*keys, "day"],
        ["seconds"],
        rank,
        1,
    )


def settle_days(batches: Batches, schema: pa.Schema) -> Batches:
    """Merge each day's chunks, stored in the value column, into deduplicated lists of seconds and values."""
    for days in _slice_batches(batches):
        value_col, (time_keys, rows) = schema.names[-1], _latest_day_points(
            days, schema
        )
        yield _with_point_lists(
            days.drop_columns(value_col), time_keys, rows.select(["seconds", value_col])
        )


def match_days(batches: Batches, schema: pa.Schema, their_schema: pa.Schema) -> Batches:
    """Merge chunks as in `settle_days` for two series per row, and inner join the series on `seconds`."""
    left_col = schema.names[-1]
    right_col = their_schema.names[-1]
    for days in _slice_batches(batches):
        (left_keys, left_rows), (right_keys, right_rows) = _latest_day_points(
            days, schema
        ), _latest_day_points(days, their_schema)
        right_indices = np.searchsorted(right_keys, left_keys)
        matched = np.flatnonzero(np.append(right_keys, -1)[right_indices] == left_keys)
        right_values = right_rows[right_col].take(right_indices[matched])
        pairs = (
            left_rows.select(["seconds", left_col])
            .take(matched)
            .append_column(right_col, right_values)
        )
        yield _with_point_lists(
            days.drop_columns([left_col, right_col]), left_keys[matched], pairs
        )


def join_sides(batches: Batches, schema: pa.Schema, key: str, time: str) -> Batches:
    """Full outer join the contents of each row's `old` and `new` chunks on `time`. An unmatched side is null."""
    for batch in _slice_batches(batches):
        index_tables, values = [], {}
        for side in ("old", "new"):
            parent_indices, rows = unpack_lists(batch[side], schema)
            index_tables.append(
                pa.table(
                    {
                        "owner": parent_indices,
                        "time": rows[time],
                        side: np.arange(len(rows)),
                    }
                )
            )
            values[side] = rows.drop_columns(time).to_struct_array()
        joined = index_tables[0].join(
            index_tables[1],
            ["owner", "time"],
            join_type="full outer",
            use_threads=False,
        )
        for part in joined.combine_chunks().to_batches():
            sides = {side: rows.take(part[side]) for side, rows in values.items()}
            yield pa.record_batch(
                {key: batch[key].take(part["owner"]), time: part["time"], **sides}
            )


def unpack_lists(
    lists: pa.ListArray, schema: pa.Schema
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten lists of chunks or plain structs, returning each row's parent list index and the rows."""
    parent_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0)
    )
    items = lists.flatten()
    if pa.types.is_struct(items.type):
        return parent_indices, pa.RecordBatch.from_struct_array(items)
    chunk_indices, rows = decode(items, schema)
    return parent_indices[chunk_indices], rows


def encode(rows: pa.RecordBatch, bounds: np.ndarray) -> pa.BinaryArray:
    """Losslessly delta-encode the rows between consecutive `bounds` into one chunk each, column by column.

    A double is stored as integer thousandths (zero if that is inexact), plus an XOR residual that restores its bits.
    """
    columns = []
    null_bits = np.zeros(len(rows), np.int64)
    for i, column in enumerate(rows.columns):
        if column.null_count:
            null_bits[column.is_null().to_numpy(zero_copy_only=False)] |= 1 << i
        if column.type == pa.float64():
            values = column.fill_null(0).to_numpy()
            scaled = np.rint(np.where(np.abs(values) < 1e12, values, 0) * 1000)
            int_values = np.where(scaled / 1000 == values, scaled, 0).astype(np.int64)
            columns.append(values.view(np.int64) ^ (int_values / 1000).view(np.int64))
        else:
            int_values = column.cast(pa.int64()).fill_null(0).to_numpy()
        deltas = np.diff(int_values, prepend=0)
        deltas[bounds[:-1]] = int_values[bounds[:-1]]
        columns.append(deltas)
    return pc.binary_join_element_wise(
        *[_encode_varints(numbers, bounds) for numbers in (null_bits, *columns)], b""
    )


def decode(
    chunks: pa.BinaryArray, schema: pa.Schema
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Decode chunks produced by `encode`, returning each row's chunk index and the rows."""
    chunks = chunks.cast(pa.binary())
    if not len(chunks):
        return np.arange(0), pa.RecordBatch.from_pylist([], schema)
    offsets = np.frombuffer(
        chunks.buffers()[1], np.int32, len(chunks) + 1, 4 * chunks.offset
    )
    numbers, ends = _decode_varints(
        np.frombuffer(chunks.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    )
    width = 1 + len(schema) + schema.types.count(pa.float64())
    bounds = np.searchsorted(ends, offsets - offsets[0]) // width
    starts, sizes = bounds[:-1], np.diff(bounds)
    base_indices = np.arange(bounds[-1]) + (starts * (width - 1)).repeat(sizes)
    stride = sizes.repeat(sizes)
    encoded_columns = (numbers[base_indices + i * stride] for i in range(width))

    columns, null_bits = [], next(encoded_columns)
    for i, dtype in enumerate(schema.types):
        xor_residual = next(encoded_columns) if dtype == pa.float64() else None
        deltas = next(encoded_columns)
        deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
        values = np.cumsum(deltas)
        if xor_residual is not None:
            values = ((values / 1000).view(np.int64) ^ xor_residual).view(np.float64)
        is_null = (null_bits & 1 << i) > 0
        columns.append(
            pa.array(values, mask=is_null if is_null.any() else None).cast(dtype)
        )
    return np.arange(len(chunks)).repeat(sizes), pa.record_batch(columns, schema.names)


def _encode_varints(numbers: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode integers as zigzag varints, seven bits per byte, so that values near zero take few bytes."""
    remaining = (numbers << 1 ^ numbers >> 63).view(np.uint64)
    byte_offsets = np.arange(len(remaining) + 1)
    if len(limits := _VARINT_LIMITS[_VARINT_LIMITS <= remaining.max()]):
        byte_offsets[1:] += np.cumsum(
            sum((remaining >= limit).view(np.int8) for limit in limits)
        )
    data = np.empty(byte_offsets[-1], np.uint8)
    offsets = byte_offsets[bounds].astype(np.int32)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining, positions = remaining[has_more] >> 7, positions[has_more] + 1
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_encode_varints`, returning the integers and the offset of each one's last byte."""
    ends = np.flatnonzero(data < 128)
    numbers = data[ends].astype(np.uint64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        numbers[pending] = numbers[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return (numbers >> 1).view(np.int64) ^ -(numbers & 1).view(np.int64), ends


def _split_datetime(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Split `datetime` into `day` and `seconds` since midnight, dropping rows with fractional seconds."""
    seconds, micros = np.divmod(rows["datetime"].cast(pa.int64()).to_numpy(), 1_000_000)
    days, seconds = (
        pa.array(part, pa.int32()) for part in np.divmod(seconds, _DAY_SECONDS)
    )
    rows = rows.set_column(rows.schema.names.index("datetime"), "seconds", seconds)
    return rows.append_column("day", days.cast(pa.date32())).filter(micros == 0)


def _latest_day_points(
    days: pa.RecordBatch, schema: pa.Schema
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return sorted time keys (day row index * 86,400 + seconds) and the latest version of the point at each key."""
    parent_indices, rows = unpack_lists(days[schema.names[-1]], schema)
    if "datetime" in rows.schema.names:
        rows = _split_datetime(rows.append_column("_owner", pa.array(parent_indices)))
        parent_indices = rows["_owner"].to_numpy()
        rows = rows.drop_columns(["_owner", "day"])
    time_keys = pa.array(parent_indices * _DAY_SECONDS + rows["seconds"].to_numpy())
    rows = _sort_and_deduplicate(
        rows.append_column("_instant", time_keys), ["_instant"], rows.schema.names[1:-1]
    )
    return rows["_instant"].to_numpy(), rows


def _with_point_lists(
    days: pa.RecordBatch, time_keys: np.ndarray, points: pa.RecordBatch
) -> pa.RecordBatch:
    bounds = np.searchsorted(time_keys, np.arange(len(days) + 1) * _DAY_SECONDS).astype(
        np.int32
    )
    lists = [pa.ListArray.from_arrays(bounds, column) for column in points.columns]
    return _concat_columns(days, pa.record_batch(lists, points.schema.names)).filter(
        np.diff(bounds) > 0
    )


def _sort_and_deduplicate(
    rows: pa.RecordBatch, order: Sequence[str], rank: Sequence[str]
) -> pa.RecordBatch:
    """Sort rows by `order`. If `rank` is given, deduplicate on `order`, keeping the row with the highest `rank`."""
    rows = rows.sort_by(
        [(name, "ascending") for name in (*order, *rank)], null_placement="at_start"
    )
    return (
        rows.filter(np.append(_differs_from_next(rows, order), True))
        if rank and len(rows)
        else rows
    )


def _differs_from_next(rows: pa.RecordBatch, column_names: Sequence[str]) -> np.ndarray:
    """Return whether each row but the last differs from the next in any given column. Nulls never compare equal."""
    masks = [
        pc.not_equal(rows[name][1:], rows[name][:-1]).fill_null(True)
        for name in column_names
    ]
    return np.logical_or.reduce([mask.to_numpy(zero_copy_only=False) for mask in masks])


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        [*left.columns, *right.columns], [*left.schema.names, *right.schema.names]
    )


def _coalesce_batches(batches: Batches, max_rows: int) -> Batches:
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= max_rows:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, row_count = [], 0
    if row_count:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        slice_size = len(batch) // (batch.nbytes // _SLICE_BYTES + 1) or 1
        yield from (
            batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
        )
