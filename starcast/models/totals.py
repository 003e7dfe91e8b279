"""Tree aggregation of arrays that minimizes shuffle size and collects only final results.

Each task pre-aggregates its partition and shuffles only the non-zero cells. Reducers merge these
partial sums ``FAN_IN`` at a time, and a final task computes results that span several items.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of partial sums that one reducer merges.
FAN_IN = 16
CODEC = "zstd"

SCHEMA = "item string, receiver bigint, part bigint, content binary"


class Totals(NamedTuple):
    """Sums by key: ``keys`` is sorted ascending and labels the second axis of ``values``."""

    keys: np.ndarray
    values: np.ndarray


def add(first: Totals, second: Totals) -> Totals:
    """Add two totals over the union of their keys."""
    if np.array_equal(first.keys, second.keys):
        return Totals(first.keys, first.values + second.values)
    keys, indices = np.unique(
        np.concatenate([first.keys, second.keys]), return_inverse=True
    )
    values = np.zeros(
        (len(first.values), len(keys), *first.values.shape[2:]), first.values.dtype
    )
    values[:, indices[: len(first.keys)]] = first.values
    values[:, indices[len(first.keys) :]] += second.values
    return Totals(keys, values)


def pack(totals: Totals) -> tuple:
    """Losslessly encode totals as built-in types: key deltas, a non-zero bitmap and non-zero values."""
    keys, values = totals
    key_deltas = np.diff(keys, prepend=keys.dtype.type(0))
    nonzero_mask = values != 0
    return values.shape, *map(
        _compress_array, (key_deltas, np.packbits(nonzero_mask), values[nonzero_mask])
    )


def unpack(packed: tuple) -> Totals:
    """Decode totals encoded by ``pack``."""
    shape, *arrays = packed
    key_deltas, bitmap, nonzero_values = (_decompress_array(*array) for array in arrays)
    values = np.zeros(math.prod(shape), nonzero_values.dtype)
    values[np.unpackbits(bitmap, count=len(values)).view(bool)] = nonzero_values
    return Totals(key_deltas.cumsum(dtype=key_deltas.dtype), values.reshape(shape))


def _compress_array(numbers: np.ndarray) -> tuple[str, int, list[bytes]]:
    """Compress each byte plane separately, since most byte positions vary little across values."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    compressed = [pa.compress(plane.tobytes(), CODEC, asbytes=True) for plane in planes]
    return numbers.dtype.str, len(numbers), compressed


def _decompress_array(dtype: str, length: int, compressed: list[bytes]) -> np.ndarray:
    planes = (pa.decompress(plane, length, CODEC, asbytes=True) for plane in compressed)
    return (
        np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
        .ravel()
        .view(dtype)
    )


def summed(
    rows: DataFrame,
    n_parts: int,
    tally: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, Hashable, Totals]]],
    answer: Callable[[Hashable, Totals], Any],
    conclude: Callable[[Callable[[Hashable], Totals]], dict] | None = None,
) -> dict:
    """Sum each item's totals across all parts and collect the results computed from them.

    Args:
        tally: reads a partition and yields ``(part_id, item, totals)`` tuples.
        answer: returns an item's result, or None to defer it if it also depends on other items.
        conclude: takes a function that looks up the totals of deferred items, and returns
            additional results by name. Within a part, all deferred items must come from the
            same partition.

    Items and results must contain only built-in types and arrays.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> tuple[int, dict]:
        part_id, sums = 0, {}
        for part_id, item, totals in tally(batches):
            sums[item] = add(sums[item], totals) if item in sums else totals
        return part_id, sums

    def build_result_batch(results: dict, get_totals: Callable) -> pa.RecordBatch:
        resolved = {
            item: result for item, result in results.items() if result is not None
        }
        return _to_record_batch(
            None,
            0,
            (
                resolved | conclude(get_totals)
                if len(resolved) < len(results)
                else resolved
            ),
        )

    def finalize_single_part(batches):
        _, sums = aggregate_partition(batches)
        yield build_result_batch(
            {item: answer(item, sums[item]) for item in sums}, sums.get
        )

    def emit_partial_sums(batches):
        part_id, sums = aggregate_partition(batches)
        return (
            _to_record_batch(item, part_id, pack(totals))
            for item, totals in sums.items()
        )

    def make_reducer(is_final: bool) -> Callable:
        def reduce_group(group: pa.Table) -> pa.Table:
            items, partial_sums = zip(
                *_deserialize_batches(group.sort_by("part").to_batches())
            )
            total = reduce(add, map(unpack, partial_sums))
            result = answer(items[0], total) if is_final else None
            packed = pack(total) if result is None else None
            content = (result, packed) if is_final else packed
            return pa.table(
                _to_record_batch(items[0], group["receiver"][0].as_py(), content)
            )

        return reduce_group

    def finalize_merged_parts(batches):
        reduced = dict(_deserialize_batches(batches))
        results = {item: result for item, (result, _) in reduced.items()}
        yield build_result_batch(results, lambda item: unpack(reduced[item][1]))

    if n_parts == 1:
        rows = rows.mapInArrow(finalize_single_part, SCHEMA)
    else:
        rows = rows.mapInArrow(emit_partial_sums, SCHEMA)
        while n_parts > 1:
            n_parts = math.ceil(n_parts / FAN_IN)
            rows = rows.groupBy("item", "receiver").applyInArrow(
                make_reducer(n_parts == 1), SCHEMA
            )
        rows = rows.repartition(1).mapInArrow(finalize_merged_parts, SCHEMA)
    collected = (pickle.loads(row.content) for row in rows.collect())
    return {
        name: result for _, results in collected for name, result in results.items()
    }


def _to_record_batch(item: Hashable, part_id: int, content: Any) -> pa.RecordBatch:
    values = (repr(item), part_id // FAN_IN, part_id, pickle.dumps((item, content)))
    return pa.record_batch(
        [[value] for value in values], ["item", "receiver", "part", "content"]
    )


def _deserialize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Hashable, Any]]:
    return (
        pickle.loads(content.as_py())
        for batch in batches
        for content in batch["content"]
    )
