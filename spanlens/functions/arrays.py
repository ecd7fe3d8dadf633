"""Row-local Arrow functions over arrays and numbers that SQL expressions can't do in one pass.

Array lambdas look at every element of one array for every element of the other, so a
long document costs the product of both. These functions take sorted offsets and go
through them once, or by binary search.

Spark hands a function thousands of rows at once. Python's lists and strings take many
times the room of the values in them, so ``row_function`` passes on a few rows at a time,
and a worker's memory doesn't depend on the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


ROWS_AT_ONCE = 64


def row_function(work: Callable[..., pa.Array], kind: T.DataType | str, inputs: int = 1) -> Callable[..., Column]:
    """A column function of ``inputs`` columns from ``work``, which gets Arrow arrays of at most ``ROWS_AT_ONCE`` rows."""
    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for first in range(0, len(column), ROWS_AT_ONCE):
                yield work(column.slice(first, ROWS_AT_ONCE))

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for first in range(0, len(columns[0]), ROWS_AT_ONCE):
                yield work(*(column.slice(first, ROWS_AT_ONCE) for column in columns))

    return F.arrow_udf(one if inputs == 1 else several, kind)


def each_row(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The values of each row's list; an empty array for null."""
    offsets = lists.offsets.to_numpy()
    first = int(offsets[0])
    values = lists.values.slice(first, int(offsets[-1]) - first).to_numpy(zero_copy_only=False)
    offsets = (offsets - first).tolist()
    for a, b, there in zip(offsets, offsets[1:], lists.is_valid().to_pylist()):
        yield values[a:b] if there else values[:0]


def as_lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """Arrow lists from one array for each row."""
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], kind))


def _find_positions(wanted: pa.Array, ordered: pa.Array) -> pa.Array:
    found = []
    for values, row in zip(each_row(wanted), each_row(ordered)):
        at = np.searchsorted(row, values)
        hit = at < len(row)
        hit[hit] = row[at[hit]] == values[hit]
        found.append(np.where(hit, at, -1).astype(np.int32))
    return as_lists(found, pa.int32())


_positions = row_function(_find_positions, T.ArrayType(T.IntegerType()), 2)


def positions(wanted: Column, ordered: Column) -> Column:
    """0-based position of each wanted value in a strictly ascending array, -1 if it isn't there."""
    return _positions(wanted, ordered)


def _keep_longest(starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for start, end in zip(each_row(starts), each_row(ends)):
        kept: list[int] = []
        for i, (a, b) in enumerate(zip(start.tolist(), end.tolist())):
            if not kept or a >= end[kept[-1]]:
                kept.append(i)
            elif b - a > end[kept[-1]] - start[kept[-1]]:
                kept[-1] = i
        rows.append(np.array(kept, np.int32))
    return as_lists(rows, pa.int32())


_longest_first = row_function(_keep_longest, T.ArrayType(T.IntegerType()), 2)


def longest_first(starts: Column, ends: Column) -> Column:
    """Positions of the spans (by ascending start) that a left-to-right pass keeps.

    A span that starts before the end of the last kept one replaces it if it is strictly
    longer, and is dropped otherwise.
    """
    return _longest_first(starts, ends)


def _tag_spans(sizes: pa.Array, firsts: pa.Array, lasts: pa.Array, kinds: pa.Array) -> pa.Array:
    rows = []
    for size, first, last, kind in zip(sizes.to_pylist(), each_row(firsts), each_row(lasts), each_row(kinds)):
        tags = ["O"] * max(size, 0)
        for a, b, name in zip(first.tolist(), last.tolist(), kind):
            tags[a:b + 1] = [f"B-{name}", *[f"I-{name}"] * (b - a)]
        rows.append(tags)
    return pa.array(rows, pa.list_(pa.string()))


_span_tags = row_function(_tag_spans, T.ArrayType(T.StringType()), 4)


def span_tags(size: Column, first: Column, last: Column, kind: Column) -> Column:
    """BIO tags of ``size`` tokens from spans of token positions; a later span overwrites an earlier one."""
    return _span_tags(size, first, last, kind)


def round_even(number: Column, digits: int) -> Column:
    """``number`` rounded to nearest by its exact binary value; only exact ties go to the even digit.

    Spark's own rounding goes by the printed digits, so it takes 1.925 for a tie although
    the stored number lies above it.
    """
    @F.arrow_udf(T.DoubleType())
    def rounded(values: pa.Array) -> pa.Array:
        return pa.array([None if x is None else round(x, digits) for x in values.to_pylist()], pa.float64())

    return rounded(number.cast("double"))
