"""Column functions that compute on the texts of a column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def arrow_column(column: Column, prepare: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Column:
    """Apply `prepare()`, called once per task, to every Arrow batch of a column.

    A column function keeps rows, their order and all other columns as they
    are, so repeated rows and clashing column names need no care.

    The optimizer would copy a deterministic function into every later filter
    on its result, and each copy would run in Python workers of its own. Declared
    as nondeterministic, it runs once for each row.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            yield compute(batch)
        pa.default_memory_pool().release_unused()  # the worker lives on between tasks

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns).asNondeterministic()(column)


def list_array(values: pa.Array, lengths: list[int]) -> pa.Array:
    """A list column over flat values, given how many belong to each row."""
    offsets = [0]
    for n in lengths:
        offsets.append(offsets[-1] + n)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def in_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive slices of about `size` bytes, which bounds the memory of work on them; a longer text is one of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(first, end - first)
        first = end
