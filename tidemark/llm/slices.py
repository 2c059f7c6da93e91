"""Bounded pieces of Arrow batches, for operators that work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch, column: str, rows: int = 1000, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` of up to ``rows`` rows and ``size`` bytes of ``column``; one row at least."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
    first, before = 0, 0
    while first < len(ends):
        last = max(first + 1, min(first + rows, int(np.searchsorted(ends, before + size, "right"))))
        yield batch.slice(first, last - first)
        first, before = last, int(ends[last - 1])
