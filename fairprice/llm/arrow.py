"""Arrow batches of bounded size for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

PIECE_BYTES = 8 << 20


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``most`` bytes of ``text``.

    Texts are never cut; one longer than ``most`` is a piece of its own.
    """
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0)
        part = np.cumsum(np.asarray(sizes, np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)
