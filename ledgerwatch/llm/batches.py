"""Arrow batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task handles at once.
PIECE = 1_000_000


def sliced(batch: pa.RecordBatch, size: np.ndarray, most: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows whose sizes add up to `most` at the most; a larger row comes alone."""
    reach = np.concatenate([[0], np.cumsum(size)])
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(reach, reach[start] + most, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def by_text(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of bounded text."""
    for batch in batches:
        yield from sliced(batch, pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
