"""Slice Arrow batches by byte size, so a task's working memory doesn't depend on the session's batch size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with at most ``max_bytes`` of ``column`` after their first row. Rows are never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        start_offsets = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*start_offsets, batch.num_rows]):
            yield batch.slice(start, end - start)
