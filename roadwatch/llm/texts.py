"""Texts of Arrow batches in runs of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 4_000_000


def text_runs(batches: Iterator[pa.RecordBatch], column: str, limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part take about ``limit`` bytes, or one longer text.

    Every text stays whole.  A column of lists is cut by the number of elements.
    Memory that Arrow no longer uses goes back to the system after each batch,
    since the worker lives on and later steps share the executor with it.
    """
    for batch in batches:
        texts = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
        sizes = pc.fill_null(length(texts), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
