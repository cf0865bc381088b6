"""Arrow helpers for operators that work on whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20


def text_slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches into runs of rows with about a megabyte of text each.

    Yields each run with its texts as strings (null: empty), so that what a task holds at
    once depends on the slice, or on one longer text, not on the batch.
    """
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        first, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(first, row - first), [t or "" for t in texts.slice(first, row - first).to_pylist()]
                first, held = row, 0
            held += int(size)
        if first < batch.num_rows:
            yield batch.slice(first), [t or "" for t in texts.slice(first).to_pylist()]


def other_columns(rows: DataFrame, *added: str) -> tuple[list[str], str]:
    """The columns that stay when some are added or replaced, and their part of a schema."""
    kept = [(name, kind) for name, kind in rows.dtypes if name not in added]
    return [name for name, _ in kept], "".join(f"`{name}` {kind}, " for name, kind in kept)
