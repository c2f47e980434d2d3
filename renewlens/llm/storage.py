"""Cutting lineage and slicing Arrow batches, shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from renewlens.sources.store import checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it from there.

    Later stages then survive lost executors without recomputing ``df``.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of ``column`` each, at least one row.

    Python workers live on between tasks, so after the last slice freed memory goes back to the machine.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
    release_memory()


def release_memory() -> None:
    """Return memory that is free, but kept for later by Arrow and the C library."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU only
    if trim:
        trim(0)
