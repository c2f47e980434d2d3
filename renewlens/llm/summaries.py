"""Merging one small summary of each partition into one of the whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Summaries that one task, or in the end the driver, merges.
FAN = 32


def summarise(df: DataFrame, of: Callable[[Iterator[pa.RecordBatch]], bytes | None], merge: Callable[[bytes, bytes], bytes]) -> bytes | None:
    """``of`` the rows of each partition, merged two by two; None if no partition gives a summary.

    Tasks merge groups of summaries until few are left, so that the driver's share doesn't
    grow with the number of partitions. The order of merging is fixed. ``df`` must come
    from a scan or a stored table without a shuffle, so that its partitions are known.
    """
    fields = pa.schema([("part", pa.int64()), ("held", pa.binary())])

    def rows(held: Iterable[tuple[int, bytes | None]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": p, "held": h} for p, h in held if h is not None], fields)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield rows([(TaskContext.get().partitionId(), of(batches))])

    def next_level(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("part").to_pylist()
        return pa.Table.from_batches([rows([(ordered[0]["part"] // FAN, reduce(merge, (r["held"] for r in ordered)))])])

    parts = df.rdd.getNumPartitions()
    level = df.mapInArrow(first, "part long, held binary")
    while parts > FAN:
        level = level.groupBy(F.expr(f"part div {FAN}")).applyInArrow(next_level, "part long, held binary")
        parts = -(-parts // FAN)
    held = [bytes(r["held"]) for r in sorted(level.collect(), key=lambda r: r["part"])]
    return reduce(merge, held) if held else None


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
