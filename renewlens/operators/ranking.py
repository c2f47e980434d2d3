"""Exact global ranks and equal-size groups without a single-task window.

``ntile`` over all rows of a large table would pull every row into one
partition. Here the rows are range-partitioned and sorted by Spark's
distributed sort, each partition numbers its own rows, and a table with one
row per partition (bounded by the partition count, hence safe to broadcast)
turns local numbers into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_global_rank(df: DataFrame, order: list[Column], name: str = "global_rank") -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so that ranks
    do not depend on partitioning. The sorted, numbered rows are
    checkpointed to the session's checkpoint folder, so the per-partition
    counts and the ranks are taken from one and the same materialisation.
    """
    numbered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def equal_groups(rank: Column, total: Column, groups: int) -> Column:
    """Group number 1..``groups`` of a 0-based rank, as SQL ``ntile`` assigns it.

    Consecutive groups whose sizes differ by at most one, larger ones first.
    """
    size = F.call_function("div", total, F.lit(groups))
    extra = total % F.lit(groups)
    big_rows = extra * (size + 1)
    in_big = F.call_function("div", rank, size + 1) + 1
    in_small = extra + F.call_function("div", rank - big_rows, F.greatest(size, F.lit(1))) + 1
    return F.when(rank < big_rows, in_big).otherwise(in_small).cast("int")
