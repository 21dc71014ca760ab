"""Dense surrogate keys 1..n in a total order, without moving all rows to one task.

A global ``row_number()`` over an unpartitioned window funnels every row through one
task. Instead the rows are range-partitioned on the order, sorted within partitions and
tagged with their partition and position; that result is written to the checkpoint folder so the sampled
range bounds cannot change between jobs. A tiny per-partition count table (one row per
partition) gives each partition its starting offset, which is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize

_PID = "__sf_pid"
_POS = "__sf_pos"
_TIE = "__sf_tie"


def ascending_nulls_last(columns: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


def assign_surrogate_keys(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` numbering the rows ``start``, ``start + 1``, ... in ``order_by``.

    ``order_by`` takes column names (ascending, NULLs last) or sort expressions. Rows that
    tie on the whole order are interchangeable, so list every column that can differ. The
    numbering is the same under any input partitioning.
    """
    # Rows equal on the whole order are interchangeable. A random last key lets the range
    # partitioner split a long run of them (say a third of the table) across tasks; it is
    # fixed once the tagged rows are materialised below.
    orders = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order_by] + [F.col(_TIE).asc()]
    drawn = df.withColumn(_TIE, (F.rand(17) * 65536).cast("int"))
    # Without an explicit count, adaptive execution may merge neighbouring ranges of a small
    # input; merged ranges stay contiguous, so partition ids still follow the order.
    ranged = drawn.repartitionByRange(num_partitions, *orders) if num_partitions else drawn.repartitionByRange(*orders)
    tagged = (
        ranged
        .sortWithinPartitions(*orders)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .drop(_TIE)
    )
    tagged = materialize(tagged, "keys")
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__sf_n"))
    # One row per partition: the window below is tiny by construction.
    offsets = counts.select(
        _PID,
        (F.sum("__sf_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__sf_before"),
    ).fillna(0, subset=["__sf_before"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (start_col + F.col("__sf_before") + F.col(_POS)).cast("long"))
        .drop(_PID, _POS, "__sf_before")
    )


def append_with_keys(
    existing: DataFrame, new: DataFrame, name: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Number ``new`` after the largest key of ``existing`` and append it; old keys stay."""
    top = existing.agg(F.coalesce(F.max(name), F.lit(0)).alias("m"))
    numbered = assign_surrogate_keys(new, name, order_by, start=top.scalar() + 1)
    return existing.unionByName(numbered.select(*existing.columns))
