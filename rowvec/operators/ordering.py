"""Order-dependent scans (numbering, running maxima) without a global window.

A window with ``orderBy`` but no ``partitionBy`` runs in one task. Instead the
rows are range-partitioned into blocks of similar size; each block is scanned
by its own task, and a small per-block summary (one row per block, bounded by
the shuffle partition count) is prefix-combined and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowvec.session import cut_lineage

BLOCK = "_block"


def with_blocks(df: DataFrame, order: Sequence[Column], blocks: int | None = None) -> DataFrame:
    """Range-partition by ``order`` and tag each row with its block number.

    Block numbers increase with the order, so block ``b`` holds only rows that
    sort before every row of block ``b + 1``. The tagged rows are written once:
    range boundaries come from a sample, so a second evaluation could draw others.
    """
    spread = df.repartitionByRange(blocks, *order) if blocks else df.repartitionByRange(*order)
    return cut_lineage(spread.withColumn(BLOCK, F.spark_partition_id()))


def _earlier_blocks() -> Window:
    return Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)


def sequence_numbers(df: DataFrame, order: Sequence[Column], start: int, name: str) -> DataFrame:
    """Adds gap-free numbers ``start, start+1, ...`` following a total ``order``."""
    blocked = with_blocks(df, order)
    within = blocked.withColumn(
        "_r", F.row_number().over(Window.partitionBy(BLOCK).orderBy(*order)))
    counts = blocked.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(BLOCK, F.coalesce(F.sum("_n").over(_earlier_blocks()), F.lit(0)).alias("_off"))
    numbered = within.join(F.broadcast(offsets), BLOCK)
    return numbered.withColumn(
        name, (F.lit(start) + F.col("_off") + F.col("_r") - 1).cast("long")
    ).drop(BLOCK, "_r", "_off")


def previous_max(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Adds the largest ``value`` among rows strictly earlier in ``order`` (null for the first).

    ``order`` must be unique per row.
    """
    blocked = with_blocks(df, [F.col(order)])
    earlier_rows = Window.partitionBy(BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_in", F.max(value).over(earlier_rows))
    block_max = blocked.groupBy(BLOCK).agg(F.max(value).alias("_bmax"))
    before = block_max.select(BLOCK, F.max("_bmax").over(_earlier_blocks()).alias("_before"))
    joined = within.join(F.broadcast(before), BLOCK)
    return joined.withColumn(name, F.greatest("_in", "_before")).drop(BLOCK, "_in", "_before")


def running_max(df: DataFrame, key: str, order: Sequence[Column], value: str, name: str, own: bool = True) -> DataFrame:
    """Adds the largest ``value`` so far among rows of the same ``key``, in ``order``.

    The row itself counts unless ``own`` is false. A key with very many rows is spread
    over several blocks: each takes over the last key, and its maximum, of those before.
    """
    blocked = with_blocks(df, [F.col(key), *order])
    frame = Window.partitionBy(BLOCK, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    within = blocked.withColumn("_in", F.max(value).over(frame))
    ends = blocked.groupBy(BLOCK).agg(F.max(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))).alias("_end"))
    before = ends.select(BLOCK, F.max("_end").over(_earlier_blocks()).alias("_before"))
    carried = F.when(F.col("_before.k").eqNullSafe(F.col(key)), F.col("_before.v"))
    return (within.join(F.broadcast(before), BLOCK)
            .withColumn(name, F.greatest(F.col("_in"), carried)).drop(BLOCK, "_in", "_before"))
