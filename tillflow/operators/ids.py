"""Gap-free ids in a sort order, computed without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import reliable_checkpoint

_LOW_BITS = (1 << 33) - 1


def dense_ids_in_order(
    df: DataFrame, order_col: str, id_col: str, start: int | Column
) -> DataFrame:
    """Give each row ``start, start + 1, ...`` following ascending ``order_col``.

    ``order_col`` values must be distinct.  The rows are range-partitioned
    and sorted within partitions; ``monotonically_increasing_id`` then holds
    (partition, position) for every row.  Range bounds are sampled, so the
    placed rows are checkpointed once and both counts and ids come from that copy.  Only the per-partition row counts
    (one row per partition) are aggregated and turned into offsets, which are
    broadcast back.  No task ever sees more than its own range.
    """
    ranged = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    placed = reliable_checkpoint(ranged.withColumn("_pos", F.monotonically_increasing_id()))
    located = placed.select(
        "*",
        F.shiftright("_pos", 33).alias("_part"),
        F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)).alias("_local"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pos", "_part", "_local", "_offset")
    )
