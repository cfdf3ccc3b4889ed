"""Void handling for till items: matched cancellation and net amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cancel_voids(
    items: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: str = "add_remove_flag",
    copies_of: Sequence[str] = (),
) -> DataFrame:
    """Keep the additions (flag 1) that no removal (flag -1) cancels.

    Within each ``keys`` group the k-th removal cancels the k-th addition in
    ``order``, whatever their amounts and even when the addition comes after
    the removal.  So with ``r`` removals the first ``r`` additions go.
    Removals, surplus removals and any other flag value never appear.

    ``copies_of`` names columns that identify a row: rows equal on all of
    them are copies and count once.  ``order`` must end with those columns,
    so copies sit next to each other and are dropped by comparing each row
    with the previous one, inside the same window.

    The operator needs a single clustering on ``keys`` (none at all if the
    input is already partitioned on a subset of them) and a single sort.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    if copies_of:
        same = F.lit(True)
        for c in copies_of:
            same = same & F.lag(F.col(c)).over(window).eqNullSafe(F.col(c))
        items = (
            items.withColumn("_copy", F.coalesce(same, F.lit(False)))
            .filter(~F.col("_copy"))
            .drop("_copy")
        )
    removals = F.count_if(F.col(flag) == -1).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    additions_so_far = F.count_if(F.col(flag) == 1).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        items.withColumn("_removals", removals)
        .withColumn("_addition_no", additions_so_far)
        .filter((F.col(flag) == 1) & (F.col("_addition_no") > F.col("_removals")))
        .drop("_removals", "_addition_no")
    )


def net_amounts(
    items: DataFrame,
    keys: Sequence[str],
    amount: str = "amount",
    flag: str = "add_remove_flag",
    name: str = "net_amount",
) -> DataFrame:
    """Sum of ``amount * flag`` per group, keeping only positive totals.

    Amounts are summed as decimals, so amounts that cancel leave exactly zero.
    A group with an amount that no ``decimal(20,6)`` holds is summed as doubles.
    """
    exact = F.col(amount).try_cast("decimal(20,6)")
    inexact = F.count_if(F.col(amount).isNotNull() & ~exact.cast("double").eqNullSafe(F.col(amount).cast("double")))
    total = F.when(inexact == 0, F.sum(exact * F.col(flag)).cast("double")).otherwise(
        F.sum(F.col(amount) * F.col(flag))
    )
    return items.groupBy(*keys).agg(total.alias(name)).filter(F.col(name) > 0)
