"""Duplicate handling: exact-row dedupe and duplicate numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (NULLs equal) to one.

    Planned as a hash aggregate with a map-side partial step, so a group of
    copies, however large, is reduced before it is shuffled.
    """
    return df.dropDuplicates()


def number_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence, name: str = "dup_no", chunk: int = 100_000
) -> DataFrame:
    """Number rows 1, 2, ... within each ``keys`` group in ``order``; copies get consecutive numbers.

    ``order`` must tell apart any two rows of a group that are not copies.
    Copies are first collapsed into one row with a count (a hash aggregate
    with a map-side step, so a huge group of copies never meets in one
    place), the window numbers only distinct rows, and each row is then
    expanded back into its copies in chunks of at most ``chunk`` rows that
    are spread over tasks.
    """
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("_start", F.coalesce(F.sum("_copies").over(before), F.lit(0)) + 1)
    last_chunk = F.floor((F.col("_copies") - 1) / chunk).cast("bigint")
    chunks = numbered.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    spread = chunks.repartition("_chunk", *keys)
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_copies") - F.col("_chunk") * chunk)
    rows = spread.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), size - 1)))
    position = F.col("_start") + F.col("_chunk") * chunk + F.col("_k")
    return rows.select(*columns, position.cast("int").alias(name))
