"""Tell rows that may belong to a set of ids from those that surely don't, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the filter, whatever the number of ids: at most 16 MB are sent to the executors.
FILTER_BITS = 1 << 27
_BLOCK = 1 << 15


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may be in ``ids(id)``, and all others.

    The first part holds every row whose value is in ``ids`` and a few whose hash
    merely meets another's; join it to ``ids`` to be exact.  The more ids there
    are, the more rows it holds.  A null value is in the second part.
    """
    place = F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(FILTER_BITS))
    blocks = ids.select(place.alias("place")).groupBy(F.expr(f"place div {_BLOCK}").alias("_block"))
    blocks = blocks.agg(F.bitmap_construct_agg(F.col("place") % _BLOCK).alias("_bits"))
    own = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS))
    marked = rows.withColumn("_place", F.when(F.col(column).isNotNull(), own))
    marked = marked.join(F.broadcast(blocks), F.expr(f"_place div {_BLOCK} = _block"), "left")
    at = f"_place % {_BLOCK}"
    byte = f"conv(hex(substring(_bits, cast(({at}) div 8 AS int) + 1, 1)), 16, 10)"
    hit = F.expr(f"coalesce(shiftright(cast({byte} AS int), cast(({at}) % 8 AS int)) & 1, 0) = 1")
    return tuple(marked.where(part).select(*(f"`{c}`" for c in rows.columns)) for part in (hit, ~hit))
