"""Table-generating functions (one input value, any number of output rows)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flat_trans_items(text: Column) -> Column:
    """Array of ``struct(trans_id, product_id)`` for ``'trans|p1,p2,...'`` text.

    Repeated products are kept; an empty item after a trailing comma is
    ignored; NULL or empty text gives an empty array.  Ids are parsed as
    64-bit integers (malformed ids fail under ANSI mode, as bad input
    should).
    """
    head = F.split_part(text, F.lit("|"), F.lit(1))
    tail = F.split_part(text, F.lit("|"), F.lit(2))
    items = F.filter(F.split(tail, ",", -1), lambda x: x != "")
    rows = F.transform(
        items,
        lambda x: F.struct(head.cast("bigint").alias("trans_id"), x.cast("bigint").alias("product_id")),
    )
    return rows


def flat_trans(text: Column) -> Column:
    """Generator: one row ``(trans_id, product_id)`` per listed product (use in select)."""
    return F.inline(flat_trans_items(text))
