"""Identifier builders for the till data: store-lane codes and transaction ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.parsing import remove_text, zero_pad


def store_lane_id(store: Column, lane: Column, strip_hyphens: bool = True) -> Column:
    """Store padded to 5 characters followed by lane padded to 2; never truncated.

    ``store`` may be a number or text such as ``12-11``; hyphens are removed
    first when ``strip_hyphens`` is set.
    """
    store_text = store.cast("string")
    if strip_hyphens:
        store_text = remove_text(store_text, "-")
    return F.concat(zero_pad(store_text, 5), zero_pad(lane, 2))


def transaction_id(day: Column, store_id: Column, lane: Column, trans_seq: Column) -> Column:
    """19-digit transaction id: ``yyyyMMdd``, store (5), lane (2), sequence (4).

    ``day`` is a date or ``yyyy-MM-dd`` text (a longer timestamp text works too,
    only its first ten characters are used).  Any part that does not fit its
    width, or is negative, yields NULL: the id never wraps or truncates.
    """
    digits = F.replace(F.substring(day.cast("string"), 1, 10), F.lit("-"), F.lit(""))
    number = F.when(F.length(digits) == 8, digits.try_cast("bigint"))
    fits = (
        number.between(0, 92_233_719)  # the id of a later day would pass 64 bits
        & store_id.between(0, 99_999)
        & lane.between(0, 99)
        & trans_seq.between(0, 9_999)
    )
    return F.when(fits, number * 10**11 + store_id * 10**6 + lane * 10**4 + trans_seq)
