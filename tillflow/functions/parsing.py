"""Strict text-to-value parsing for ragged, hand-typed records.

Spark's casts are forgiving (they trim spaces, accept ``NaN``); till logs and
CSV exports need the opposite: a field is a value only if it is written
exactly as one.  Each helper returns NULL for text that does not qualify.
Patterns end in ``\\z``, as ``$`` would let a line break follow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MINUTE_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_int(text: Column) -> Column:
    """Optional sign and decimal digits within the 32-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """A plain decimal or scientific number, else NULL (no NaN, no Infinity)."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def minute_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` naming a real calendar minute, else NULL."""
    return F.when(text.rlike(MINUTE_TS_TEXT), text.try_cast("timestamp"))


def two_layout_date(text: Column) -> Column:
    """Read ``yyyy-MM-dd``, else ``dd-MMM-yy`` (any case, ``yy`` as 20yy), else NULL."""
    iso = F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    short = F.when(
        text.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\z"),
        F.try_to_date(text, "dd-MMM-yy"),
    )
    return F.coalesce(iso, short)


def field(fields: Column, position: int) -> Column:
    """1-based field of a split record; NULL when the record is shorter."""
    return F.get(fields, position - 1)


def split_field(text: Column, sep: str, position: int) -> Column:
    """Split on a literal separator and pick the 1-based ``position``-th token."""
    return F.split_part(text, F.lit(sep), F.lit(position))


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad the decimal text of ``value`` with zeros; never truncates.

    NULL stays NULL (``format_string`` would print the word ``null``).
    """
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def remove_text(text: Column, needle: str) -> Column:
    """Delete every occurrence of ``needle``."""
    return F.replace(text, F.lit(needle), F.lit(""))


def date_key(ts: Column | None = None) -> Column:
    """``yyyyMMdd`` of a timestamp or date, or of today when none is given."""
    return F.date_format(ts if ts is not None else F.current_date(), "yyyyMMdd")
