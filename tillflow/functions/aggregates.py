"""Pass/fail and acceptance rules as native aggregate and array expressions.

Each is built from Spark's own aggregates (``count``, ``min``, ``avg``), so
the planner keeps a map-side partial step and the result never depends on
row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def has_passed(score: Column, min_each, min_avg) -> Column:
    """Per group: ``NO`` if a score or the mean is too low, ``NULL`` (text) if a
    score is missing, else ``YES``; SQL NULL when the group has no score at all.

    Precedence is fixed: NO beats the missing-score flag, whatever the row order.
    """
    valid = F.count(score)
    too_low = (F.min(score) < _lit(min_each)) | (F.avg(score) < _lit(min_avg))
    return (
        F.when(valid == 0, F.lit(None).cast("string"))
        .when(too_low, F.lit("NO"))
        .when(F.count(F.lit(1)) > valid, F.lit("NULL"))
        .otherwise(F.lit("YES"))
    )


def has_passed_complex(score: Column, min_each, min_avg) -> Column:
    """Like :func:`has_passed` but missing scores are simply skipped."""
    too_low = (F.min(score) < _lit(min_each)) | (F.avg(score) < _lit(min_avg))
    return F.when(F.count(score) == 0, F.lit(None).cast("string")).when(too_low, "NO").otherwise("YES")


def example_avg(x: Column) -> Column:
    """Mean of the non-NULL values; NULL when there are none."""
    return F.avg(x)


def is_accepted(bands: Column, min_each, min_avg) -> Column:
    """True if no element is below ``min_each`` and the mean is not below ``min_avg``.

    An empty array is accepted; a NULL array, a NULL element or a NULL
    threshold gives NULL.
    """
    size = F.size(bands)
    has_null = F.exists(bands, lambda x: x.isNull())
    total = F.aggregate(bands, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    verdict = (F.array_min(bands) >= _lit(min_each)) & ((total / size) >= _lit(min_avg))
    return (
        F.when(bands.isNull() | has_null, F.lit(None).cast("boolean"))
        .when(size == 0, F.lit(True) & _lit(min_each).isNotNull() & _lit(min_avg).isNotNull())
        .otherwise(verdict)
    )


def is_accepted_group(score: Column, min_each, min_avg) -> Column:
    """:func:`is_accepted` over the scores of a group, without building the array.

    Gives the same answer as collecting the group's scores into an array
    and applying :func:`is_accepted`, but as a partial aggregate: no group,
    however large, is gathered in one place.
    """
    verdict = (F.min(score) >= _lit(min_each)) & (F.avg(score) >= _lit(min_avg))
    return F.when(F.count(F.lit(1)) > F.count(score), F.lit(None).cast("boolean")).otherwise(verdict)
