"""Scalar rules that older pipelines ran as row-at-a-time user functions.

Here they are Column expressions: vectorised, code-generated, and callable
from SQL once registered (:mod:`tillflow.functions.sql`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: upper bound (inclusive) and label, from the youngest band up.
AGE_BANDS = [(14, "Child"), (24, "Youth"), (64, "Adult")]


def age_group(age: Column) -> Column:
    """1-14 Child, 15-24 Youth, 25-64 Adult; anything else (0, negatives, 65+) Senior.

    NULL stays NULL.
    """
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    lower = 1
    for upper, label in AGE_BANDS:
        expr = expr.when(age.between(lower, upper), F.lit(label))
        lower = upper + 1
    return expr.otherwise(F.lit("Senior"))
