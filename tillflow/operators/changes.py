"""Change feeds: apply insert/update/delete rows to a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class AppliedChanges:
    table: DataFrame
    quarantine: DataFrame


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    flag: str,
    value_columns: Sequence[str],
) -> AppliedChanges:
    """Upsert ``I``/``U`` rows and remove ``D`` keys; quarantine what cannot apply.

    Flags are read after trimming spaces and upper-casing.  Unreadable flags
    (NULL, anything but I, U, D) are quarantined; so are keys carrying two or
    more distinct valid changes, whose base rows stay unchanged.  ``I`` or
    ``U`` replaces all base rows of the key by the change row (inserting it
    if absent); ``D`` removes them.  Only keys that change are shuffled
    against the base: an anti-join removes them, a union adds the new rows.
    """
    normalized = changes.dropDuplicates().withColumn("_op", F.upper(F.trim(F.col(flag))))
    readable = normalized.filter(F.col("_op").isin("I", "U", "D"))
    distinct_valid = readable.select(key, *value_columns, "_op").dropDuplicates()
    per_key = Window.partitionBy(key)
    counted = distinct_valid.withColumn("_changes", F.count(F.lit(1)).over(per_key))
    applicable = counted.filter(F.col("_changes") == 1)
    conflicts = counted.filter(F.col("_changes") > 1).select(key).distinct()

    kept = base.join(applicable.select(key), key, "left_anti")
    upserts = applicable.filter(F.col("_op").isin("I", "U")).select(key, *value_columns)
    table = kept.select(key, *value_columns).unionByName(upserts)

    unreadable = normalized.filter(~F.coalesce(F.col("_op").isin("I", "U", "D"), F.lit(False))).select(
        *changes.columns, F.lit("unreadable change flag").alias("reason")
    )
    conflicting = readable.join(conflicts, key, "left_semi").select(
        *changes.columns, F.lit("conflicting changes for one key").alias("reason")
    )
    return AppliedChanges(table=table, quarantine=unreadable.unionByName(conflicting))
