"""Data-quality gates for staged loads.

A stage (the batch about to be loaded) is checked against the target (what
earlier loads stored) before anything is appended:

* ``null_keys``      -- stage rows whose key is NULL;
* ``duplicate_keys`` -- distinct keys occurring more than once in the stage;
* ``collisions``     -- distinct stage keys already in the target;
* ``orphans``        -- stage rows whose foreign key (NULL included) is not
  among the parent keys.

All checks of one stage run as a single Spark job that returns one row of
counts; only that row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_keys(stage: DataFrame, key: str) -> DataFrame:
    return stage.select(F.count_if(F.col(key).isNull()).alias("null_keys"))


def duplicate_keys(stage: DataFrame, key: str) -> DataFrame:
    per_key = stage.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.select(F.count_if(F.col("_n") > 1).alias("duplicate_keys"))


def collisions(stage: DataFrame, target: DataFrame, key: str) -> DataFrame:
    keys = stage.select(key).filter(F.col(key).isNotNull()).distinct()
    hits = keys.join(target.select(key).distinct(), key, "left_semi")
    return hits.select(F.count(F.lit(1)).alias("collisions"))


def orphans(child: DataFrame, parents: Sequence[DataFrame], key: str, name: str = "orphans") -> DataFrame:
    """Child rows whose ``key`` (NULL included) is in none of ``parents``."""
    parent_keys = parents[0].select(key)
    for extra in parents[1:]:
        parent_keys = parent_keys.unionByName(extra.select(key))
    parent_keys = parent_keys.filter(F.col(key).isNotNull()).distinct()
    missing = child.join(parent_keys, key, "left_anti")
    return missing.select(F.count(F.lit(1)).alias(name))


def combine_counts(*counts: DataFrame) -> DataFrame:
    """Merge one-row, one-column count frames into a single row (no cross join).

    Each frame is widened with zeros for the other names, the frames are
    unioned and summed.
    """
    names = [frame.columns[0] for frame in counts]
    widened = [
        frame.select(*[(F.col(n) if n == frame.columns[0] else F.lit(0)).cast("bigint").alias(n) for n in names])
        for frame in counts
    ]
    merged = widened[0]
    for frame in widened[1:]:
        merged = merged.unionByName(frame)
    return merged.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def key_report(stage: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """One row: null_keys, duplicate_keys, collisions."""
    return combine_counts(
        null_keys(stage, key), duplicate_keys(stage, key), collisions(stage, target, key)
    )


@dataclass
class GateResult:
    passed: bool
    checks: dict[str, int]
    first_failure: str | None


KEY_CHECKS = ["null_keys", "duplicate_keys", "collisions"]


def evaluate(report_row: dict[str, int], order: Sequence[str]) -> GateResult:
    failure = next((name for name in order if report_row[name] > 0), None)
    return GateResult(passed=failure is None, checks=dict(report_row), first_failure=failure)


def check_keys(stage: DataFrame, target: DataFrame, key: str) -> GateResult:
    """Null, uniqueness and collision checks, in that order."""
    row = key_report(stage, target, key).first().asDict()
    return evaluate(row, KEY_CHECKS)


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> GateResult:
    row = orphans(child, [parent], key).first().asDict()
    return evaluate(row, ["orphans"])
