"""SQL over DataFrames bound to names, in one query or in several steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, args: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with each ``{name}`` placeholder bound to the DataFrame passed as ``name``.

    ``args`` binds parameters written as ``:name``.  Nothing is registered in the
    catalog, so concurrent jobs cannot rebind each other's names.
    """
    return spark.sql(query, args=dict(args or {}), **frames)


def sql_steps(
    spark: SparkSession, steps: Sequence[tuple[str, str]], args: Mapping[str, object] | None = None, **frames: DataFrame
) -> DataFrame:
    """Run queries in turn, each given as (name, query), and return the last result.

    A step's result takes its name for the steps after it, also if another frame had
    that name before: the same query can thus be asked of a table before and after a change.
    """
    bound = dict(frames)
    for name, query in steps:
        # a query may only be given the frames that it mentions
        bound[name] = sql_over_views(spark, query, args, **{k: v for k, v in bound.items() if f"{{{k}}}" in query})
    return bound[steps[-1][0]]
