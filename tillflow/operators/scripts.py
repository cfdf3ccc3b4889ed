"""Streaming rows through user programs (Hive-style script transformation).

Rows go to the program's stdin as tab-separated text, one per line (NULL as
``\\N``), and its stdout is parsed back with a declared schema.  The program
runs once per task, so it scales with the partitions and never sees more
than its task's rows.
"""

from __future__ import annotations

import shlex
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAB = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t'"


def python_command(script: str) -> str:
    """Command line that runs a Python script with this interpreter."""
    return f"{shlex.quote(sys.executable)} {shlex.quote(script)}"


def transform_rows(
    df: DataFrame, command: str, columns: Sequence[str], output_schema: str
) -> DataFrame:
    """Pipe ``columns`` of every row through ``command``; parse its output as ``output_schema``.

    ``output_schema`` is DDL such as ``"day STRING, hits BIGINT"``.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    statement = (
        f"SELECT TRANSFORM({cols}) {_TAB} USING '{command}' AS ({output_schema}) {_TAB} FROM {{src}}"
    )
    return df.sparkSession.sql(statement, src=df.select(*columns))


def map_reduce_rows(
    df: DataFrame,
    mapper: str,
    reducer: str,
    columns: Sequence[str],
    key: str,
    map_schema: str,
    reduce_schema: str,
    combine: bool = True,
) -> DataFrame:
    """Mapper, optional combiner, shuffle on ``key``, reducer: MapReduce in one plan.

    The reducer must accept its input clustered by ``key`` and may see a key
    more than once across tasks only when ``combine`` is off.  With
    ``combine`` on, the reducer first runs inside every map task on that
    task's sorted mapper output (like a MapReduce combiner), so each task
    ships at most one row per key and a hot key costs the final reducer one
    row per map task instead of one per input line.  The reducer's output
    must then be valid reducer input (``key`` first, same layout).
    """
    mapped = transform_rows(df, mapper, columns, map_schema)
    map_cols = [f.name for f in mapped.schema.fields]
    if combine:
        mapped = transform_rows(mapped.sortWithinPartitions(key), reducer, map_cols, map_schema)
    clustered = mapped.repartition(key).sortWithinPartitions(key)
    return transform_rows(clustered, reducer, map_cols, reduce_schema)


