"""File-backed tables: whole rewrites, literal rows, partition upkeep, dynamic partition overwrite.

Tables live in a work database whose location is below the session's shared
checkpoint root, so every executor can read them and no table depends on a
machine-local folder.  Spark cannot ``UPDATE`` or ``DELETE`` Parquet tables,
so a change writes the table's next version completely and then puts it in
place.  Changes are single-writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillflow.session import checkpoint_root, new_work_dir, session_conf
from tillflow.sources.files import delete_path

WORK_DATABASE = "tillflow_work"


def work_database(spark: SparkSession) -> str:
    """Create (once per session) the work database under the checkpoint root."""
    location = f"{checkpoint_root(spark)}/tillflow/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{location}'")
    return WORK_DATABASE


def new_table_name(spark: SparkSession, stem: str) -> str:
    return f"{work_database(spark)}.{stem}_{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create managed table ``name`` from ``df`` (fails if it already exists)."""
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.format("parquet").mode("errorifexists").partitionBy(*partition_by)
    writer.saveAsTable(name)


def _stage(df: DataFrame, partition_by: Sequence[str]) -> tuple[str, DataFrame]:
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tillflow/staging/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    with session_conf(spark, **{"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}):
        staged = spark.read.schema(df.schema).parquet(path)
    return path, staged.select(*df.columns)


def _overwrite(rows: DataFrame, name: str, mode: str) -> None:
    """Overwrite table ``name`` with ``static`` (all) or ``dynamic`` (only the rows') partitions.

    ``insertInto`` takes the mode from the session.  Each write has a session of
    its own, so that jobs side by side can't change each other's mode.
    """
    spark = rows.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        own = spark.newSession()
        own.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        own.table(f"global_temp.{view}").write.insertInto(name, overwrite=True)
    finally:
        spark.catalog.dropGlobalTempView(view)
    spark.catalog.refreshTable(name)


def rewrite_table(
    spark: SparkSession, name: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace table ``name`` by ``transform(current rows)``.

    The new version is written to a folder of its own; then the catalog points
    the table there, in one step.  Readers see the old version or the new one,
    and a write that fails leaves the old one in place.  Its files stay for
    readers that are still at work on them.

    Two kinds of change take more than one step.  A partitioned table is
    overwritten from the finished copy, as each of its partitions has a folder of
    its own.  When columns change, a new table takes over the name, and the old one is
    dropped last.
    """
    current = spark.table(name)
    partition_cols = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    result = transform(current)
    if {f.name: f.dataType for f in result.schema} != {f.name: f.dataType for f in current.schema}:
        version, old = new_work_dir(spark, "versions"), f"{name}_old_{uuid.uuid4().hex[:8]}"
        result.write.partitionBy(*partition_cols).parquet(version)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in result.schema)
        partitioned = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} LOCATION '{version}'")
        if partition_cols:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.sql(f"DROP TABLE {old}")
    elif partition_cols:
        staging, staged = _stage(result, partition_cols)
        _overwrite(staged.select(*current.columns), name, "static")
        delete_path(spark, staging)
    else:
        version = new_work_dir(spark, "versions")
        result.select(*current.columns).write.parquet(version)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)


def insert_values(spark: SparkSession, name: str, rows: Sequence[Mapping[str, object]]) -> None:
    """Append literal rows, given as ``{column: value}`` with the same columns in each.

    Values may be lists, dicts (for maps) and tuples (for structs).  Columns that the
    rows don't name get the table's default, or NULL if it has none.
    """
    types = {f.name: f.dataType for f in spark.table(name).schema}
    named = list(rows[0])
    schema = StructType([StructField(c, types[c]) for c in named])
    literal = spark.createDataFrame([tuple(row[c] for c in named) for row in rows], schema)
    columns = ", ".join(f"`{c}`" for c in named)
    spark.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {{literal}}", literal=literal)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``condition`` is true; keep all other rows."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay (SQL DELETE)."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def retype_column(df: DataFrame, name: str, converted: Column) -> DataFrame:
    """Replace column ``name`` by ``converted`` in place (same position)."""
    return df.select(*[converted.alias(c) if c == name else F.col(c) for c in df.columns])


def overwrite_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Insert ``rows`` into partitioned table ``name`` replacing only their partitions.

    All other partitions stay.
    """
    _overwrite(rows.select(*spark.table(name).columns), name, "dynamic")


def append_partition(spark: SparkSession, name: str, column: str, value: str, rows: DataFrame) -> None:
    """Add ``rows`` to one partition of ``name``, creating it if it is missing.

    ``rows`` hold the table's other columns; what is stored already stays.
    """
    named = rows.withColumn(column, F.lit(value))
    named.select(*spark.table(name).columns).write.insertInto(name)


def _spec(column: str, value: str) -> str:
    escaped = value.replace("'", "\\'")
    return f"{column} = '{escaped}'"


def drop_partition(spark: SparkSession, name: str, column: str, value: str) -> None:
    """Remove one partition; a missing partition leaves the table unchanged."""
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({_spec(column, value)})")


def add_partition(spark: SparkSession, name: str, column: str, value: str, location: str) -> None:
    """Attach files already at ``location`` as a partition, without copying them."""
    spark.sql(
        f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({_spec(column, value)}) LOCATION '{location}'"
    )
    spark.catalog.refreshTable(name)


def partition_values(spark: SparkSession, name: str) -> list[str]:
    """Values of the partitions that the table ``name``, partitioned by one column, knows."""
    rows = spark.sql(f"SHOW PARTITIONS {name}").select(F.url_decode(F.substring_index("partition", "=", -1))).collect()
    return sorted(r[0] for r in rows)


def find_partitions(spark: SparkSession, name: str) -> list[str]:
    """Make the table show all partition folders that others wrote below its own; return the values found.

    Only the catalog changes: files are neither read nor moved, and partitions
    known before stay as they are.
    """
    known = set(partition_values(spark, name))
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return [value for value in partition_values(spark, name) if value not in known]


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row; columns, types and partitioning stay."""
    spark.sql(f"TRUNCATE TABLE {name}")
