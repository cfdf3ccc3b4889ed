"""File-system housekeeping through the Hadoop FileSystem of the session.

Works for every scheme the cluster can read (``hdfs://``, ``s3a://``,
``file:``).  Callers only ever remove what they wrote themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively remove ``path`` (a folder this library created)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of all that lies in ``folder``; none if there is no such folder."""
    fs, p = _fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def partitions_with(spark: SparkSession, table_path: str, column: str, inner: str) -> list[str]:
    """Values of ``column`` whose ``column=value`` folder under ``table_path`` has a folder ``inner``."""
    plain = re.sub(r"([\\\[\]{}*?])", r"\\\1", table_path)
    fs, p = _fs_and_path(spark, f"{plain}/{column}=*/{inner}")
    return sorted(status.getPath().getParent().getName()[len(column) + 1 :] for status in fs.globStatus(p) or [])


def list_partition_values(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """Values of ``column`` that have a ``column=value`` folder under ``table_path``."""
    fs, p = _fs_and_path(spark, table_path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return sorted(values)
