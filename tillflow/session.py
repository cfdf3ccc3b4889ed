"""Session-level helpers: working folders, reliable checkpoints, scoped settings.

Jobs that persist intermediate or final tables write them below the shared
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
visible to every executor (HDFS, S3, a shared mount), which is what makes a
written table a safe place to cut lineage: a lost executor never takes data
with it.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Looks at ``spark.checkpoint.dir`` first, then at a folder set through
    ``SparkContext.setCheckpointDir``.  Raises when neither is set: jobs never
    fall back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tillflow/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the configured root."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/tillflow/rdd")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it has fewer splits than cores.

    A large input arrives as many files and row groups and is left as it is
    (no extra shuffle); a small or single-file input would otherwise be
    parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set session SQL options for the duration of a block and restore them after.

    Pass option names with dots through a dict:
    ``with session_conf(spark, **{"spark.sql.sources.partitionOverwriteMode": "dynamic"}):``
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """List a partitioned table's folders with at most one task per core.

    Spark otherwise starts one listing task per partition folder (up to
    10,000), which costs more than the listing itself for tables with many
    small date partitions.
    """
    cores = str(max(1, spark.sparkContext.defaultParallelism))
    with session_conf(spark, **{"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}):
        yield
