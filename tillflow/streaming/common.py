"""Shared plumbing: stream sources over table folders, batch-keyed sinks, runners."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.session import session_conf
from tillflow.sources.files import _fs_and_path
from tillflow.sources.tables import table_path

DEFAULT_INTERVAL = "5 seconds"


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive (schema from the table)."""
    path = table_path(tables_dir, name)
    return stream_parquet(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet folder (or a single Parquet file) with a declared schema."""
    fs, p = _fs_and_path(spark, path)
    source = path if fs.getFileStatus(p).isDirectory() else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_batch(df: DataFrame, path: str, batch_id: int, within: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=...``, replacing a replayed batch.

    The batch folders lie within folders of the columns ``within``.  Rows are first
    brought together by these, or every task would write a file to every folder.
    """
    if within:
        df = df.hint("rebalance", *within)
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, "batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str, folders: list[str] | None = None) -> DataFrame:
    """Read a batch-keyed sink, or some of its folders, with its declared schema (batch_id included)."""
    paths = [path] if folders is None else [f"{path}/{folder}" for folder in folders]
    with session_conf(spark, **{"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}):
        df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    return df


@dataclass
class StreamRun:
    query: StreamingQuery

    def drain_and_stop(self) -> None:
        """Process everything available now, then stop the query."""
        self.query.processAllAvailable()
        self.query.stop()


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamRun:
    """Start ``stream`` with a fixed processing-time trigger and a batch handler."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
    )
    if name:
        writer = writer.queryName(name)
    return StreamRun(writer.start())


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value per key from an append-only log of updated rows (last batch wins)."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
