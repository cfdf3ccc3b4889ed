"""Collect server log lines in one table while text files arrive in a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.streaming.common import DEFAULT_INTERVAL, StreamRun

COLUMNS = "line STRING, server STRING"


def start_log_collection(
    spark: SparkSession,
    watched: str,
    table: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int = 10_000,
    max_file_age: str = "3650d",
) -> StreamRun:
    """Append every line of the files in ``watched/server=<name>/`` to the Parquet folder ``table``.

    The checkpoint remembers the files that were read, and the table's own log
    lists the files of finished batches: after a stop or a lost executor, no line is
    missing or doubled.  Files older than the newest by ``max_file_age`` are passed over.
    """
    lines = (
        spark.readStream.schema(COLUMNS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", max_file_age)
        .text(watched)
    )
    writer = lines.select("server", "line").writeStream.format("parquet").option("path", table)
    return StreamRun(writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start())


def collected_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines of all finished batches."""
    return spark.read.parquet(table).select("server", "line")
