"""Running per-day web hits over a stream of access-log lines.

The running totals live in the stream's state store (one entry per day) and
are checkpointed.  There is no watermark: a line that arrives days late
still counts.  Each batch appends the days it changed, keyed by batch id;
the current table is the last written total per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.weblog import log_day
from tillflow.session import new_work_dir
from tillflow.streaming.common import (
    DEFAULT_INTERVAL,
    latest_per_key,
    read_batches,
    start_foreach_batch,
    stream_table,
    write_batch,
)

SINK_SCHEMA = "day STRING, hits BIGINT, batch_id BIGINT"


def running_daily_hits(lines: DataFrame) -> DataFrame:
    return (
        lines.select(log_day(F.col("line")).alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def start_running_daily_hits(lines: DataFrame, out_path: str, checkpoint: str, interval: str = DEFAULT_INTERVAL):
    def handle(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, out_path, batch_id)

    return start_foreach_batch(running_daily_hits(lines), handle, checkpoint, interval, output_mode="update")


def current_daily_hits(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_path, SINK_SCHEMA), ["day"], ["hits"])


def run_stream_daily_web_hits(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream_daily_web_hits")
    lines = stream_table(spark, tables_dir, "access_log")
    start_running_daily_hits(lines, f"{work_dir}/hits", f"{work_dir}/checkpoint").drain_and_stop()
    return current_daily_hits(spark, f"{work_dir}/hits")
