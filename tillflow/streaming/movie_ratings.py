"""Running rating count and mean per movie over a stream of ratings.

State per movie is (count, sum) in the checkpointed state store; late rows
still count (no watermark).  Each batch appends the movies it changed,
keyed by batch id; the current table is the last written row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import new_work_dir
from tillflow.streaming.common import (
    DEFAULT_INTERVAL,
    latest_per_key,
    read_batches,
    start_foreach_batch,
    stream_table,
    write_batch,
)

SINK_SCHEMA = "movie_id BIGINT, ratings BIGINT, avg_rating DOUBLE, batch_id BIGINT"


def running_rating_stats(ratings: DataFrame) -> DataFrame:
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))
    )


def start_running_rating_stats(ratings: DataFrame, out_path: str, checkpoint: str, interval: str = DEFAULT_INTERVAL):
    def handle(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, out_path, batch_id)

    return start_foreach_batch(running_rating_stats(ratings), handle, checkpoint, interval, output_mode="update")


def current_rating_stats(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_path, SINK_SCHEMA), ["movie_id"], ["ratings", "avg_rating"])


def run_stream_movie_rating_stats(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream_movie_rating_stats")
    ratings = stream_table(spark, tables_dir, "movie_ratings")
    start_running_rating_stats(ratings, f"{work_dir}/stats", f"{work_dir}/checkpoint").drain_and_stop()
    return current_rating_stats(spark, f"{work_dir}/stats")
