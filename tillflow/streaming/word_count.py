"""Word counts per micro-batch of a text stream (nothing carried between batches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.words import word_count
from tillflow.session import new_work_dir
from tillflow.streaming.common import DEFAULT_INTERVAL, read_batches, start_foreach_batch, stream_table, write_batch

SINK_SCHEMA = "word STRING, count BIGINT, batch_id BIGINT"


def start_batch_word_counts(
    docs_stream: DataFrame, out_path: str, checkpoint: str, interval: str = DEFAULT_INTERVAL, text_col: str = "text"
):
    """Count the words of each micro-batch alone and write them under its batch id.

    Each batch is a plain batch word count (map-side combined); the sink
    partition of a replayed batch is replaced, so counts are never doubled.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(word_count(batch, text_col), out_path, batch_id)

    return start_foreach_batch(docs_stream, handle, checkpoint, interval, name=None)


def run_stream_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream_word_count")
    stream = stream_table(spark, tables_dir, "documents").select("text")
    start_batch_word_counts(stream, f"{work_dir}/counts", f"{work_dir}/checkpoint").drain_and_stop()
    return read_batches(spark, f"{work_dir}/counts", SINK_SCHEMA).select("batch_id", "word", "count")
