"""The POS sales fact maintained from a stream of till-log lines.

Lines may arrive in any order: a transaction's items, removals, promotion
and loyalty lines can reach the job in different micro-batches, and a
re-sent line may come after its first copy.  Every fact row depends only on
lines of its own transaction date, so each micro-batch

1. quarantines unreadable lines (keyed by batch id);
2. lands its readable TT/PP/LL lines, partitioned by tx_date and batch id;
3. recomputes the fact for exactly the dates it touched, from all landed
   lines of those dates (copies removed there), and replaces those date
   partitions of the fact (a date left with no rows loses its partition).

Steps 1-2 overwrite their own batch partition and step 3 is a pure function
of the landed lines, so a batch replayed after a restart changes nothing.
Once the stream has drained, the fact equals the batch job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.pos import (
    LINE_KEY,
    classify_lines,
    read_fact,
    rejected_lines,
    replace_fact_dates,
    sales_fact,
)
from tillflow.session import new_work_dir
from tillflow.sources.files import partitions_with
from tillflow.sources.tables import read_table
from tillflow.streaming.common import (
    DEFAULT_INTERVAL,
    read_batches,
    start_foreach_batch,
    stream_table,
    write_batch,
)

LANDING_SCHEMA = "source_file STRING, line_no BIGINT, line STRING, batch_id BIGINT, tx_date STRING"


def readable_dated_lines(log: DataFrame) -> DataFrame:
    """Readable TT, PP and LL lines with the date of their transaction, copies included."""
    cls = classify_lines(log, ["TT", "PP", "LL"], distinct=False).filter(F.col("reason").isNull())
    ts = F.when(F.col("_tag") == "TT", F.get("_fields", 10)).otherwise(F.get("_fields", 6))
    return cls.select(*LINE_KEY, F.substring(ts, 1, 10).alias("tx_date"))


def start_pos_fact_stream(
    log_stream: DataFrame,
    store: DataFrame,
    product: DataFrame,
    promotion: DataFrame,
    loyalty: DataFrame,
    out_dir: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
):
    spark = log_stream.sparkSession
    landing, fact_path, rejects = f"{out_dir}/landing", f"{out_dir}/fact", f"{out_dir}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rejected_lines(batch), rejects, batch_id)
        write_batch(readable_dated_lines(batch), landing, batch_id, within=("tx_date",))
        dates = partitions_with(spark, landing, "tx_date", f"batch_id={batch_id}")
        if not dates:
            return
        # only the folders of these dates are listed and read
        lines = read_batches(spark, landing, LANDING_SCHEMA, [f"tx_date={day}" for day in dates])
        fact = sales_fact(lines.select(*LINE_KEY), store, product, promotion, loyalty)
        replace_fact_dates(spark, fact, fact_path, dates)

    return start_foreach_batch(log_stream, handle, checkpoint, interval)


def run_stream_pos_sales_fact(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream_pos_sales_fact")
    dims = [read_table(spark, tables_dir, n) for n in ("pos_store", "pos_product", "pos_promotion", "pos_loyalty")]
    log = stream_table(spark, tables_dir, "pos_log")
    start_pos_fact_stream(log, *dims, out_dir=work_dir, checkpoint=f"{work_dir}/checkpoint").drain_and_stop()
    return read_fact(spark, f"{work_dir}/fact")
