"""Load delivered files into staging tables and build the stored sales fact from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import tables as tb
from tillflow.plans import pos
from tillflow.sources.logs import read_numbered_lines
from tillflow.sources.text import read_delimited

#: Columns of the delivered dimension files, in the order in which the fact takes them.
DIMENSION_COLUMNS = {
    "store": "store_id bigint, store_num string, city string, address string, open_date string, close_date string",
    "product": "product_id bigint, product_code string, add_dt string, remove_dt string",
    "promotion": "promo_code_id bigint, promo_code string, description string, promo_start_date string, promo_end_date string",
    "loyalty": "loyalty_member_num bigint, cust_num bigint, card_no string, joining_date string, points int",
}


def load_warehouse(spark: SparkSession, delivery: str, out_dir: str) -> DataFrame:
    """Build the sales fact from text files and return it as stored.

    ``delivery`` holds the till logs in ``log/`` and comma-separated files with a
    header in ``store/``, ``product/``, ``promotion/`` and ``loyalty/``.  Each goes
    into a staging table of its own.  Malformed log lines are kept, with a reason,
    in ``rejected/`` of ``out_dir``; the fact lies in ``fact/`` by ``tx_date``.
    Loading the same delivery again changes nothing.
    """
    def staged(df: DataFrame, name: str) -> DataFrame:
        table = tb.new_table_name(spark, f"stage_{name}")
        tb.save_table(df, table)
        return spark.table(table)

    dimensions = [
        staged(read_delimited(spark, f"{delivery}/{name}", columns, line_breaks=True), name)
        for name, columns in DIMENSION_COLUMNS.items()
    ]
    log = staged(read_numbered_lines(spark, f"{delivery}/log"), "log")
    pos.write_rejects(pos.rejected_lines(log), f"{out_dir}/rejected")
    pos.write_fact(pos.sales_fact(log, *dimensions), f"{out_dir}/fact")
    return pos.read_fact(spark, f"{out_dir}/fact")
