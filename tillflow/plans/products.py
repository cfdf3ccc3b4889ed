"""A lasting register of product ids that grows with every month of till files.

Every run adds the codes that the register lacks as files of their own and then
attaches them as one partition, named by the first id in it.  Stored ids are never
written again, and a run that stops early leaves the register as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import tables as tb
from tillflow.operators.ids import dense_ids_in_order
from tillflow.plans.pos import item_records, tag_items_with_product_ids
from tillflow.session import new_work_dir, reliable_checkpoint
from tillflow.sources.tables import read_table

REGISTER_COLUMNS = ["product_id", "product_code", "first_month"]


def new_register(spark: SparkSession, product: DataFrame) -> str:
    """Start a register from the product dimension; returns its table name."""
    name = tb.new_table_name(spark, "product_register")
    listed = product.select("product_id", "product_code", F.lit(None).cast("string").alias("first_month"), F.lit(0).cast("bigint").alias("first_id"))
    tb.save_table(listed, name, ["first_id"])
    return name


def register_month(spark: SparkSession, register: str, items: DataFrame, month: str) -> None:
    """Give ids to the product codes of ``items`` that ``register`` lacks.

    New ids follow the highest one without gaps, in ascending byte order of the
    codes.  Known codes keep theirs, so that a month may be run again at any time.
    """
    known = spark.table(register)
    codes = items.select("product_code").where("product_code IS NOT NULL").distinct()
    missing = reliable_checkpoint(codes.join(known.select("product_code"), "product_code", "left_anti"))
    if missing.isEmpty():
        return
    first = (known.agg(F.max("product_id")).first()[0] or 0) + 1
    folder = new_work_dir(spark, "product_register")
    added = dense_ids_in_order(missing, "product_code", "product_id", first)
    added.select("product_id", "product_code", F.lit(month).alias("first_month")).write.parquet(folder)
    tb.add_partition(spark, register, "first_id", str(first), folder)


def run_grow_product_register(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every month of the till log in turn, then store all its items with their product ids in ``out_dir``.

    The log is typed once and stored by the month of its files; a run then reads its own month only.
    """
    out_dir = out_dir or new_work_dir(spark, "grow_product_register")
    file_day = F.split_part("source_file", F.lit("/"), F.lit(2))
    items = item_records(read_table(spark, tables_dir, "pos_log")).withColumn("month", F.substring(file_day, 1, 6))
    items.hint("rebalance", "month").write.partitionBy("month").parquet(f"{out_dir}/items")
    typed = spark.read.schema(items.schema).parquet(f"{out_dir}/items")
    register = new_register(spark, read_table(spark, tables_dir, "pos_product"))
    for month in sorted(r["month"] for r in typed.select("month").distinct().collect()):
        register_month(spark, register, typed.where(F.col("month") == month), month)
    tagged = tag_items_with_product_ids(typed, spark.table(register))
    tagged.hint("rebalance", "month").write.partitionBy("month").parquet(f"{out_dir}/tagged")
    return spark.table(register).select(*REGISTER_COLUMNS)
