"""Web-shop order lines and returns: sales reports and order-table upkeep.

Reports read ``retail_orders`` (order lines) and ``order_returns`` (returned
order ids loaded from a CSV, header row included as data).  Upkeep jobs keep
a working copy of the order lines as a managed table (partitioned by order
day where the job asks for it) and change it in place through staged
rewrites and partition commands (:mod:`tillflow.operators.tables`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.parsing import strict_int
from tillflow.operators import tables as tb
from tillflow.session import new_work_dir, reliable_checkpoint
from tillflow.sources.tables import read_table

ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit",
]


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def unreturned(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Order lines whose order id is in no returns row (exact text)."""
    returned_ids = returns.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return orders.join(returned_ids, "order_id", "left_anti")


def top_city_by_sales(orders: DataFrame, returns: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` cities with the highest sales over unreturned lines (ties by city name)."""
    return (
        unreturned(orders, returns)
        .groupBy("city")
        .agg(F.sum("sales").alias("sales"))
        .orderBy(F.desc("sales"), F.asc("city"))
        .limit(k)
    )


def top_products_by_profit(orders: DataFrame, returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` unreturned lines whose product has the highest total profit.

    Each line carries ``prft``, its product's total profit over unreturned
    lines.  Only the top ``k`` products can supply the top ``k`` lines, so
    product totals are aggregated (map-side combined), the best ``k`` are
    broadcast (a bounded set) and joined back to the lines; no product's
    lines ever gather in one task, however many there are.
    """
    lines = unreturned(orders, returns)
    product = ["product_id", "product_name"]
    totals = lines.groupBy(*product).agg(F.sum("profit").alias("prft"))
    best = totals.orderBy(F.desc("prft"), *[F.asc(c) for c in product]).limit(k)
    return (
        lines.join(F.broadcast(best), product)
        .select("product_id", "product_name", "category", "sub_category", "prft")
        .orderBy(F.desc("prft"), "product_id", "product_name", "category", "sub_category")
        .limit(k)
    )


def top_customer_by_lines(orders: DataFrame, k: int = 1) -> DataFrame:
    return (
        orders.groupBy("customer_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), "customer_id", "customer_name")
        .limit(k)
    )


def top_customer_by_sales(orders: DataFrame, k: int = 1) -> DataFrame:
    return (
        orders.groupBy("customer_id", "customer_name")
        .agg(F.sum("sales").alias("sls"))
        .orderBy(F.desc("sls"), "customer_id", "customer_name")
        .limit(k)
    )


def quantity_by_product(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_name").agg(F.sum("quantity").cast("bigint").alias("qty"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers and sales by month of the first order (``cohort``) and months since then.

    Copies of a line count once.  Lines are summed per customer and month first.
    """
    lines = orders.select(*ORDER_COLUMNS).dropDuplicates().select("customer_id", "sales", F.substring(order_day(F.col("order_date")), 1, 7).alias("month"))
    months = lines.where("month IS NOT NULL").groupBy("customer_id", "month").agg(F.sum("sales").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    months = months.withColumn("cohort", first).withColumn("number", number)
    cohorts = months.groupBy("cohort", "number").agg(F.count("*").alias("customers"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))
    start = Window.partitionBy("cohort").orderBy("number")  # one row per month
    return cohorts.select(
        "cohort", (F.col("number") - F.first("number").over(start)).alias("months_later"), "customers",
        F.first("customers").over(start).alias("cohort_size"), "sales",
    )


# ---------------------------------------------------------------------------
# Order-table upkeep
# ---------------------------------------------------------------------------


def order_day(order_date: Column) -> Column:
    """``MM/dd/yyyy``, else ``yyyy-MM-dd``, as ``yyyy-MM-dd`` text; NULL if neither."""
    us = F.when(
        order_date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(order_date, "MM/dd/yyyy")
    )
    iso = F.when(
        order_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(order_date, "yyyy-MM-dd")
    )
    return F.date_format(F.coalesce(us, iso), "yyyy-MM-dd")


def load_orders_by_day(spark: SparkSession, orders: DataFrame) -> tuple[str, DataFrame]:
    """Store order lines in a new table partitioned by ``order_day``.

    Returns the table name and the rows left out because their order date is
    unreadable (the report of rejects).
    """
    dated = orders.select(*ORDER_COLUMNS, order_day(F.col("order_date")).alias("order_day"))
    name = tb.new_table_name(spark, "orders_by_day")
    tb.save_table(dated.filter(F.col("order_day").isNotNull()), name, partition_by=["order_day"])
    return name, dated.filter(F.col("order_day").isNull()).select(*ORDER_COLUMNS)


def working_copy(spark: SparkSession, df: DataFrame, stem: str) -> str:
    """Load ``df`` into a new managed table the job may change in place."""
    name = tb.new_table_name(spark, stem)
    tb.save_table(df, name)
    return name


def first_customer_name(orders: DataFrame) -> Column:
    """Scalar subquery: the customer name on the row with the smallest ``row_id``."""
    return orders.select(F.min_by("customer_name", "row_id")).scalar()


def reassign_region(orders: DataFrame, customer_name: Column | str, region: str) -> DataFrame:
    """Give ``region`` to every line whose name equals ``customer_name`` ignoring case."""
    name = F.lit(customer_name) if isinstance(customer_name, str) else customer_name
    return tb.update_where(
        orders, F.upper(F.col("customer_name")) == F.upper(name), {"region": F.lit(region)}
    )


def usual_names(orders: DataFrame) -> DataFrame:
    """``(customer_id, usual_name)`` of the customers whose name is written in several ways.

    The usual name is on most of the customer's rows; on a tie it is the first in byte order.
    """
    spellings = orders.where("customer_name IS NOT NULL").groupBy("customer_id", "customer_name").agg(F.count("*").alias("rows"))
    usual = F.min(F.struct(-F.col("rows"), F.col("customer_name").alias("name")))["name"]
    names = spellings.groupBy("customer_id").agg(usual.alias("usual_name"), F.count("*").alias("spellings"))
    return names.where("spellings > 1").drop("spellings")


def unify_names(spark: SparkSession, name: str) -> int:
    """Give every customer of the stored order table ``name`` one spelling; returns how many had several.

    If none had, the table isn't written again.
    """
    usual = reliable_checkpoint(usual_names(spark.table(name)))
    changed = usual.count()
    if changed:
        renamed = {"customer_name": F.coalesce("usual_name", "customer_name")}
        tb.rewrite_table(spark, name, lambda df: df.join(usual, "customer_id", "left").withColumns(renamed).select(*df.columns))
    return changed


def order_days(spark: SparkSession, name: str, arrived: list[str]) -> DataFrame:
    """Lines and sales per day of a table partitioned by ``order_day``, and whether the day is among ``arrived``."""
    days = spark.table(name).groupBy("order_day").agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    return days.select("order_day", F.col("order_day").isin(arrived).alias("arrived"), "lines", "sales")


def drop_header_rows(df: DataFrame, column: str, label: str) -> DataFrame:
    """Remove header lines loaded as data (``column`` exactly ``label``); NULLs stay."""
    return tb.delete_where(df, F.col(column) == label)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_orders").select(*ORDER_COLUMNS)


def run_top_city_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_city_by_sales(_orders(spark, tables_dir), read_table(spark, tables_dir, "order_returns"))


def run_top_products_by_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_profit(
        _orders(spark, tables_dir), read_table(spark, tables_dir, "order_returns")
    )


def run_top_customer_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customer_by_lines(_orders(spark, tables_dir))


def run_top_customer_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customer_by_sales(_orders(spark, tables_dir))


def run_quantity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantity_by_product(_orders(spark, tables_dir))


def run_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(_orders(spark, tables_dir))


def run_drop_return_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a working copy of the returns table without its header rows."""
    name = working_copy(spark, read_table(spark, tables_dir, "order_returns"), "order_returns")
    tb.rewrite_table(spark, name, lambda df: drop_header_rows(df, "returned", "Returned"))
    return spark.table(name)


def run_update_region_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the first customer's lines (name matched ignoring case) to region East, in place."""
    name = working_copy(spark, _orders(spark, tables_dir), "retail_orders")
    tb.rewrite_table(
        spark, name, lambda df: reassign_region(df, first_customer_name(df), "East")
    )
    return spark.table(name)


def run_delete_region_rows(spark: SparkSession, tables_dir: str, region: str = "East") -> DataFrame:
    name = working_copy(spark, _orders(spark, tables_dir), "retail_orders")
    tb.rewrite_table(spark, name, lambda df: tb.delete_where(df, F.col("region") == region))
    return spark.table(name)


def run_dedupe_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = working_copy(spark, _orders(spark, tables_dir), "retail_orders")
    tb.rewrite_table(spark, name, lambda df: df.dropDuplicates())
    return spark.table(name)


def run_unify_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = working_copy(spark, _orders(spark, tables_dir), "retail_orders")
    unify_names(spark, name)
    return spark.table(name)


def run_postal_code_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = working_copy(spark, _orders(spark, tables_dir), "retail_orders")
    tb.rewrite_table(
        spark, name, lambda df: tb.retype_column(df, "postal_code", strict_int(F.col("postal_code")))
    )
    return spark.table(name)


def run_orders_by_date_partitions(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Load the orders by day; rows with unreadable dates are stored in ``rejects_path``."""
    name, rejects = load_orders_by_day(spark, _orders(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(rejects_path or new_work_dir(spark, "orders_unreadable_dates"))
    return spark.table(name)


def run_drop_order_partition(spark: SparkSession, tables_dir: str, day: str = "2024-02-29") -> DataFrame:
    name, _ = load_orders_by_day(spark, _orders(spark, tables_dir))
    tb.drop_partition(spark, name, "order_day", day)
    return spark.table(name)


def run_truncate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    name, _ = load_orders_by_day(spark, _orders(spark, tables_dir))
    tb.truncate_table(spark, name)
    return spark.table(name)
