"""Synthetic sales transactions over the product list, for load tests.

Every value comes from ``xxhash64(id, seed, column)``, so the output depends
only on the id and the seed, never on partitioning or parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.ids import dense_ids_in_order
from tillflow.sources.tables import read_table


def _draw(seed: int, column: int, modulus) -> F.Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(column)), modulus)


def generate_transactions(products: DataFrame, n: int, seed: int, ts: str) -> DataFrame:
    """Rows 1..n: a random product (trimmed code), quantity 1-10, amount 1-100, fixed ``ts``."""
    spark = products.sparkSession
    indexed = dense_ids_in_order(
        products.select("product_id", F.trim("product_code").alias("product")), "product_id", "_idx", 0
    ).select("_idx", "product")
    size = products.count()
    rows = spark.range(1, n + 1).select(
        F.col("id"),
        _draw(seed, 1, F.lit(size)).alias("_idx"),
        (_draw(seed, 2, F.lit(10)) + 1).cast("int").alias("qty"),
        (_draw(seed, 3, F.lit(100)) + 1).cast("int").alias("amt"),
    )
    return rows.join(indexed, "_idx").select(
        F.col("id").cast("int").alias("id"), "product", "qty", "amt", F.lit(ts).alias("ts")
    )


def run_generate_transactions(
    spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = 42, ts: str = "2024-01-01 00:00:00"
) -> DataFrame:
    return generate_transactions(read_table(spark, tables_dir, "pos_product"), n, seed, ts)


def generate_wide_table(spark: SparkSession, n: int, pairs: int = 35, seed: int = 7) -> DataFrame:
    """Rows 1..n: ``id`` plus ``pairs`` columns ``d<i>`` (decimal 0.93-5.73) and ``s<i>``
    (six capitals or digits), each drawn from the id and the seed."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    cols = [F.col("id").cast("int").alias("id")]
    for i in range(1, pairs + 1):
        cents = _draw(seed, 2 * i, F.lit(481)) + 93
        cols.append((cents / 100).cast("decimal(10,2)").alias(f"d{i}"))
        chars = [
            F.substring(F.lit(alphabet), (_draw(seed, 1000 * i + k, F.lit(len(alphabet))) + 1).cast("int"), 1)
            for k in range(6)
        ]
        cols.append(F.concat(*chars).alias(f"s{i}"))
    return spark.range(1, n + 1).select(*cols)


def generate_regression_data(spark: SparkSession, n: int, seed: int = 11) -> DataFrame:
    """Rows of ``label`` 1-1000 and ``x`` = label div 2 plus 1-40, drawn from id and seed."""
    label = _draw(seed, 1, F.lit(1000)) + 1
    return spark.range(1, n + 1).select(
        label.cast("double").alias("label"),
        (F.floor(label / 2) + _draw(seed, 2, F.lit(40)) + 1).cast("double").alias("x"),
    )
