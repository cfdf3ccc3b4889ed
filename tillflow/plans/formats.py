"""Storage-format comparison: the same self-join average over text and Parquet copies.

The rows are stored as tab-separated text and as Parquet without
compression, with Snappy and with gzip.  One query -- the mean of a value
over a self-join on two key columns, with a filter on the left side -- runs
on each copy (and on a text/Parquet mix); all answers must agree, and the
timings show what the format costs.

The self-join is many-to-many: each left row pairs with every right row of
its key.  Its mean equals ``sum(left sum * right count) / sum(left count *
right count)`` over keys, so the job joins per-key partials instead of
pairing rows.  Nothing ever emits the pairs, however many rows share a key.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import new_work_dir
from tillflow.sources.tables import read_table
from tillflow.sources.text import read_delimited, write_delimited

PARQUET_CODECS = {"parquet_none": "none", "parquet_snappy": "snappy", "parquet_gzip": "gzip"}


def store_copy(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` as tab-separated text (``text``) or Parquet with a codec."""
    if fmt == "text":
        write_delimited(df, path, sep="\t", header=False)
    else:
        df.write.mode("errorifexists").option("compression", PARQUET_CODECS[fmt]).parquet(path)


def read_copy(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "text":
        return read_delimited(spark, path, schema, sep="\t", header=False)
    return spark.read.parquet(path)


def self_join_mean(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value: str, left_filter: Column
) -> DataFrame:
    """One row: mean of ``left.value`` over the pairs of an equi-join on ``keys``, and the pair count.

    Rows with a NULL key match nothing; NULL values are left out of the mean
    (but their pairs are counted), as SQL's ``avg`` over the join would do.
    """
    lefts = left.filter(left_filter).groupBy(*keys).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_n"), F.count(F.lit(1)).alias("_rows")
    )
    rights = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    joined = lefts.join(rights, list(keys))
    return joined.agg(
        (F.sum(F.col("_sum") * F.col("_m")) / F.sum(F.col("_n") * F.col("_m"))).alias("mean"),
        F.sum(F.col("_rows") * F.col("_m")).cast("bigint").alias("pairs"),
    )


COMBINATIONS = [
    ("text", "text"),
    ("parquet_none", "parquet_none"),
    ("parquet_snappy", "parquet_snappy"),
    ("parquet_gzip", "parquet_gzip"),
    ("text", "parquet_snappy"),
]


def compare_formats(
    spark: SparkSession,
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    left_filter: Column,
    work_dir: str,
) -> DataFrame:
    """Store ``df`` (already projected to the needed columns) in every format and
    run the self-join mean on each combination.

    Returns one row per combination with the mean, the pair count and the
    seconds the query took on that storage.
    """
    data = df
    for fmt in ("text", *PARQUET_CODECS):
        store_copy(data, f"{work_dir}/{fmt}", fmt)
    rows = []
    for left_fmt, right_fmt in COMBINATIONS:
        left = read_copy(spark, f"{work_dir}/{left_fmt}", left_fmt, data.schema)
        right = read_copy(spark, f"{work_dir}/{right_fmt}", right_fmt, data.schema)
        start = time.perf_counter()
        result = self_join_mean(left, right, keys, value, left_filter).first()
        rows.append((left_fmt, right_fmt, result["mean"], result["pairs"], time.perf_counter() - start))
    return spark.createDataFrame(
        rows, "left_format string, right_format string, mean double, pairs bigint, seconds double"
    )


def run_compare_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines: mean sales over a self-join on (city, sub_category), left quantity below 3."""
    orders = read_table(spark, tables_dir, "retail_orders").select("city", "sub_category", "sales", "quantity")
    return compare_formats(
        spark,
        orders,
        ["city", "sub_category"],
        "sales",
        F.col("quantity") < 3,
        new_work_dir(spark, "compare_formats"),
    ).drop("seconds")
