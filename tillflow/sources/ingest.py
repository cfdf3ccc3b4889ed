"""Transaction feeds delivered as delimited text and as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.text import read_delimited, read_json_lines

# Layout of a delivered transaction feed; the JSON feed also names the product id.
FEED_COLUMNS = (
    "store_num string, lane int, trans_seq int, product_code string, sales double, "
    "discount double, sales_date string"
)
JSON_FEED_COLUMNS = FEED_COLUMNS + ", product_id bigint"


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Stack feeds by column name; a column one feed lacks is NULL in its rows."""
    combined = feeds[0]
    for feed in feeds[1:]:
        combined = combined.unionByName(feed, allowMissingColumns=True)
    return combined


def read_union_feeds(spark: SparkSession, csv_path: str, json_path: str) -> DataFrame:
    """Read the delimited and the JSON transaction feeds and combine them."""
    return union_feeds(
        read_delimited(spark, csv_path, FEED_COLUMNS),
        read_json_lines(spark, json_path, JSON_FEED_COLUMNS),
    )
