"""Book documents with nested reviews: to one row per review, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillflow.session import new_work_dir
from tillflow.sources.documents import load_documents
from tillflow.sources.tables import read_table

_REVIEW = StructType().add("name", "string").add("stars", "integer")
BOOK_SCHEMA = StructType().add("book_id", "long").add("author", "string").add("title", "string").add("published", "integer")
BOOK_SCHEMA = BOOK_SCHEMA.add("reviews", ArrayType(_REVIEW))
BOOK_COLUMNS = ["book_id", "author", "title", "published"]


def flatten_reviews(books: DataFrame) -> DataFrame:
    """One row per review with its position from 1; missing reviews give no row but keep their place."""
    reviews = books.dropDuplicates().select(*BOOK_COLUMNS, F.posexplode("reviews").alias("at", "review"))
    return reviews.filter(F.col("review").isNotNull()).select(
        *BOOK_COLUMNS, (F.col("at") + 1).alias("review_no"), "review.name", "review.stars"
    )


def nest_reviews(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Put flat reviews back into the list of their book, in order; a book without any gets an empty list."""
    listed = reviews.groupBy("book_id").agg(F.array_sort(F.collect_list(F.struct("review_no", "name", "stars"))).alias("listed"))
    review = F.transform("listed", lambda r: F.struct(r["name"].alias("name"), r["stars"].alias("stars")))
    empty = F.array().cast("array<struct<name:string,stars:int>>")
    return books.join(listed, "book_id", "left").select(*BOOK_COLUMNS, F.coalesce(review, empty).alias("reviews"))


def run_flatten_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the flat reviews and the documents rebuilt from them; return the flat ones."""
    books = read_table(spark, tables_dir, "books")
    folder = new_work_dir(spark, "book_reviews")
    flatten_reviews(books).write.parquet(f"{folder}/flat")
    flat = spark.read.parquet(f"{folder}/flat")
    nest_reviews(books.select(*BOOK_COLUMNS).dropDuplicates(), flat).write.parquet(f"{folder}/nested")
    return flat


def read_book_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Books from loosely written JSON files; damaged documents are kept aside in ``out_dir``."""
    return load_documents(spark, path, BOOK_SCHEMA, out_dir or new_work_dir(spark, "book_files"))
