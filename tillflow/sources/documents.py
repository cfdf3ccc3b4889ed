"""Nested documents delivered as loosely written JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Names may be unquoted and texts in single quotes; a comma or the brackets of an array may stand around a document.
_LOOSE = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"}
_BEFORE, _AFTER = r"\A\s*\[?\s*", r"\s*,?\s*\]?\s*,?\s*\z"


def parse_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``(document, file, text, reason)`` of every document in the text files below ``path``, one to a line.

    ``document`` follows ``schema``; missing fields are NULL.  ``reason`` is NULL for a
    whole document.  For a damaged one it says what is wrong, and ``text`` is its line.
    Blank lines and those that only hold the brackets of an array are no documents.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))
    bare = F.regexp_replace(F.regexp_replace("text", _BEFORE, ""), _AFTER, "")
    # what follows the document shows whether it ends where its line does
    wrapped = F.concat(F.lit('{"document": '), bare, F.lit(', "whole": true}'))
    layout = T.StructType().add("document", schema).add("whole", "boolean").add("_damaged", "string")
    parsed = lines.where(bare != "").select("file", "text", F.from_json(wrapped, layout, _LOOSE).alias("parsed"))
    reason = F.when(F.col("parsed._damaged").isNotNull(), F.when(F.col("parsed.whole"), "a value has another type").otherwise("not a whole document"))
    reason = F.coalesce(reason, F.when(F.col("parsed.document").isNull(), "not a document"))
    return parsed.select("parsed.document", "file", "text", reason.alias("reason"))


def load_documents(spark: SparkSession, path: str, schema: T.StructType, out_dir: str) -> DataFrame:
    """Store the documents below ``path`` and return them as rows of ``schema``.

    ``out_dir`` gets them as ``state=whole``, and damaged ones, with file name, text
    and reason, as ``state=damaged``.  Files are read once.
    """
    whole = F.col("reason").isNull()
    parsed = parse_documents(spark, path, schema).select(
        F.when(whole, F.col("document")).alias("document"),
        *(F.when(~whole, F.col(c)).alias(c) for c in ("file", "text", "reason")),
        F.when(whole, "whole").otherwise("damaged").alias("state"),
    )
    parsed.write.partitionBy("state").parquet(out_dir)
    return stored_documents(spark, schema, out_dir)


def stored_documents(spark: SparkSession, schema: T.StructType, out_dir: str) -> DataFrame:
    """The whole documents that :func:`load_documents` stored."""
    layout = T.StructType().add("document", schema).add("state", "string")
    return spark.read.schema(layout).parquet(out_dir).where("state = 'whole'").select("document.*")


def damaged_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(file, text, reason)`` of the damaged documents that :func:`load_documents` kept aside."""
    layout = "file string, text string, reason string, state string"
    return spark.read.schema(layout).parquet(out_dir).where("state = 'damaged'").drop("state")
