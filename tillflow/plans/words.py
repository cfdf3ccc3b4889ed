"""Word counts over document text: split on single spaces, keep everything else.

Texts are cut into lines at ``\\n`` and lines into words at every single
space; empty words (from leading, trailing or doubled spaces, and empty
lines) are kept as the empty string.  Case, punctuation and Unicode are left
as they are.  The count is a native aggregate with a map-side combine, so a
frequent word is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import spread_input
from tillflow.sources.tables import read_table


def words(text: Column) -> Column:
    """All words of a text, in order (NULL text gives no words)."""
    lines = F.split(text, "\n", -1)
    return F.flatten(F.transform(lines, lambda line: F.split(line, " ", -1)))


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    return (
        spread_input(docs.select(text_col))
        .select(F.explode(words(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(read_table(spark, tables_dir, "documents"))
