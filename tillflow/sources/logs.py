"""Raw text logs as rows of file, line number and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.session import new_work_dir
from tillflow.sources.files import _fs_and_path


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, line_no, line)`` of every text file below ``folder``.

    ``source_file`` is the path below the folder; lines count from 1 in each file.
    Large files are read in blocks by many tasks.  Only the number of lines in each
    block is gathered per file, so that the numbers don't depend on how Spark cut it.
    """
    fs, path = _fs_and_path(spark, folder)
    root = fs.getFileStatus(path).getPath().toUri().getRawPath().rstrip("/") + "/"
    file = F.col("_metadata.file_path")
    below = F.url_decode(F.replace(F.expr(f"substring(_metadata.file_path, locate('{root}', _metadata.file_path) + {len(root)})"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.when(file.contains(root), below).otherwise(file).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    staged = new_work_dir(spark, "numbered_lines")
    lines.write.parquet(staged)  # fixes the row ids
    lines = spark.read.schema(lines.schema).parquet(staged)
    blocks = lines.groupBy("source_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    line_no = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return lines.join(blocks, ["source_file", "_block"]).select("source_file", line_no.alias("line_no"), "line")
