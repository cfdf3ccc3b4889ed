"""Streams fed file by file, stopped and restarted, must equal the batch results."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillflow.plans import pos, weblog, words
from tillflow.sources.tables import read_table
from tillflow.streaming import movie_ratings, pos_fact, web_hits, word_count
from tillflow.streaming.common import stream_parquet


def _split_into_files(df, folder, pieces, seed):
    """Write ``df`` as ``pieces`` files in shuffled row order (late and re-sent rows included)."""
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    shuffled.repartition(pieces).write.parquet(folder)
    return df.schema


def _run_in_two_sessions(start, first_batches):
    """Start a stream, stop it after some batches, then restart it and drain."""
    run = start()
    while run.query.lastProgress is None or run.query.lastProgress["batchId"] < first_batches - 1:
        run.query.processAllAvailable() if first_batches > 99 else run.query.awaitTermination(0.5)
    run.query.stop()
    start().drain_and_stop()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_stream_pos_fact_survives_restart(spark, tables, tmp_path):
    log = read_table(spark, tables, "pos_log")
    src = str(tmp_path / "log")
    schema = _split_into_files(log.unionByName(log.limit(50)), src, 3, 3)
    dims = [read_table(spark, tables, n) for n in ("pos_store", "pos_product", "pos_promotion", "pos_loyalty")]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def start():
        stream = stream_parquet(spark, src, schema, max_files_per_trigger=1)
        return pos_fact.start_pos_fact_stream(stream, *dims, out_dir=out, checkpoint=ckpt, interval="100 milliseconds")

    _run_in_two_sessions(start, 2)
    streamed = Counter(tuple(r) for r in pos.read_fact(spark, f"{out}/fact").collect())
    batch = Counter(tuple(r) for r in pos.sales_fact(log, *dims).collect())
    assert streamed == batch


def test_stream_daily_hits_survive_restart(spark, tables, tmp_path):
    lines = read_table(spark, tables, "access_log")
    src = str(tmp_path / "lines")
    schema = _split_into_files(lines, src, 5, 5)
    out, ckpt = str(tmp_path / "hits"), str(tmp_path / "ckpt")

    def start():
        stream = stream_parquet(spark, src, schema, max_files_per_trigger=1)
        return web_hits.start_running_daily_hits(stream, out, ckpt, interval="100 milliseconds")

    _run_in_two_sessions(start, 2)
    streamed = {r.day: r.hits for r in web_hits.current_daily_hits(spark, out).collect()}
    assert streamed == {r.day: r.hits for r in weblog.daily_hits(lines).collect()}


def test_stream_rating_stats_survive_restart(spark, tables, tmp_path):
    ratings = read_table(spark, tables, "movie_ratings")
    src = str(tmp_path / "ratings")
    schema = _split_into_files(ratings, src, 4, 9)
    out, ckpt = str(tmp_path / "stats"), str(tmp_path / "ckpt")

    def start():
        stream = stream_parquet(spark, src, schema, max_files_per_trigger=1)
        return movie_ratings.start_running_rating_stats(stream, out, ckpt, interval="100 milliseconds")

    _run_in_two_sessions(start, 2)
    got = {r.movie_id: (r.ratings, None if r.avg_rating is None else round(r.avg_rating, 9))
           for r in movie_ratings.current_rating_stats(spark, out).collect()}
    want = {
        r.movie_id: (r.n, None if r.a is None else round(r.a, 9))
        for r in ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
        .agg(F.count("rating").alias("n"), F.avg("rating").alias("a")).collect()
    }
    assert got == want


def test_stream_word_count_batches_add_up(spark, tables, tmp_path):
    docs = read_table(spark, tables, "documents").select("text")
    src = str(tmp_path / "docs")
    schema = _split_into_files(docs, src, 3, 1)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    stream = stream_parquet(spark, src, schema, max_files_per_trigger=1)
    word_count.start_batch_word_counts(stream, out, ckpt, interval="100 milliseconds").drain_and_stop()
    per_batch = spark.read.parquet(out)
    assert per_batch.select("batch_id").distinct().count() == 3
    summed = {r.word: r.c for r in per_batch.groupBy("word").agg(F.sum("count").alias("c")).collect()}
    assert summed == {r.word: r["count"] for r in words.word_count(docs).collect()}
