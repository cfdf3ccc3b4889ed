"""Predict movie ratings from users' earlier ones by factorising the rating matrix."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.ids import dense_ids_in_order
from tillflow.session import ensure_checkpoint_dir, reliable_checkpoint
from tillflow.sources.tables import read_table

RANK = 4
REGULARISATION = 0.4
ITERATIONS = 10
SEED = 17


def _numbered(known: DataFrame, key: str, number: str) -> DataFrame:
    """Small whole numbers for keys of any size, as the factorisation needs them."""
    keys = known.select(key).where(F.col(key).isNotNull()).distinct()
    return dense_ids_in_order(keys, key, number, 0).withColumn(number, F.col(number).cast("int"))


def predict_ratings(ratings: DataFrame, held_out_from: str) -> DataFrame:
    """All usable ratings with ``held_out`` and the ``prediction`` learned from the others.

    Ratings of ``batch_id`` ``held_out_from`` or later are held out.  Repeated ratings
    of a movie by a user count as their mean.  Users and movies without known ratings
    get the mean of all.  Without any known rating, predictions are null.
    """
    usable = ratings.where("movie_id IS NOT NULL AND rating IS NOT NULL").withColumn(
        "held_out", F.coalesce(F.col("batch_id") >= held_out_from, F.lit(False))
    )
    known = usable.where(~F.col("held_out"))
    low, high, mean = known.agg(F.min("rating"), F.max("rating"), F.avg("rating")).first()
    result = usable.select("user_id", "movie_id", "rating", "t_stamp", "held_out")
    if mean is None:
        return result.withColumn("prediction", F.lit(None).cast("double"))
    ensure_checkpoint_dir(ratings.sparkSession)
    users, movies = _numbered(known, "user_id", "_user"), _numbered(known, "movie_id", "_movie")
    pairs = known.groupBy("user_id", "movie_id").agg((F.avg("rating") - mean).alias("_taste"))
    pairs = reliable_checkpoint(pairs.join(users, "user_id").join(movies, "movie_id").select("_user", "_movie", "_taste"))
    model = ALS(
        rank=RANK, regParam=REGULARISATION, maxIter=ITERATIONS, seed=SEED, userCol="_user", itemCol="_movie", ratingCol="_taste"
    ).fit(pairs)

    def factors(found: DataFrame, keys: DataFrame, number: str, name: str) -> DataFrame:
        return keys.join(found.select(F.col("id").alias(number), F.col("features").alias(name)), number).drop(number)

    products = F.zip_with("_u", "_m", lambda u, m: u.cast("double") * m.cast("double"))
    taste = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    prediction = F.greatest(F.lit(low), F.least(F.lit(high), F.lit(mean) + F.coalesce(taste, F.lit(0.0))))
    return (
        result.join(factors(model.userFactors, users, "_user", "_u"), "user_id", "left")
        .join(factors(model.itemFactors, movies, "_movie", "_m"), "movie_id", "left")
        .select("user_id", "movie_id", "rating", "t_stamp", "held_out", prediction.alias("prediction"))
    )


def run_predict_movie_ratings(spark: SparkSession, tables_dir: str, held_out_from: str = "2024-10") -> DataFrame:
    return predict_ratings(read_table(spark, tables_dir, "movie_ratings"), held_out_from)
