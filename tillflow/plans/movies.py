"""Movie reviews: staged loads behind quality gates, change feeds and rating reports.

Input tables are stage rows: ``movies`` (id, title, genres, batch),
``movie_ratings`` and ``movie_tags`` (user, movie, value, epoch seconds,
batch) and ``movie_changes`` (an insert/update/delete feed).  Reports
pre-aggregate each side per movie before joining, so a popular movie costs
one row per task in the shuffle, not one row per rating.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import example_avg, has_passed, has_passed_complex, is_accepted_group
from tillflow.functions.sql import register_functions
from tillflow.operators import quality, tables as tb
from tillflow.operators.changes import apply_changes
from tillflow.operators.dedupe import number_duplicates
from tillflow.operators.views import sql_over_views
from tillflow.session import new_work_dir
from tillflow.sources.tables import read_table
from tillflow.sources.text import read_delimited, write_delimited

MOVIE_COLUMNS = ["movie_id", "title", "genres", "batch_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "t_stamp", "batch_id"]
TAG_COLUMNS = ["user_id", "movie_id", "tag", "t_stamp", "batch_id"]

# Movie id that ratings of unknown movies are pointed at.
UNKNOWN_MOVIE_ID = 9999


# ---------------------------------------------------------------------------
# Genres and nesting
# ---------------------------------------------------------------------------


def genre_list(genres: Column) -> Column:
    """Distinct non-empty pieces of a ``|``-separated genre list, as written."""
    pieces = F.split(genres, r"\|", -1)
    return F.array_distinct(F.filter(pieces, lambda g: g != ""))


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per distinct (movie_id, title, genres) row and genre."""
    distinct = movies.select("movie_id", "title", "genres").distinct()
    return distinct.select("movie_id", "title", F.explode(genre_list(F.col("genres"))).alias("genre"))


def avg_rating_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number and mean of ratings per genre (distinct movie-genre pairs).

    Ratings are first summed per movie; only those per-movie partials meet
    the genre pairs.
    """
    pairs = explode_genres(movies).select("movie_id", "genre").distinct()
    per_movie = (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    )
    return (
        pairs.join(per_movie, "movie_id")
        .groupBy("genre")
        .agg(F.sum("_n").alias("ratings"), F.sum("_sum").alias("_sum"))
        .select("genre", "ratings", (F.col("_sum") / F.col("ratings")).alias("avg_rating"))
    )


def nest_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each distinct movie row with all its ratings as a sorted array of structs.

    The array holds every rating row of the movie (so its size is set by the
    data, as the nested layout requires); ``collect_list`` builds it with a
    partial aggregate.  Sorted by user_id, t_stamp, rating, NULLs first.
    Movies without ratings get an empty array.
    """
    nested = ratings.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "t_stamp", "rating"))).alias("_sorted")
    )
    as_output = F.transform(
        F.col("_sorted"),
        lambda r: F.struct(r["user_id"].alias("user_id"), r["rating"].alias("rating"), r["t_stamp"].alias("t_stamp")),
    )
    empty = F.array().cast("array<struct<user_id:bigint,rating:double,t_stamp:decimal(12,0)>>")
    base = movies.filter(F.col("movie_id").isNotNull()).select("movie_id", "title", "genres").distinct()
    return base.join(nested, "movie_id", "left").select(
        "movie_id", "title", "genres", F.coalesce(as_output, empty).alias("ratings")
    )


def flatten_ratings(nested: DataFrame) -> DataFrame:
    """One row per nested rating with its movie's id and title."""
    return nested.select("movie_id", "title", F.inline("ratings")).select(
        "movie_id", "title", "user_id", "rating", "t_stamp"
    )


# ---------------------------------------------------------------------------
# Per-movie and per-user rules
# ---------------------------------------------------------------------------


def per_movie(ratings: DataFrame, value: Column, name: str) -> DataFrame:
    return ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(value.alias(name))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact rating count and approximate median and 90th percentile per movie."""
    return (
        ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("movie_id", "ratings", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))
    )


def accepted_users(ratings: DataFrame, min_each: float = 1.0, min_avg: float = 3.0) -> DataFrame:
    """Per user: are their ratings accepted (none below ``min_each``, mean not below ``min_avg``)?"""
    return ratings.groupBy("user_id").agg(is_accepted_group(F.col("rating"), min_each, min_avg).alias("accepted"))


def number_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Position of each rating among those sharing user and movie (t_stamp, rating, batch)."""
    order = [F.col(c).asc_nulls_first() for c in ("t_stamp", "rating", "batch_id")]
    return number_duplicates(ratings.select(*RATING_COLUMNS), ["user_id", "movie_id"], order)


def remap_orphans(child: DataFrame, parent: DataFrame, key: str, default: int) -> DataFrame:
    """Point child keys with no parent (NULL included) at ``default``; row count unchanged."""
    known = parent.select(F.col(key).alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    joined = child.join(known, child[key] == known["_known"], "left")
    return joined.select(
        *[
            F.when(F.col("_known").isNull(), F.lit(default).cast(child.schema[key].dataType)).otherwise(F.col(key)).alias(key)
            if c == key
            else F.col(c)
            for c in child.columns
        ]
    )


# ---------------------------------------------------------------------------
# Movie statistics
# ---------------------------------------------------------------------------


def _rating_partials(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("_rated"), F.sum("rating").alias("_sum")
    )


def _tag_partials(tags: DataFrame) -> DataFrame:
    return tags.groupBy("movie_id", "tag").agg(
        F.count(F.lit(1)).alias("_tag_rows"), F.count("tag").alias("_tags")
    )


def movie_stats(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per movie, title and tag: the movie's mean rating and the tag's use count.

    A movie needs at least one rating row and one tag row.  Every side is
    reduced per movie before the joins.
    """
    titled = movies.select("movie_id", "title").distinct()
    rated = titled.join(_rating_partials(ratings), "movie_id")
    mean = (F.col("_sum") / F.col("_rated")).cast("decimal(9,2)")
    return rated.join(_tag_partials(tags), "movie_id").select(
        "movie_id",
        "title",
        F.when(F.col("_rated") > 0, mean).alias("avg_rating"),
        "tag",
        F.col("_tags").alias("tag_cnt"),
    )


def movie_tag_rating_pairs(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Earlier statistics form: rating-and-tag pairs per movie, title and tag.

    ``pair_count`` is what the three-way join would count: copies of the
    movie row times its non-NULL ratings times the rows of that tag.
    """
    titled = movies.groupBy("movie_id", "title").agg(F.count(F.lit(1)).alias("_copies"))
    rated = titled.join(_rating_partials(ratings), "movie_id")
    return rated.join(_tag_partials(tags), "movie_id").select(
        "movie_id",
        "title",
        "tag",
        (F.col("_sum") / F.col("_rated")).alias("avg_rating"),
        (F.col("_copies") * F.col("_rated") * F.col("_tag_rows")).cast("bigint").alias("pair_count"),
    )


# ---------------------------------------------------------------------------
# Staged loads
# ---------------------------------------------------------------------------


def batch_stage(df: DataFrame, batch: str) -> DataFrame:
    """Distinct rows of one load batch."""
    return df.filter(F.col("batch_id") == batch).dropDuplicates()


def earlier_batches(df: DataFrame, batch: str) -> DataFrame:
    """Distinct rows of batches before ``batch``: what earlier loads stored."""
    return df.filter(F.col("batch_id") < batch).dropDuplicates()


def quality_report(
    movie_stage: DataFrame,
    movie_target: DataFrame,
    rating_stage: DataFrame,
    tag_stage: DataFrame,
) -> DataFrame:
    """One row of violation counts for a staged batch (nothing is loaded)."""
    parents = [movie_target, movie_stage]
    return quality.combine_counts(
        quality.null_keys(movie_stage, "movie_id"),
        quality.duplicate_keys(movie_stage, "movie_id"),
        quality.collisions(movie_stage, movie_target, "movie_id"),
        quality.orphans(rating_stage, parents, "movie_id", "orphan_ratings"),
        quality.orphans(tag_stage, parents, "movie_id", "orphan_tags"),
    )


@dataclass
class LoadOutcome:
    table_name: str
    status: str
    rows_appended: int
    first_failure: str | None = None
    checks: dict[str, int] = field(default_factory=dict)


def gated_load(
    spark: SparkSession,
    stage_table: str,
    target_table: str,
    key: str,
    batch: str,
    parent_table: str | None = None,
) -> LoadOutcome:
    """Dedupe the stage in place, check it, and append it only if every check passes.

    Key checks (NULL, unique, no collision) apply when ``parent_table`` is
    None; otherwise the foreign-key check against ``parent_table``.
    Target rows of ``batch`` itself never count as collisions, and the
    append overwrites the target's ``batch`` partition, so rerunning a
    batch changes nothing.  On failure the target is untouched.
    """
    tb.rewrite_table(spark, stage_table, lambda df: df.dropDuplicates())
    stage = spark.table(stage_table)
    target = spark.table(target_table)
    earlier = target.filter(F.col("batch_id") != batch)
    if parent_table is None:
        result = quality.check_keys(stage, earlier, key)
    else:
        result = quality.check_foreign_key(stage, spark.table(parent_table), key)
    name = target_table.split(".")[-1]
    if not result.passed:
        return LoadOutcome(name, "failed", 0, result.first_failure, result.checks)
    rows = stage.count()
    tb.overwrite_partitions(spark, target_table, stage)
    return LoadOutcome(name, "loaded", rows, checks=result.checks)


def load_related(
    spark: SparkSession,
    batch: str,
    stages: dict[str, str],
    targets: dict[str, str],
    progress_table: str,
) -> DataFrame:
    """Load movies, then ratings, then tags for ``batch``; stop at the first failure.

    ``stages`` and ``targets`` map ``movies``, ``ratings`` and ``tags`` to
    table names; targets are partitioned by ``batch_id``.  Each finished load
    is recorded in ``progress_table``; a rerun resumes at the first table
    not yet loaded for the batch, and reloading a batch overwrites only its
    own partition, so a rerun changes nothing.
    """
    done = {
        r["table_name"]: r["rows_appended"]
        for r in spark.table(progress_table).filter(F.col("batch_id") == batch).collect()
    }
    outcomes: list[LoadOutcome] = []
    stopped = False
    for table in ("movies", "ratings", "tags"):
        if stopped:
            outcomes.append(LoadOutcome(table, "skipped", 0))
            continue
        if table in done:
            outcomes.append(LoadOutcome(table, "loaded", done[table]))
            continue
        parent = None if table == "movies" else targets["movies"]
        outcome = gated_load(spark, stages[table], targets[table], "movie_id", batch, parent)
        outcome.table_name = table
        outcomes.append(outcome)
        if outcome.status == "loaded":
            spark.createDataFrame(
                [(batch, table, outcome.rows_appended)], "batch_id string, table_name string, rows_appended bigint"
            ).write.insertInto(progress_table)
        else:
            stopped = True
    return spark.createDataFrame(
        [(o.table_name, o.status, o.rows_appended) for o in outcomes],
        "table_name string, status string, rows_appended bigint",
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

DEFAULT_BATCH = "2023-06"


def _movies(spark, tables_dir):
    return read_table(spark, tables_dir, "movies").select(*MOVIE_COLUMNS)


def _ratings(spark, tables_dir):
    return read_table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)


def _tags(spark, tables_dir):
    return read_table(spark, tables_dir, "movie_tags").select(*TAG_COLUMNS)


def run_explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_genres(_movies(spark, tables_dir))


def run_avg_rating_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_rating_by_genre(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def run_approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rating_quantiles(_ratings(spark, tables_dir))


def run_has_passed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_movie(_ratings(spark, tables_dir), has_passed(F.col("rating"), 1.0, 3.0), "result")


def run_has_passed_complex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_movie(_ratings(spark, tables_dir), has_passed_complex(F.col("rating"), 1.0, 3.0), "result")


def run_example_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_movie(_ratings(spark, tables_dir), example_avg(F.col("rating")), "avg")


def run_is_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_users(_ratings(spark, tables_dir))


def run_number_duplicate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_duplicate_ratings(_ratings(spark, tables_dir))


def run_nest_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nest_ratings(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def run_flatten_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_ratings(run_nest_movie_ratings(spark, tables_dir))


def run_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_stats(_movies(spark, tables_dir), _ratings(spark, tables_dir), _tags(spark, tables_dir))


def run_movie_tag_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_tag_rating_pairs(
        _movies(spark, tables_dir), _ratings(spark, tables_dir), _tags(spark, tables_dir)
    )


def run_dedupe_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a working copy of the tag stage without exact copies."""
    name = tb.new_table_name(spark, "movie_tags_stage")
    tb.save_table(_tags(spark, tables_dir), name)
    tb.rewrite_table(spark, name, lambda df: df.dropDuplicates())
    return spark.table(name)


def run_remap_orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = tb.new_table_name(spark, "movie_ratings_stage")
    tb.save_table(_ratings(spark, tables_dir), name)
    movies = _movies(spark, tables_dir)
    tb.rewrite_table(spark, name, lambda df: remap_orphans(df, movies, "movie_id", UNKNOWN_MOVIE_ID))
    return spark.table(name)


def run_movie_quality_report(spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    movies = _movies(spark, tables_dir)
    return quality_report(
        batch_stage(movies, batch),
        earlier_batches(movies, batch),
        batch_stage(_ratings(spark, tables_dir), batch),
        batch_stage(_tags(spark, tables_dir), batch),
    )


#: Asked with the functions that ``functions.sql.register_functions`` defines.
BATCH_REPORT = """
    WITH judged AS (
        SELECT batch_id, movie_id,
               has_passed(min(rating), avg(rating), count_if(rating IS NULL), :min_each, :min_avg) AS result,
               has_passed_complex(min(rating), avg(rating), :min_each, :min_avg) AS complex_result,
               example_avg(sum(rating), count(rating)) AS mean
        FROM {ratings} WHERE movie_id IS NOT NULL GROUP BY batch_id, movie_id)
    SELECT batch_id, count(*) AS movies, count_if(result = 'YES') AS passed, count_if(result = 'NO') AS failed,
           count_if(result = 'NULL') AS incomplete, count_if(result IS NULL) AS unrated,
           count_if(complex_result = 'YES') AS passed_complex, avg(mean) AS avg_rating
    FROM judged GROUP BY batch_id"""


def run_rating_batch_report(spark: SparkSession, tables_dir: str, min_each: float = 1.0, min_avg: float = 3.0) -> DataFrame:
    """How many movies of each load batch pass, asked in SQL with the functions stored in the catalog."""
    register_functions(spark, temporary=False)
    return sql_over_views(spark, BATCH_REPORT, {"min_each": min_each, "min_avg": min_avg}, ratings=_ratings(spark, tables_dir))


def _stage_and_target(spark: SparkSession, df: DataFrame, batch: str, stem: str) -> tuple[str, str]:
    stage = tb.new_table_name(spark, f"{stem}_stage")
    target = tb.new_table_name(spark, f"{stem}_target")
    tb.save_table(batch_stage(df, batch), stage)
    tb.save_table(earlier_batches(df, batch), target, partition_by=["batch_id"])
    return stage, target


def run_gated_movie_load(
    spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH, report_path: str | None = None
) -> DataFrame:
    """Load a batch behind its checks; ``report_path`` gets each check's number of faults and the first failure."""
    stage, target = _stage_and_target(spark, _movies(spark, tables_dir), batch, "movies")
    outcome = gated_load(spark, stage, target, "movie_id", batch)
    report = spark.createDataFrame(
        [(batch, check, faults, check == outcome.first_failure) for check, faults in outcome.checks.items()],
        "batch_id string, check_name string, faults bigint, first_failure boolean",
    )
    report.write.mode("overwrite").parquet(report_path or new_work_dir(spark, "gated_movie_load_checks"))
    return spark.table(target)


def run_load_related_tables(spark: SparkSession, tables_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    stages, targets = {}, {}
    for table, df in (
        ("movies", _movies(spark, tables_dir)),
        ("ratings", _ratings(spark, tables_dir)),
        ("tags", _tags(spark, tables_dir)),
    ):
        stages[table], targets[table] = _stage_and_target(spark, df, batch, table)
    progress = tb.new_table_name(spark, "load_progress")
    spark.createDataFrame([], "batch_id string, table_name string, rows_appended bigint").write.saveAsTable(progress)
    return load_related(spark, batch, stages, targets, progress)


def run_apply_movie_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change feed to a working movie table; keep quarantined changes beside it."""
    movies = _movies(spark, tables_dir)
    base = movies.filter(F.col("movie_id").isNotNull()).select("movie_id", "title", "genres").distinct()
    name = tb.new_table_name(spark, "movies")
    tb.save_table(base, name)
    changes = read_table(spark, tables_dir, "movie_changes").select("movie_id", "title", "genres", "iud_flag")
    quarantine = tb.new_table_name(spark, "movie_changes_quarantine")
    outcome = apply_changes(spark.table(name), changes, "movie_id", "iud_flag", ["title", "genres"])
    tb.save_table(outcome.quarantine, quarantine)
    tb.rewrite_table(spark, name, lambda _df: outcome.table)
    return spark.table(name)


def run_movies_csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    movies = _movies(spark, tables_dir)
    path = path or new_work_dir(spark, "movies_csv")
    write_delimited(movies, path)
    return read_delimited(spark, path, movies.schema, line_breaks=True)
