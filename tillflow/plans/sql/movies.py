"""DuckDB statements that state what the movie jobs return."""

_PAIRS = """(SELECT DISTINCT movie_id, title, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda g: g <> ''))) AS genre
  FROM (SELECT DISTINCT movie_id, title, genres FROM movies WHERE genres IS NOT NULL))"""

EXPLODE_GENRES_SQL = """
SELECT movie_id, title, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda g: g <> ''))) AS genre
FROM (SELECT DISTINCT movie_id, title, genres FROM movies WHERE genres IS NOT NULL)"""

AVG_RATING_BY_GENRE_SQL = f"""
SELECT p.genre, count(*) AS ratings, avg(r.rating) AS avg_rating
FROM (SELECT DISTINCT movie_id, genre FROM {_PAIRS}) p
JOIN movie_ratings r ON p.movie_id = r.movie_id
WHERE r.rating IS NOT NULL GROUP BY p.genre"""

HAS_PASSED_SQL = """
SELECT movie_id, CASE WHEN count(rating) = 0 THEN NULL
                      WHEN min(rating) < 1.0 OR avg(rating) < 3.0 THEN 'NO'
                      WHEN count(*) > count(rating) THEN 'NULL' ELSE 'YES' END AS result
FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""

HAS_PASSED_COMPLEX_SQL = """
SELECT movie_id, CASE WHEN count(rating) = 0 THEN NULL
                      WHEN min(rating) < 1.0 OR avg(rating) < 3.0 THEN 'NO' ELSE 'YES' END AS result
FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""

EXAMPLE_AVG_SQL = """
SELECT movie_id, avg(rating) AS avg FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""

IS_ACCEPTED_SQL = """
SELECT user_id, CASE WHEN list_contains(list_transform(bands, lambda x: x IS NULL), true) THEN NULL
                     WHEN len(bands) = 0 THEN true
                     ELSE list_min(bands) >= 1.0 AND list_avg(bands) >= 3.0 END AS accepted
FROM (SELECT user_id, list(rating) AS bands FROM movie_ratings GROUP BY user_id)"""

NUMBER_DUPLICATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, t_stamp, batch_id,
       CAST(row_number() OVER (PARTITION BY user_id, movie_id
            ORDER BY t_stamp ASC NULLS FIRST, rating ASC NULLS FIRST, batch_id ASC NULLS FIRST) AS INTEGER) AS dup_no
FROM movie_ratings"""

REMAP_ORPHAN_RATINGS_SQL = """
SELECT user_id, CASE WHEN movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
                     THEN movie_id ELSE 9999 END AS movie_id, rating, t_stamp, batch_id
FROM movie_ratings"""

DEDUPE_TAGS_SQL = """SELECT DISTINCT user_id, movie_id, tag, t_stamp, batch_id FROM movie_tags"""

FLATTEN_MOVIE_RATINGS_SQL = """
SELECT m.movie_id, m.title, r.user_id, r.rating, r.t_stamp
FROM (SELECT DISTINCT movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL) m
JOIN movie_ratings r ON m.movie_id = r.movie_id"""

NEST_MOVIE_RATINGS_SQL = """
SELECT m.movie_id, m.title, m.genres,
       coalesce(list(struct_pack(user_id := r.user_id, rating := r.rating, t_stamp := r.t_stamp)
                ORDER BY r.user_id NULLS FIRST, r.t_stamp NULLS FIRST, r.rating NULLS FIRST)
                FILTER (WHERE r.movie_id IS NOT NULL), []) AS ratings
FROM (SELECT DISTINCT movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL) m
LEFT JOIN movie_ratings r ON m.movie_id = r.movie_id
GROUP BY m.movie_id, m.title, m.genres"""

_STAGE = "(SELECT DISTINCT * FROM {t} WHERE batch_id = '2023-06')"
_TARGET = "(SELECT DISTINCT * FROM {t} WHERE batch_id < '2023-06')"

MOVIE_QUALITY_REPORT_SQL = f"""
WITH ms AS {_STAGE.format(t='movies')}, mt AS {_TARGET.format(t='movies')},
     rs AS {_STAGE.format(t='movie_ratings')}, ts AS {_STAGE.format(t='movie_tags')},
     parents AS (SELECT movie_id FROM mt WHERE movie_id IS NOT NULL UNION SELECT movie_id FROM ms WHERE movie_id IS NOT NULL)
SELECT (SELECT count(*) FROM ms WHERE movie_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT movie_id FROM ms WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(DISTINCT movie_id) FROM ms WHERE movie_id IN (SELECT movie_id FROM mt)) AS collisions,
       (SELECT count(*) FROM rs WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM parents)) AS orphan_ratings,
       (SELECT count(*) FROM ts WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM parents)) AS orphan_tags"""

GATED_MOVIE_LOAD_SQL = f"""
WITH ms AS {_STAGE.format(t='movies')}, mt AS {_TARGET.format(t='movies')},
ok AS (SELECT (SELECT count(*) FROM ms WHERE movie_id IS NULL) = 0
          AND (SELECT count(*) FROM (SELECT movie_id FROM ms GROUP BY movie_id HAVING count(*) > 1)) = 0
          AND (SELECT count(*) FROM ms WHERE movie_id IN (SELECT movie_id FROM mt)) = 0 AS pass)
SELECT * FROM mt UNION ALL SELECT * FROM ms WHERE (SELECT pass FROM ok)"""

APPLY_MOVIE_CHANGES_SQL = """
WITH base AS (SELECT DISTINCT movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL),
ch AS (SELECT DISTINCT movie_id, title, genres, upper(trim(iud_flag)) AS op FROM (SELECT DISTINCT * FROM movie_changes)
       WHERE upper(trim(iud_flag)) IN ('I', 'U', 'D')),
ok AS (SELECT * FROM ch WHERE movie_id IN (SELECT movie_id FROM ch GROUP BY movie_id HAVING count(*) = 1))
SELECT movie_id, title, genres FROM base WHERE movie_id NOT IN (SELECT movie_id FROM ok)
UNION ALL
SELECT movie_id, title, genres FROM ok WHERE op IN ('I', 'U')"""

MOVIES_CSV_ROUND_TRIP_SQL = """SELECT movie_id, title, genres, batch_id FROM movies"""



RATING_BATCH_REPORT_SQL = """
WITH judged AS (
  SELECT batch_id, movie_id, avg(rating) AS mean, count(rating) < count(*) AS gaps,
         CASE WHEN count(rating) > 0 THEN min(rating) >= 1.0 AND avg(rating) >= 3.0 END AS good
  FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY ALL)
SELECT batch_id, count(*) AS movies, count(*) FILTER (WHERE good AND NOT gaps) AS passed, count(*) FILTER (WHERE NOT good) AS failed,
       count(*) FILTER (WHERE good AND gaps) AS incomplete, count(*) FILTER (WHERE good IS NULL) AS unrated,
       count(*) FILTER (WHERE good) AS passed_complex, avg(mean) AS avg_rating
FROM judged GROUP BY batch_id"""
