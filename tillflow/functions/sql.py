"""Make the library's functions callable by name from SQL.

``register_functions`` defines them as SQL functions (bodies are SQL
expressions, so the optimizer inlines them and nothing runs in Python).  The
pass/fail and mean rules judge a group of scores by its aggregates::

    SELECT movie_id, has_passed(min(rating), avg(rating), count_if(rating IS NULL), 1.0, 3.0)
    FROM ratings GROUP BY movie_id

Spark combines these aggregates before the shuffle, so that a group of any size
costs no task more than another.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    "age_group": """(age INT) RETURNS STRING RETURN
        CASE WHEN age IS NULL THEN NULL
             WHEN age BETWEEN 1 AND 14 THEN 'Child'
             WHEN age BETWEEN 15 AND 24 THEN 'Youth'
             WHEN age BETWEEN 25 AND 64 THEN 'Adult'
             ELSE 'Senior' END""",
    "is_accepted": """(bands ARRAY<DOUBLE>, min_each DOUBLE, min_avg DOUBLE) RETURNS BOOLEAN RETURN
        CASE WHEN bands IS NULL OR exists(bands, x -> x IS NULL) OR min_each IS NULL OR min_avg IS NULL THEN NULL
             WHEN size(bands) = 0 THEN true
             ELSE array_min(bands) >= min_each
                  AND aggregate(bands, 0D, (acc, x) -> acc + x) / size(bands) >= min_avg END""",
    "store_lane_id": """(store STRING, lane INT) RETURNS STRING RETURN
        concat(lpad(replace(store, '-', ''), greatest(length(replace(store, '-', '')), 5), '0'),
               lpad(CAST(lane AS STRING), greatest(length(CAST(lane AS STRING)), 2), '0'))""",
    "transaction_id": """(day STRING, store_id BIGINT, lane INT, trans_seq INT) RETURNS BIGINT RETURN
        CASE WHEN regexp_replace(substring(day, 1, 10), '-', '') RLIKE r'^[0-9]{8}\\z'
                  AND store_id BETWEEN 0 AND 99999 AND lane BETWEEN 0 AND 99 AND trans_seq BETWEEN 0 AND 9999
             THEN try_cast(concat(regexp_replace(substring(day, 1, 10), '-', ''), lpad(CAST(store_id AS STRING), 5, '0'),
                                  lpad(CAST(lane AS STRING), 2, '0'), lpad(CAST(trans_seq AS STRING), 4, '0')) AS BIGINT) END""",
}

#: Judge a group of scores: its lowest, its mean and how many are missing.
GROUP_FUNCTIONS = {
    "has_passed": """(lowest DOUBLE, mean DOUBLE, missing BIGINT, min_each DOUBLE, min_avg DOUBLE) RETURNS STRING RETURN
        CASE WHEN lowest IS NULL THEN NULL
             WHEN lowest < min_each OR mean < min_avg THEN 'NO'
             WHEN missing > 0 THEN 'NULL'
             ELSE 'YES' END""",
    "has_passed_complex": """(lowest DOUBLE, mean DOUBLE, min_each DOUBLE, min_avg DOUBLE) RETURNS STRING RETURN
        CASE WHEN lowest IS NULL THEN NULL
             WHEN lowest < min_each OR mean < min_avg THEN 'NO'
             ELSE 'YES' END""",
    "example_avg": """(total DOUBLE, scores BIGINT) RETURNS DOUBLE RETURN
        CASE WHEN scores > 0 THEN total / scores END""",
}

TABLE_FUNCTIONS = {
    "flat_trans": """(t STRING) RETURNS TABLE (trans_id BIGINT, product_id BIGINT) RETURN
        SELECT CAST(split_part(t, '|', 1) AS BIGINT), CAST(p AS BIGINT)
        FROM (SELECT explode(filter(split(split_part(t, '|', 2), ','), x -> x != '')) AS p)""",
}


def register_functions(spark: SparkSession, temporary: bool = True, database: str | None = None) -> list[str]:
    """Define the functions for this session or, with ``temporary=False``, in the catalog.

    Functions in the catalog are found by all later sessions, by their plain name in
    the current database and as ``database.name`` elsewhere.
    """
    functions = {**FUNCTIONS, **GROUP_FUNCTIONS, **TABLE_FUNCTIONS}
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    prefix = f"{database}." if database else ""
    for name, body in functions.items():
        spark.sql(f"CREATE OR REPLACE {kind} {prefix}{name}{body}")
    return sorted(functions)
