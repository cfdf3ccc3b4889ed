"""Web-log, word-count, retail, ML and movie jobs against independent DuckDB statements."""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same_bag, duckdb_rows
from tillflow.plans import formats, ml, movies, retail, weblog, words
from tillflow.plans.sql import movies as movies_sql
from tillflow.plans.sql import retail as retail_sql
from tillflow.plans.sql import weblog as weblog_sql

CASES = [
    (weblog.run_daily_web_hits, weblog_sql.DAILY_WEB_HITS_SQL),
    (weblog.run_hits_by_status, weblog_sql.HITS_BY_STATUS_SQL),
    (weblog.run_map_reduce_rows, weblog_sql.MAP_REDUCE_DAILY_HITS_SQL),
    (weblog.run_archive_access_logs, weblog_sql.ARCHIVE_ACCESS_LOGS_SQL),
    (weblog.run_web_visits, weblog_sql.WEB_VISITS_SQL),
    (words.run_word_count, weblog_sql.WORD_COUNT_SQL),
    (retail.run_top_city_by_sales, retail_sql.TOP_CITY_BY_SALES_SQL),
    (retail.run_top_products_by_profit, retail_sql.TOP_PRODUCTS_BY_PROFIT_SQL),
    (retail.run_top_customer_by_lines, retail_sql.TOP_CUSTOMER_BY_LINES_SQL),
    (retail.run_top_customer_by_sales, retail_sql.TOP_CUSTOMER_BY_SALES_SQL),
    (retail.run_quantity_by_product, retail_sql.QUANTITY_BY_PRODUCT_SQL),
    (retail.run_drop_return_header_rows, retail_sql.DROP_RETURN_HEADER_ROWS_SQL),
    (retail.run_update_region_by_customer, retail_sql.UPDATE_REGION_BY_CUSTOMER_SQL),
    (retail.run_delete_region_rows, retail_sql.DELETE_REGION_ROWS_SQL),
    (retail.run_dedupe_order_rows, retail_sql.DEDUPE_ORDER_ROWS_SQL),
    (retail.run_unify_customer_names, retail_sql.UNIFY_CUSTOMER_NAMES_SQL),
    (retail.run_customer_retention, retail_sql.CUSTOMER_RETENTION_SQL),
    (retail.run_postal_code_to_int, retail_sql.POSTAL_CODE_TO_INT_SQL),
    (retail.run_orders_by_date_partitions, retail_sql.ORDERS_BY_DATE_PARTITIONS_SQL),
    (retail.run_drop_order_partition, retail_sql.DROP_ORDER_PARTITION_SQL),
    (retail.run_truncate_orders, retail_sql.TRUNCATE_ORDERS_SQL),
    (formats.run_compare_formats, retail_sql.COMPARE_FORMATS_SQL),
    (ml.run_labeled_features, retail_sql.LABELED_FEATURES_SQL),
    (ml.run_fit_sales_on_quantity, retail_sql.FIT_SALES_ON_QUANTITY_SQL),
    (ml.run_fit_sales_on_quantity_with_intercept, retail_sql.FIT_SALES_ON_QUANTITY_WITH_INTERCEPT_SQL),
    (ml.run_sales_fit_by_day, retail_sql.SALES_FIT_BY_DAY_SQL),
    (ml.run_predict_sales, retail_sql.PREDICT_SALES_SQL),
    (movies.run_explode_genres, movies_sql.EXPLODE_GENRES_SQL),
    (movies.run_avg_rating_by_genre, movies_sql.AVG_RATING_BY_GENRE_SQL),
    (movies.run_has_passed, movies_sql.HAS_PASSED_SQL),
    (movies.run_has_passed_complex, movies_sql.HAS_PASSED_COMPLEX_SQL),
    (movies.run_example_avg, movies_sql.EXAMPLE_AVG_SQL),
    (movies.run_rating_batch_report, movies_sql.RATING_BATCH_REPORT_SQL),
    (movies.run_is_accepted, movies_sql.IS_ACCEPTED_SQL),
    (movies.run_number_duplicate_ratings, movies_sql.NUMBER_DUPLICATE_RATINGS_SQL),
    (movies.run_remap_orphan_ratings, movies_sql.REMAP_ORPHAN_RATINGS_SQL),
    (movies.run_dedupe_tags, movies_sql.DEDUPE_TAGS_SQL),
    (movies.run_nest_movie_ratings, movies_sql.NEST_MOVIE_RATINGS_SQL),
    (movies.run_flatten_movie_ratings, movies_sql.FLATTEN_MOVIE_RATINGS_SQL),
    (movies.run_movie_quality_report, movies_sql.MOVIE_QUALITY_REPORT_SQL),
    (movies.run_gated_movie_load, movies_sql.GATED_MOVIE_LOAD_SQL),
    (movies.run_apply_movie_changes, movies_sql.APPLY_MOVIE_CHANGES_SQL),
    (movies.run_movies_csv_round_trip, movies_sql.MOVIES_CSV_ROUND_TRIP_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, statement):
    assert_same_bag(job(spark, tables), duckdb_rows(statement, tables))
