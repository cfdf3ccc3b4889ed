"""Jobs that read delivered text files, and the reports that jobs store beside their result."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillflow.plans import movies, pos, retail, taste, warehouse, weblog
from tillflow.session import session_conf
from tillflow.sources.logs import read_numbered_lines
from tillflow.sources.tables import read_table
from tillflow.sources.text import write_delimited
from tillflow.streaming.log_files import collected_lines, start_log_collection


def _bag(df):
    return Counter(tuple(row) for row in df.collect())


def test_line_numbers_do_not_depend_on_blocks(spark, tmp_path):
    texts = {"a b+c.log": [f"line {i % 7} é" * (i % 5) for i in range(400)], "day=1/b.log": ["", "x", "x"], "empty.log": []}
    for name, lines in texts.items():
        file = tmp_path / "log" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    expected = Counter((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))
    for block in ("128m", "500b"):
        with session_conf(spark, **{"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "1b"}):
            assert _bag(read_numbered_lines(spark, str(tmp_path / "log"))) == expected


def test_fact_from_files_equals_fact_from_tables(spark, odd_dir, tmp_path):
    days = ["2024-03-01", "2024-03-02", "2024-03-03"]
    log = pos.lines_mentioning(read_table(spark, odd_dir, "pos_log"), days).distinct()
    dims = {name: read_table(spark, odd_dir, f"pos_{name}") for name in warehouse.DIMENSION_COLUMNS}
    delivery = str(tmp_path / "delivery")
    log.orderBy("source_file", "line_no").select("line").write.text(f"{delivery}/log")
    for name, dim in dims.items():
        write_delimited(dim, f"{delivery}/{name}")
    expected = _bag(pos.sales_fact(log, *dims.values()))
    assert expected
    for _ in range(2):
        assert _bag(warehouse.load_warehouse(spark, delivery, str(tmp_path / "out"))) == expected


def test_collected_lines_survive_a_restart(spark, tmp_path):
    watched, table, checkpoint = (str(tmp_path / name) for name in ("watched", "table", "checkpoint"))
    # made-up log lines for this test
    parts = [[("web 1", " a\tB "), ("web 1", ""), ("é/2", '"q"')], [("web 1", " a\tB "), ("é/2", "")], []]
    for part in parts:
        rows = spark.createDataFrame(part, "server string, value string")
        rows.write.mode("append").partitionBy("server").text(watched)
        start_log_collection(spark, watched, table, checkpoint, "100 milliseconds").drain_and_stop()
    assert _bag(collected_lines(spark, table)) == Counter(row for part in parts for row in part)


def test_predictions_learn_taste_from_known_ratings_alone(spark):
    # two groups of users with opposite taste; made up for this test
    rows = [
        (u * 10**12, m, 5.0 if (u + m) % 2 else 1.0, None, "2024-11" if (u * 7 + m) % 5 == 0 else "2024-01")
        for u in range(20)
        for m in range(20)
    ]
    rows += [(None, 1, 3.0, None, None), (5, None, 3.0, None, "2024-01"), (-1, 99, 5.0, None, "2024-12"), (0, 1, None, None, "2024-01")]
    schema = "user_id bigint, movie_id bigint, rating double, t_stamp decimal(12,0), batch_id string"
    ratings = spark.createDataFrame(rows, schema)
    found = taste.predict_ratings(ratings, "2024-10").collect()
    assert len(found) == 402 and all(1 <= r.prediction <= 5 for r in found)
    late = [r for r in found if r.held_out and r.user_id != -1]
    assert late and all((r.prediction > 3) == (r.rating > 3) for r in late)
    assert taste.predict_ratings(ratings.limit(0), "2024-10").count() == 0


def test_reports_are_stored(spark, odd_dir, tmp_path):
    def path(name):
        return str(tmp_path / name)

    loaded = retail.run_orders_by_date_partitions(spark, odd_dir, path("dates"))
    rejects = spark.read.parquet(path("dates"))
    assert loaded.count() + rejects.count() == read_table(spark, odd_dir, "retail_orders").count()

    hits = weblog.run_daily_web_hits(spark, odd_dir, path("web")).agg(F.sum("hits")).first()[0]
    unreadable = spark.read.json(path("web/unreadable")).first()["unreadable_lines"]
    assert hits + unreadable == read_table(spark, odd_dir, "access_log").count()

    movies.run_gated_movie_load(spark, odd_dir, report_path=path("checks"))
    checks = {r.check_name: r for r in spark.read.parquet(path("checks")).collect()}
    assert set(checks) == {"null_keys", "duplicate_keys", "collisions"}
    failed = [name for name in ("null_keys", "duplicate_keys", "collisions") if checks[name].faults]
    assert [name for name, r in checks.items() if r.first_failure] == failed[:1]

    dimension = pos.run_extend_product_dimension(spark, odd_dir, path("ids"))
    items = spark.read.parquet(path("ids/items"))
    assert items.where("product_id IS NULL AND product_code IS NOT NULL").isEmpty()
    assert items.count() == pos.item_records(read_table(spark, odd_dir, "pos_log")).count()
    assert items.join(dimension, ["product_id", "product_code"], "left_anti").isEmpty()
