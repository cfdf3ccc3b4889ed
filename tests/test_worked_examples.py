"""Jobs held against small tables with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.operators.ids import dense_ids_in_order
from tillflow.operators.tables import append_partition, new_table_name, overwrite_partitions, rewrite_table, save_table
from tillflow.operators.voids import net_amounts
from tillflow.plans import books, movies, pos
from tillflow.sources.text import read_delimited, write_delimited


def _movie_tables(spark):
    films = spark.createDataFrame([(1, "Ash"), (1, "Ash"), (2, "Birch"), (3, "Cedar")], "movie_id long, title string")
    ratings = spark.createDataFrame([(1, 4.0), (1, 3.5), (1, None), (2, None), (9, 1.0)], "movie_id long, rating double")
    tags = spark.createDataFrame([(1, "tall"), (1, "tall"), (1, None), (2, "pale"), (3, "red")], "movie_id long, tag string")
    return films, ratings, tags


def test_movie_stats(spark):
    rows = {tuple(r) for r in movies.movie_stats(*_movie_tables(spark)).collect()}
    mean = Decimal("3.75")
    assert rows == {(1, "Ash", mean, "tall", 2), (1, "Ash", mean, None, 0), (2, "Birch", None, "pale", 1)}


def test_movie_tag_rating_pairs(spark):
    rows = movies.movie_tag_rating_pairs(*_movie_tables(spark)).collect()
    assert {(r["movie_id"], r["tag"]): r["pair_count"] for r in rows} == {(1, "tall"): 8, (1, None): 4, (2, "pale"): 0}


def test_net_amounts_that_cancel_leave_nothing(spark):
    rows = [("a", 0.1, 1), ("a", 0.2, 1), ("a", 0.3, -1), ("b", 0.3, 1), ("b", 0.1, -1), ("c", 1e30, 1)]
    found = net_amounts(spark.createDataFrame(rows, "k string, amount double, add_remove_flag int"), ["k"]).collect()
    assert {r["k"]: r["net_amount"] for r in found} == {"b": 0.2, "c": 1e30}


def test_ids_have_no_gaps_beside_other_columns(spark):
    n = 400_000
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("code"), F.repeat(F.lit("x"), 20).alias("other"))
    found = dense_ids_in_order(rows.repartition(16), "code", "nr", 5)
    assert found.where("nr <> code + 5").count() == 0
    assert found.select("nr").distinct().count() == n


def test_partition_writes_leave_other_partitions(spark):
    name = new_table_name(spark, "days")
    save_table(spark.createDataFrame([(1, "mon"), (2, "tue")], "v int, day string"), name, ["day"])
    append_partition(spark, name, "day", "mon", spark.createDataFrame([(1,), (3,)], "v int"))
    append_partition(spark, name, "day", "wed", spark.createDataFrame([(4,)], "v int"))
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "mon"), (1, "mon"), (2, "tue"), (3, "mon"), (4, "wed")]
    overwrite_partitions(spark, name, spark.createDataFrame([(9, "mon")], "v int, day string"))
    assert sorted(map(tuple, spark.table(name).collect())) == [(2, "tue"), (4, "wed"), (9, "mon")]
    rewrite_table(spark, name, lambda df: df.where("v > 3"))
    assert sorted(map(tuple, spark.table(name).collect())) == [(4, "wed"), (9, "mon")]
    rewrite_table(spark, name, lambda df: df.selectExpr("cast(v AS string) AS v", "day"))
    assert sorted(map(tuple, spark.table(name).collect())) == [("4", "wed"), ("9", "mon")]


def test_null_marker_as_text_survives(spark, tmp_path):
    texts = ["\\N", "\\\\N", None, "", "N", "a\\N"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    write_delimited(df, str(tmp_path / "out"))
    assert {r["t"] for r in read_delimited(spark, str(tmp_path / "out"), df.schema).collect()} == set(texts)


def _till_log(spark, lines):
    rows = [("S1/20230105/L01-001.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_till_total_differences(spark):
    # made-up till lines: transaction 1 agrees, 2 is a cent short, 3 has no bill
    end = "S1,7,1,2023-01-05 10:00"
    log = _till_log(
        spark,
        [f"1,TT,1,tea,2.50,0.50,1,{end}", f"1,BB,CASH,2.00,0.00,{end},,", f"2,TT,1,tea,2.50,0,1,{end}"]
        + [f"2,BB,CASH,2.49,0.00,{end},,", f"3,TT,1,tea,1.00,0,1,{end}"],
    )
    found = {r["trans_seq"]: (r["item_total"], r["billed_total"], r["difference"]) for r in pos.till_total_differences(log).collect()}
    assert found == {2: (Decimal("2.50"), Decimal("2.49"), Decimal("-0.01")), 3: (Decimal("1.00"), None, None)}


def test_products_bought_together(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("c", 3)], "tx_id string, product_id long")
    found = {(r["product_a"], r["product_b"]): (r["baskets"], r["lift"]) for r in pos.products_bought_together(fact).collect()}
    assert found == {(1, 2): (2, 1.5), (1, 3): (1, 0.75), (2, 3): (1, 0.75)}


def test_reviews_flat_and_nested_again(spark):
    schema = "book_id long, author string, title string, published int, reviews array<struct<name:string,stars:int>>"
    rows = [(1, "A", "One", 2001, [("x", 3), None, ("x", 3)]), (2, None, "Two", None, None), (2, None, "Two", None, None)]
    documents = spark.createDataFrame(rows, schema)
    flat = books.flatten_reviews(documents)
    assert {(r["book_id"], r["review_no"], r["name"], r["stars"]) for r in flat.collect()} == {(1, 1, "x", 3), (1, 3, "x", 3)}
    again = books.nest_reviews(documents.select(*books.BOOK_COLUMNS).distinct(), flat).collect()
    assert {r["book_id"]: [tuple(x) for x in r["reviews"]] for r in again} == {1: [("x", 3), ("x", 3)], 2: []}
