"""SQL-registered functions agree with the Column builders; generators and helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.functions.ids import store_lane_id, transaction_id
from tillflow.functions.parsing import date_key
from tillflow.functions.sql import register_functions
from tillflow.functions.udf import age_group
from tillflow.operators.views import sql_over_views, sql_steps
from tillflow.plans.generate import generate_regression_data, generate_wide_table


def test_registered_functions_match_column_builders(spark):
    register_functions(spark)
    df = spark.createDataFrame(
        [(9, "12-11", 1, "2018-01-01 20:21", 4, 2), (None, "0-01", 3, "2024-12-31", 100000, 1), (70, "1", 99, "2024-12-31", 1, 9999)],
        "age int, store string, lane int, day string, store_id bigint, seq int",
    )
    via_sql = sql_over_views(
        spark,
        "SELECT age_group(age) AS a, store_lane_id(store, lane) AS s, transaction_id(day, store_id, lane, seq) AS t FROM {src}",
        src=df,
    ).collect()
    via_cols = df.select(
        age_group(F.col("age")).alias("a"),
        store_lane_id(F.col("store"), F.col("lane")).alias("s"),
        transaction_id(F.col("day"), F.col("store_id"), F.col("lane"), F.col("seq")).alias("t"),
    ).collect()
    assert via_sql == via_cols


def test_sql_table_function(spark):
    register_functions(spark)
    rows = spark.sql("SELECT * FROM VALUES ('7|1,2,2'), ('8|3,') AS v(t), LATERAL flat_trans(v.t)").collect()
    assert sorted((r.trans_id, r.product_id) for r in rows) == [(7, 1), (7, 2), (7, 2), (8, 3)]
    accepted = spark.sql("SELECT is_accepted(array(7.5D, 7.5D, 7.0D, 5.5D), 6.0D, 6.5D) AS a").first().a
    assert accepted is False


def test_group_functions_are_found_by_later_sessions(spark):
    register_functions(spark, temporary=False)
    scores = spark.createDataFrame([(1, 4.5), (1, 6.5), (2, 7.0), (2, None), (3, None), (4, 8.0)], "g int, s double")
    scores.createOrReplaceGlobalTempView("scores")
    query = """SELECT g, has_passed(min(s), avg(s), count_if(s IS NULL), 6.0, 5.0), has_passed_complex(min(s), avg(s), 6.0, 5.0), example_avg(sum(s), count(s))
               FROM global_temp.scores GROUP BY g"""
    found = {r[0]: tuple(r)[1:] for r in spark.newSession().sql(query).collect()}
    assert found == {1: ("NO", "NO", 5.5), 2: ("NULL", "YES", 7.0), 3: (None, None, None), 4: ("YES", "YES", 8.0)}


def test_steps_give_names_to_new_frames(spark):
    steps = [("all", "SELECT count(*) AS n FROM {items}"), ("items", "SELECT * FROM {items} WHERE id < :most"), ("kept", "SELECT count(*) AS n FROM {items}"),
             ("both", "SELECT a.n, k.n AS kept FROM {all} a CROSS JOIN {kept} k")]
    assert tuple(sql_steps(spark, steps, {"most": 3}, items=spark.range(10)).first()) == (10, 3)


def test_date_key(spark):
    row = spark.createDataFrame([("2024-03-05 10:11",)], "ts string").select(
        date_key(F.to_timestamp("ts", "yyyy-MM-dd HH:mm")).alias("k"), date_key().alias("today")
    ).first()
    assert row.k == "20240305" and len(row.today) == 8


def test_generators_are_seeded_and_in_range(spark):
    wide = generate_wide_table(spark, 500, pairs=3, seed=5)
    again = generate_wide_table(spark, 500, pairs=3, seed=5).repartition(4)
    assert wide.exceptAll(again).count() == 0
    stats = wide.agg(F.min("d1"), F.max("d3"), F.min(F.length("s2")), F.max(F.length("s2"))).first()
    assert float(stats[0]) >= 0.93 and float(stats[1]) <= 5.73 and stats[2] == stats[3] == 6
    reg = generate_regression_data(spark, 300)
    bad = reg.filter((F.col("label") < 1) | (F.col("label") > 1000) | (F.col("x") - F.floor(F.col("label") / 2) < 1)
                     | (F.col("x") - F.floor(F.col("label") / 2) > 40))
    assert reg.count() == 300 and bad.count() == 0
