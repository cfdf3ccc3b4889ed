from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillflow.operators import tables as tb
from tillflow.plans import ml, products, retail


def _rows(spark, name):
    return sorted(map(tuple, spark.table(name).collect()))


def test_a_rewrite_that_fails_halfway_leaves_the_old_version(spark):
    name = tb.new_table_name(spark, "versions")
    tb.save_table(spark.range(1000).repartition(8), name)
    before = spark.table(name)
    with pytest.raises(Exception, match="stopped here"):
        stop = F.when(F.col("id") == 777, F.raise_error(F.lit("stopped here"))).otherwise(F.col("id"))
        tb.rewrite_table(spark, name, lambda df: df.select(stop.cast("long").alias("id")))
    assert spark.table(name).count() == 1000
    tb.rewrite_table(spark, name, lambda df: df.where("id < 10"))
    assert spark.table(name).count() == spark.newSession().table(name).count() == 10
    assert before.count() == 1000  # a reader that began earlier still finds its files


def test_values_with_nested_types_and_defaults(spark):
    name = tb.new_table_name(spark, "nested")
    spark.sql(f"CREATE TABLE {name} (id INT, tags ARRAY<STRUCT<t: STRING, n: INT>>, seen MAP<STRING, BIGINT>, by STRING DEFAULT 'hand') USING parquet")
    tb.insert_values(spark, name, [{"id": 1, "tags": [("a", 1), ("b", None)], "seen": {"x": 2}}, {"id": 2, "tags": [], "seen": {}}])
    tb.insert_values(spark, name, [{"by": "load", "id": 3}])
    assert [tuple(r) for r in spark.table(name).orderBy("id").collect()] == [
        (1, [("a", 1), ("b", None)], {"x": 2}, "hand"), (2, [], {}, "hand"), (3, None, None, "load"),
    ]


def test_partition_folders_of_others_are_found(spark):
    name = tb.new_table_name(spark, "arrivals")
    tb.save_table(spark.createDataFrame([(1, "2024-01-01")], "v int, day string"), name, ["day"])
    folder = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    later = spark.createDataFrame([(2, "2024-01-02"), (3, "a b/c=d")], "v int, day string")
    later.write.mode("append").partitionBy("day").parquet(folder)
    assert _rows(spark, name) == [(1, "2024-01-01")]
    assert tb.find_partitions(spark, name) == ["2024-01-02", "a b/c=d"]
    assert _rows(spark, name) == [(1, "2024-01-01"), (2, "2024-01-02"), (3, "a b/c=d")]
    assert tb.find_partitions(spark, name) == []


def test_names_are_unified_once(spark):
    rows = [("c1", "Ann"), ("c1", "ANN"), ("c1", "Ann"), ("c2", "b"), ("c2", "B"), ("c3", "Ann "), (None, "x"), ("c4", None)]
    name = retail.working_copy(spark, spark.createDataFrame(rows, "customer_id string, customer_name string"), "names")
    assert retail.unify_names(spark, name) == 2
    want = [("c1", "Ann")] * 3 + [("c2", "B")] * 2 + [("c3", "Ann "), ("c4", None), (None, "x")]
    assert sorted(map(tuple, spark.table(name).collect()), key=str) == sorted(want, key=str)
    assert retail.unify_names(spark, name) == 0


def test_a_register_keeps_its_ids(spark):
    register = products.new_register(spark, spark.createDataFrame([(7, "b"), (3, "a"), (9, "a")], "product_id long, product_code string"))

    def run(month, *codes):
        products.register_month(spark, register, spark.createDataFrame([(c,) for c in codes], "product_code string"), month)
        return _rows(spark, register)

    run("202301", "b", "d", "c", "d", None)
    first = [(3, "a", None, 0), (7, "b", None, 0), (9, "a", None, 0), (10, "c", "202301", 10), (11, "d", "202301", 10)]
    assert _rows(spark, register) == first
    assert run("202302", "Z", "é", "a") == [*first, (12, "Z", "202302", 12), (13, "é", "202302", 12)]
    again = run("202301", "b", "d", "c", "late")  # a late file of an earlier month
    assert again[-1] == (14, "late", "202301", 14) and again[:5] == first


def test_a_line_kept_up_to_date_equals_the_full_fit(spark):
    rows = [(f"2024-01-0{1 + i % 5}", i % 7, None if i % 11 == 0 else 3.7 * (i % 7) + i % 3) for i in range(300)]
    orders = spark.createDataFrame(rows, "order_day string, quantity int, sales double")
    sums = tb.new_table_name(spark, "sums")
    tb.save_table(ml.day_sums(orders.limit(0)), sums)
    for days in (["2024-01-04"], ["2024-01-01", "2024-01-02"], ["2024-01-04", "2024-01-05"], ["2024-01-03"]):
        # an order of another day would stop the job
        guarded = orders.withColumn("sales", F.when(F.col("order_day").isin(days), F.col("sales")).otherwise(F.raise_error(F.lit("another day was read")).cast("double")))
        ml.load_days(spark, sums, guarded, days)
    found = {r["order_day"]: (r["rows"], r["coefficient"]) for r in ml.lines_by_day(spark.table(sums)).collect()}
    for day in {d for d, _, _ in rows}:
        points = [(x, y) for d, x, y in rows if d <= day and y is not None]
        assert found[day][0] == len(points)
        assert abs(found[day][1] - sum(x * y for x, y in points) / sum(x * x for x, _ in points)) < 1e-9
