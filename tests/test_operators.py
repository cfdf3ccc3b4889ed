"""Operators on small hand-built tables: voids, ids, changes, gates, table upkeep."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tillflow.operators import quality
from tillflow.operators import tables as tb
from tillflow.operators.changes import apply_changes
from tillflow.operators.ids import dense_ids_in_order
from tillflow.operators.voids import cancel_voids, net_amounts
from tillflow.plans import retail


def _brute_force_voids(rows):
    """Brute-force definition: number additions and removals per key; the k-th removal kills the k-th addition."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    keep = []
    for items in by_key.values():
        adds = sorted((r for r in items if r[2] == 1), key=lambda r: (r[1], r[3]))
        removals = sum(1 for r in items if r[2] == -1)
        keep.extend(adds[removals:])
    return Counter(keep)


def test_cancel_voids_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 6), rng.randint(1, 5), rng.choice([1, 1, 1, -1, 0]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, seq int, flag int, id int")
    got = cancel_voids(df, ["k"], ["seq", "id"], flag="flag")
    assert Counter(tuple(r) for r in got.collect()) == _brute_force_voids(rows)


def test_cancel_voids_drops_copies_once(spark):
    rows = [(1, 1, 1, 10), (1, 1, 1, 10), (1, 2, -1, 11), (1, 2, -1, 11), (1, 3, 1, 12)]
    df = spark.createDataFrame(rows, "k int, seq int, flag int, id int")
    got = cancel_voids(df, ["k"], ["seq", "id"], flag="flag", copies_of=["id"])
    assert [tuple(r) for r in got.collect()] == [(1, 3, 1, 12)]


def test_cancelled_addition_may_follow_the_removal(spark):
    rows = [(1, 1, -1, 1), (1, 2, 1, 2), (1, 3, 1, 3)]
    got = cancel_voids(spark.createDataFrame(rows, "k int, seq int, flag int, id int"), ["k"], ["seq"], flag="flag")
    assert [r.id for r in got.collect()] == [3]


def test_net_amounts_keeps_positive_totals(spark):
    rows = [("a", 5.0, 1), ("a", 5.0, -1), ("b", 3.0, 1), ("b", 1.0, -1), ("c", 2.0, 2), ("d", 1.0, -1)]
    got = {r.k: r.net_amount for r in net_amounts(spark.createDataFrame(rows, "k string, amount double, add_remove_flag int"), ["k"]).collect()}
    assert got == {"b": 2.0, "c": 4.0}


def test_dense_ids_are_gap_free_in_byte_order(spark):
    codes = [f"c{i:03d}" for i in range(200)] + ["Äpfel", "apple", "Zebra", "zebra ", "é"]
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(5)
    got = {r.code: r.id for r in dense_ids_in_order(df, "code", "id", 101).collect()}
    expected = {c: 101 + i for i, c in enumerate(sorted(codes, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_apply_changes_upserts_deletes_and_quarantines(spark):
    base = spark.createDataFrame(
        [(1, "A", "x"), (2, "B", "y"), (3, "C", "z"), (3, "C2", "z"), (5, "E", "w")],
        "movie_id bigint, title string, genres string",
    )
    changes = spark.createDataFrame(
        [(1, "A1", "x", "U"), (2, None, None, " d"), (4, "D", "q", "i"), (5, "E1", "w", "U"), (5, "E2", "w", "I"),
         (6, None, None, "D"), (7, "G", "g", "X"), (8, "H", "h", None), (4, "D", "q", "i")],
        "movie_id bigint, title string, genres string, iud_flag string",
    )
    outcome = apply_changes(base, changes, "movie_id", "iud_flag", ["title", "genres"])
    got = sorted(tuple(r) for r in outcome.table.collect())
    assert got == [(1, "A1", "x"), (3, "C", "z"), (3, "C2", "z"), (4, "D", "q"), (5, "E", "w")]
    reasons = Counter(r.reason for r in outcome.quarantine.collect())
    assert reasons == {"unreadable change flag": 2, "conflicting changes for one key": 2}


def test_key_gates_count_each_violation(spark):
    stage = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "movie_id bigint")
    target = spark.createDataFrame([(9,), (9,), (10,)], "movie_id bigint")
    result = quality.check_keys(stage, target, "movie_id")
    assert result.checks == {"null_keys": 1, "duplicate_keys": 1, "collisions": 1}
    assert result.first_failure == "null_keys" and not result.passed
    child = spark.createDataFrame([(1,), (None,), (11,)], "movie_id bigint")
    fk = quality.check_foreign_key(child, target.unionByName(stage), "movie_id")
    assert fk.checks == {"orphans": 2}


def test_staged_rewrite_update_delete_and_retype(spark):
    rows = [
        (1, "Ann Lee", "West", "01234"), (2, "ANN LEE", "South", "x9"), (3, "Ann Lee ", "East", None),
        (4, "Bob", None, "-12"), (4, "Bob", None, "-12"),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, customer_name string, region string, postal_code string")
    name = retail.working_copy(spark, df, "test_orders")
    tb.rewrite_table(spark, name, lambda t: retail.reassign_region(t, retail.first_customer_name(t), "East"))
    assert sorted((r.row_id, r.region) for r in spark.table(name).collect()) == [
        (1, "East"), (2, "East"), (3, "East"), (4, None), (4, None)
    ]
    tb.rewrite_table(spark, name, lambda t: tb.delete_where(t, F.col("region") == "East"))
    assert [r.row_id for r in spark.table(name).collect()] == [4, 4]
    tb.rewrite_table(spark, name, lambda t: t.dropDuplicates())
    tb.rewrite_table(
        spark, name, lambda t: tb.retype_column(t, "postal_code", F.when(F.col("postal_code").rlike("^[+-]?[0-9]+$"), F.col("postal_code").try_cast("int")))
    )
    out = spark.table(name)
    assert dict(out.dtypes)["postal_code"] == "int"
    assert [tuple(r) for r in out.collect()] == [(4, "Bob", None, -12)]


def test_partition_upkeep(spark, tmp_path):
    rows = [(i, f"2024-01-0{1 + i % 3}") for i in range(9)]
    df = spark.createDataFrame(rows, "id bigint, day string")
    name = tb.new_table_name(spark, "test_days")
    tb.save_table(df, name, partition_by=["day"])
    tb.overwrite_partitions(spark, name, spark.createDataFrame([(100, "2024-01-02")], "id bigint, day string"))
    got = Counter(r.day for r in spark.table(name).collect())
    assert got == {"2024-01-01": 3, "2024-01-02": 1, "2024-01-03": 3}
    tb.drop_partition(spark, name, "day", "2024-01-03")
    tb.drop_partition(spark, name, "day", "2030-01-01")
    assert Counter(r.day for r in spark.table(name).collect()) == {"2024-01-01": 3, "2024-01-02": 1}
    folder = str(tmp_path / "extra_day")
    spark.createDataFrame([(200,), (201,)], "id bigint").write.parquet(folder)
    tb.add_partition(spark, name, "day", "2024-01-09", folder)
    assert Counter(r.day for r in spark.table(name).collect())["2024-01-09"] == 2
    tb.truncate_table(spark, name)
    out = spark.table(name)
    assert out.count() == 0 and out.columns == ["id", "day"]


def test_number_duplicates_numbers_copies_consecutively(spark):
    from tillflow.operators.dedupe import number_duplicates

    rows = [(1, 10, 3.0, 5)] * 7 + [(1, 10, 2.0, 9), (1, 10, None, 1), (2, None, 1.0, 1), (2, None, 1.0, 1)]
    df = spark.createDataFrame(rows, "u int, m int, r double, t int")
    got = number_duplicates(df, ["u", "m"], [F.col("t").asc_nulls_first(), F.col("r").asc_nulls_first()], chunk=3)
    numbered = Counter((r.u, r.m, r.t, r.dup_no) for r in got.collect())
    expected = Counter(
        [(1, 10, 1, 1)] + [(1, 10, 5, k) for k in range(2, 9)] + [(1, 10, 9, 9), (2, None, 1, 1), (2, None, 1, 2)]
    )
    assert numbered == expected
