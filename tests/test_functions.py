"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.functions.aggregates import example_avg, has_passed, has_passed_complex, is_accepted, is_accepted_group
from tillflow.functions.ids import store_lane_id, transaction_id
from tillflow.functions.parsing import (
    minute_timestamp,
    split_field,
    strict_double,
    strict_int,
    two_layout_date,
    zero_pad,
)
from tillflow.functions.table import flat_trans
from tillflow.functions.udf import age_group


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strict_int_rejects_spaces_and_overflow(spark):
    got = _values(
        spark,
        [("12",), (" 12",), ("+5",), ("-7",), ("2147483648",), ("N/A",), ("",), (None,), ("1.0",), ("12\n",)],
        "t string",
        strict_int(F.col("t")),
    )
    assert got == [12, None, 5, -7, None, None, None, None, None, None]


def test_strict_double_rejects_nan_and_text(spark):
    got = _values(
        spark,
        [("3.53",), ("0",), ("-1.5",), (".5",), ("1e3",), ("NaN",), ("Infinity",), ("N/A",), (" 1",), ("1\n",)],
        "t string",
        strict_double(F.col("t")),
    )
    assert got == [3.53, 0.0, -1.5, 0.5, 1000.0, None, None, None, None, None]


def test_minute_timestamp_needs_a_real_minute(spark):
    got = _values(
        spark,
        [("2024-02-29 10:00",), ("2023-02-29 10:00",), ("2024/04/15 10:00",), ("2024-4-15 10:00",),
         ("2024-04-15 24:00",), ("2024-04-15 10:00:00",)],
        "t string",
        minute_timestamp(F.col("t")).isNotNull(),
    )
    assert got == [True, False, False, False, False, False]


def test_two_layout_date(spark):
    got = _values(
        spark,
        [("2015-01-19",), ("05-Jan-23",), ("05-JAN-23",), ("05-jan-23",), ("5-Jan-23",), ("2015/01/19",), (None,)],
        "t string",
        F.date_format(two_layout_date(F.col("t")), "yyyy-MM-dd"),
    )
    assert got == ["2015-01-19", "2023-01-05", "2023-01-05", "2023-01-05", None, None, None]


def test_zero_pad_never_truncates_and_keeps_null(spark):
    got = _values(spark, [(7,), (123456,), (None,)], "x bigint", zero_pad(F.col("x"), 5))
    assert got == ["00007", "123456", None]


def test_split_field_is_literal_and_one_based(spark):
    got = _values(spark, [("a|b|c",), ("a",)], "t string", split_field(F.col("t"), "|", 2))
    assert got == ["b", ""]


def test_store_lane_id_variants(spark):
    df = spark.createDataFrame([("12-11", 1), ("1-12", 2), ("0-01", 3), ("1", 2), ("123456", 7)], "s string, l int")
    got = [r[0] for r in df.select(store_lane_id(F.col("s"), F.col("l"))).collect()]
    assert got == ["0121101", "0011202", "0000103", "0000102", "12345607"]


def test_transaction_id_fits_or_is_null(spark):
    df = spark.createDataFrame(
        [("2018-01-01 20:21", 4, 1, 2), ("2024-12-31", 99999, 99, 9999), ("2024-12-31", 100000, 1, 1),
         ("2024-12-31", 1, 100, 1), ("2024-12-31", 1, 1, 10000), ("2024-12-31", -1, 1, 1)],
        "d string, s bigint, l int, q int",
    )
    got = [r[0] for r in df.select(transaction_id(F.col("d"), F.col("s"), F.col("l"), F.col("q"))).collect()]
    assert got == [2018010100004010002, 2024123199999999999, None, None, None, None]


def test_age_group_bands(spark):
    got = _values(
        spark, [(9,), (None,), (0,), (1,), (14,), (15,), (24,), (25,), (64,), (65,), (-3,)], "a int", age_group(F.col("a"))
    )
    assert got == ["Child", None, "Senior", "Child", "Child", "Youth", "Youth", "Adult", "Adult", "Senior", "Senior"]


def test_is_accepted_on_arrays(spark):
    df = spark.createDataFrame(
        [([7.5, 7.5, 7.0, 5.5],), ([],), ([7.0, None],), (None,)], "b array<double>"
    )
    def run(min_each, min_avg):
        return [r[0] for r in df.select(is_accepted(F.col("b"), min_each, min_avg)).collect()]
    assert run(6.0, 6.5) == [False, True, None, None]
    assert run(5.5, 6.5) == [True, True, None, None]
    assert run(5.5, 7.0) == [False, True, None, None]


def test_is_accepted_group_matches_array_form(spark):
    rows = [(1, 7.5), (1, 7.5), (1, 7.0), (1, 5.5), (2, 7.0), (2, None), (3, 2.0)]
    df = spark.createDataFrame(rows, "u int, r double")
    grouped = {r.u: r.a for r in df.groupBy("u").agg(is_accepted_group(F.col("r"), 5.5, 6.5).alias("a")).collect()}
    arrays = df.groupBy("u").agg(F.collect_list(F.coalesce(F.col("r"), F.lit(float("nan")))).alias("b"))
    as_array = {
        r.u: r.a
        for r in arrays.select("u", is_accepted(F.transform("b", lambda x: F.nanvl(x, F.lit(None).cast("double"))), 5.5, 6.5).alias("a")).collect()
    }
    assert grouped == as_array == {1: True, 2: None, 3: False}


def test_has_passed_variants(spark):
    rows = [(1, 4.5), (1, 6.5), (1, 7.5), (2, 6.5), (2, 7.5), (3, 7.0), (3, None), (4, None)]
    df = spark.createDataFrame(rows, "g int, s double")
    out = df.groupBy("g").agg(
        has_passed(F.col("s"), 6.0, 5.0).alias("p"),
        has_passed_complex(F.col("s"), 6.0, 5.0).alias("c"),
        example_avg(F.col("s")).alias("a"),
    )
    got = {r.g: (r.p, r.c, r.a) for r in out.collect()}
    assert got == {1: ("NO", "NO", 6.166666666666667), 2: ("YES", "YES", 7.0), 3: ("NULL", "YES", 7.0), 4: (None, None, None)}


def test_has_passed_ignores_partitioning(spark):
    rows = [(i % 5, float(i % 9) if i % 11 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, s double")
    one = {r.g: r.p for r in df.coalesce(1).groupBy("g").agg(has_passed(F.col("s"), 1.0, 3.0).alias("p")).collect()}
    many = {r.g: r.p for r in df.repartition(7).groupBy("g").agg(has_passed(F.col("s"), 1.0, 3.0).alias("p")).collect()}
    assert one == many


def test_flat_trans_keeps_repeats_and_ignores_trailing_comma(spark):
    df = spark.createDataFrame([("7|1,2,2",), ("8|3,",), (None,), ("",)], "t string")
    got = sorted(tuple(r) for r in df.select(flat_trans(F.col("t"))).collect())
    assert got == [(7, 1), (7, 2), (7, 2), (8, 3)]
