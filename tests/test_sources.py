"""Readers and writers on small hand-built inputs, odd rows included."""

from __future__ import annotations

import json
import os

from pyspark.sql import types as T

from tillflow.sources.ingest import FEED_COLUMNS, read_union_feeds
from tillflow.sources.text import (
    lines_to_table,
    read_delimited,
    read_delimited_nested,
    read_json_lines,
    write_delimited,
    write_json_lines,
)


def test_delimited_round_trip_keeps_quotes_commas_nulls_and_spaces(spark, tmp_path):
    rows = [(1, 'A, "quoted" title ', "a|b"), (2, "", None), (None, "line\nbreak", ""), (3, "  lead", "é|ü")]
    df = spark.createDataFrame(rows, "movie_id bigint, title string, genres string")
    path = str(tmp_path / "movies")
    write_delimited(df, path)
    back = read_delimited(spark, path, df.schema, line_breaks=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    try:
        write_delimited(df, path)
        raise AssertionError("second write without replace must fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path" in str(exc).lower()
    write_delimited(df, path, replace=True)


def test_json_lines_omit_nulls_and_ignore_extra_fields(spark, tmp_path):
    df = spark.createDataFrame([(1, "x", None), (2, None, 3.5)], "id bigint, name string, amount double")
    path = str(tmp_path / "rows")
    write_json_lines(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert "null" not in text
    back = read_json_lines(spark, path, "id bigint, amount double")
    assert sorted(tuple(r) for r in back.collect()) == [(1, None), (2, 3.5)]


def test_lines_to_table_types_by_position(spark):
    lines = spark.createDataFrame([("1|Ann|3.5",), ("x|Bo|",), ("2|Cy",)], "value string")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    got = [tuple(r) for r in lines_to_table(lines, schema, sep="|").collect()]
    assert got == [(1, "Ann", 3.5), (None, "Bo", None), (2, "Cy", None)]


def test_nested_text_three_levels(spark, tmp_path):
    path = tmp_path / "nested.txt"
    path.write_text("7|1.5,2.0|2023-01:2,2023-02:1\n8||\n9|4.0|2024-01:3\n")
    layout = [("user_id", "value", "bigint"), ("ratings", "array", "double"), ("per_batch", "map", "bigint")]
    got = {r.user_id: (list(r.ratings), dict(r.per_batch)) for r in read_delimited_nested(spark, str(path), layout).collect()}
    assert got == {7: ([1.5, 2.0], {"2023-01": 2, "2023-02": 1}), 8: ([], {}), 9: ([4.0], {"2024-01": 3})}


def test_union_feeds_fills_missing_columns(spark, tmp_path):
    csv_rows = spark.createDataFrame([("S1", 1, 5, "Tea", 2.0, 0.0, "2024-01-01")], FEED_COLUMNS)
    json_rows = [{"store_num": "S2", "lane": 2, "trans_seq": 6, "product_code": "Jam", "sales": 3.0,
                  "discount": 0.5, "sales_date": "2024-01-02", "product_id": 9}]
    write_delimited(csv_rows, str(tmp_path / "csv"))
    (tmp_path / "json").mkdir()
    (tmp_path / "json" / "part.json").write_text("\n".join(json.dumps(r) for r in json_rows))
    got = sorted(tuple(r) for r in read_union_feeds(spark, str(tmp_path / "csv"), str(tmp_path / "json")).collect())
    assert got == [("S1", 1, 5, "Tea", 2.0, 0.0, "2024-01-01", None), ("S2", 2, 6, "Jam", 3.0, 0.5, "2024-01-02", 9)]
