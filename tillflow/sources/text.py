"""Text formats: lines, delimited files, JSON lines, nested delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL marker in delimited exports; empty text is written as "" and stays empty.
NULL_TOKEN = "\\N"


# Texts that could be taken for the NULL marker: backslashes and an N.
_MARKER = r"\\+N"


def _each_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace ``pattern`` in every text column."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", header: bool = True, replace: bool = False
) -> None:
    """Write delimited text that reads back exactly.

    Fields holding the separator, quotes or line breaks are quoted and inner
    quotes doubled; outer spaces are kept; NULL is written as ``\\N`` so that
    an empty text stays distinguishable.  A text that is itself backslashes
    before an ``N`` gets one more, which :func:`read_delimited` takes away.  Existing output makes the write
    fail unless ``replace`` is set.
    """
    (
        _each_text(df, f"^({_MARKER})$", r"\\$1").write.mode("overwrite" if replace else "errorifexists")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = ",",
    header: bool = True,
    quoted: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Typed scan of delimited text with a declared schema (no inference).

    Missing or unparsable fields read as NULL.  ``quoted=False`` turns quote
    handling off for files that never quote.  ``line_breaks=True`` reads fields
    that hold line breaks; each file is then read by one task.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("nullValue", NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"').option("multiLine", line_breaks)
    else:
        reader = reader.option("quote", "")
    return _each_text(reader.csv(path), rf"^\\({_MARKER})$", "$1")


def write_json_lines(df: DataFrame, path: str, replace: bool = False) -> None:
    """One JSON object per line; NULL fields are omitted from the object."""
    df.write.mode("overwrite" if replace else "errorifexists").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON lines read with a declared schema: missing fields are NULL, extra ones ignored."""
    return spark.read.schema(schema).json(path)


def lines_to_table(lines: DataFrame, schema: T.StructType, sep: str = ",", column: str = "value") -> DataFrame:
    """Split each line on a literal ``sep`` and type fields by position (bad values NULL)."""
    fields = F.split(F.col(column), _regex_literal(sep), -1)
    return lines.select(
        *[F.get(fields, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def split_fields(line: Column, field_sep: str = "|") -> Column:
    """Top level of a nested text line: its fields, split on a literal separator."""
    return F.split(line, _regex_literal(field_sep), -1)


def as_array(text: Column, item_sep: str = ",", element_type: str = "double") -> Column:
    """Items of a list field, typed; empty text gives an empty array."""
    items = F.split(text, _regex_literal(item_sep), -1)
    typed = F.transform(items, lambda x: x.try_cast(element_type))
    return F.when(text == "", F.array().cast(f"array<{element_type}>")).otherwise(typed)


def as_map(text: Column, item_sep: str = ",", key_sep: str = ":", value_type: str = "bigint") -> Column:
    """Key/value items of a map field, values typed; empty text gives an empty map."""
    pairs = F.str_to_map(text, F.lit(item_sep), F.lit(key_sep))
    typed = F.transform_values(pairs, lambda _k, v: v.try_cast(value_type))
    return F.when(text == "", F.create_map().cast(f"map<string,{value_type}>")).otherwise(typed)


def read_delimited_nested(
    spark: SparkSession,
    path: str,
    layout: list[tuple[str, str, str]],
    field_sep: str = "|",
    item_sep: str = ",",
    key_sep: str = ":",
) -> DataFrame:
    """Read text whose fields hold scalars, lists or maps (three delimiter levels).

    ``layout`` gives, per field in order, ``(name, kind, type)`` where kind is
    ``value``, ``array`` (items typed as ``type``) or ``map`` (string keys,
    values typed as ``type``).  Empty list or map text gives an empty one.
    """
    fields = split_fields(F.col("value"), field_sep)
    columns = []
    for i, (name, kind, type_name) in enumerate(layout):
        text = F.get(fields, i)
        if kind == "array":
            columns.append(as_array(text, item_sep, type_name).alias(name))
        elif kind == "map":
            columns.append(as_map(text, item_sep, key_sep, type_name).alias(name))
        else:
            columns.append(text.try_cast(type_name).alias(name))
    return spark.read.text(path).select(*columns)
