"""Drop lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth: first by their number of tokens, then by
their leading tokens.  A leaf has as many templates as it needs: each distinct line
is compared with the most used lines that share some of its other tokens, and fits
those it agrees with enough, whatever number, date or name its remaining fields
hold.  A line that fits a template found in many documents is boilerplate.  Tokens are
words: spaces of any width part them, and those without a letter or digit don't count.
All work is done by Spark's own expressions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.membership import split_by_ids
from tillflow.llm.stored import stored
from tillflow.sources.tables import read_table

#: Leading tokens that choose a leaf.
DEPTH = 3
#: Documents in which a template recurs, at least, however many there are.
MIN_DOCUMENTS = 5
#: Share of its tokens, and of its words after the leading ones, in which a line agrees with its template.
AGREEMENT = 0.7
#: Lines of a leaf meet by a few tokens: by two, nearly all that agree do; by five, they do so apart from the rest of a large leaf.
MEETING_TOKENS = (2, 5)
#: Different choices of these tokens.
CHOICES = 12
VARIABLE = "<*>"


def _leaf(line: Column) -> Column:
    """Leaf of a line of words, or null if it has none.

    Leading tokens with digits are variable, save in lines that have no others:
    these are a leaf of their own and recur only as they are.
    """
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    leading = F.regexp_replace(F.substring_index(line, " ", DEPTH), r"[^ ]*[0-9][^ ]*", VARIABLE)
    return F.when(line != "", F.xxhash64(spaces, F.when(spaces < DEPTH, line).otherwise(leading)))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _word_lines(text: Column) -> Column:
    """The same lines with single spaces between words, and without tokens that hold no letter or digit."""
    words = F.regexp_replace(text, r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)", "")
    return F.transform(_lines(F.regexp_replace(words, r"[ \t\r\f\x0B]{2,}|[\t\r\f\x0B]", " ")), lambda line: F.trim(line))


def _meeting_keys(leaf: Column, rest: Column) -> Column:
    """Hashes of some of the tokens after the leading ones, for every choice of them."""
    rng = random.Random(1)
    choices = F.array(*(F.array(*(F.lit(rng.randrange(1 << 30)) for _ in range(n))) for n in MEETING_TOKENS for _ in range(CHOICES)))

    def key(choice: Column) -> Column:
        places = F.array_sort(F.array_distinct(F.transform(choice, lambda x: x % F.size(rest))))
        return F.xxhash64(leaf, places, F.transform(places, lambda at: F.get(rest, at)))

    return F.array_distinct(F.transform(choices, key))


def _agree(a: Column, b: Column) -> Column:
    """Whether two lines of a leaf, given as tokens, have the same template.

    They must agree as a whole, and also in the words after the leading ones,
    which the leaf has not compared yet; numbers may differ there.
    """
    equal = F.zip_with(a, b, lambda x, y: x == y)
    words = F.zip_with(a, b, lambda x, y: F.when(~(x.rlike("[0-9]") & y.rlike("[0-9]")), x == y))
    words = F.filter(F.slice(words, DEPTH + 1, 1 << 30), lambda x: x.isNotNull())

    def enough(found: Column) -> Column:
        return F.size(F.filter(found, lambda x: x)) >= AGREEMENT * F.size(found)

    return enough(equal) & enough(words)


def _fitting_templates(distinct: DataFrame) -> DataFrame:
    """``(line_id, template)``: the templates that each line fits, named by their most used line."""
    tokens = distinct.select("line_id", F.split("line", " ").alias("tokens"))
    rest = F.transform(F.slice(F.split("line", " "), DEPTH + 1, 1 << 30), lambda x: F.when(x.rlike("[0-9]"), VARIABLE).otherwise(x))
    keyed = distinct.select("line_id", "uses", "leaf", rest.alias("rest")).where(F.size("rest") > 0)
    keyed = keyed.select("line_id", "uses", F.explode(_meeting_keys(F.col("leaf"), F.col("rest"))).alias("key"))
    most_used = keyed.groupBy("key").agg(F.max(F.struct("uses", "line_id")).alias("top"), F.count("*").alias("members"))
    most_used = most_used.where("members > 1").select("key", F.col("top.line_id").alias("template"))
    pairs = keyed.join(most_used, "key").where("line_id <> template").select("line_id", "template").distinct()
    pairs = pairs.join(tokens, "line_id").join(tokens.select(F.col("line_id").alias("template"), F.col("tokens").alias("fixed")), "template")
    fitting = pairs.where(_agree(F.col("tokens"), F.col("fixed"))).select("line_id", "template")
    return fitting.union(distinct.select("line_id", "line_id"))


def recurring_lines(documents: DataFrame, min_documents: int) -> DataFrame:
    """``(doc_id, lines)``: numbers, from 0, of the lines to drop from each document that has any.

    The document with the smallest id keeps a template's lines, so that text
    which was only copied is never lost altogether.
    """
    leaves = F.array_distinct(F.transform(_word_lines(F.col("text")), _leaf))
    shared = documents.select(F.explode(leaves).alias("leaf")).where("leaf IS NOT NULL").groupBy("leaf").count()
    shared = stored(shared.where(F.col("count") >= min_documents).select("leaf"), "shared-leaves")
    lines = documents.select("doc_id", F.posexplode(F.transform(_word_lines(F.col("text")), lambda x: F.struct(x.alias("line"), _leaf(x).alias("leaf")))))
    lines = lines.select("doc_id", "pos", "col.line", "col.leaf").where("leaf IS NOT NULL")
    lines, _ = split_by_ids(lines, "leaf", shared.withColumnRenamed("leaf", "id"))
    lines = stored(lines.join(shared, "leaf").withColumn("line_id", F.xxhash64("line")), "shared-lines")

    distinct = lines.groupBy("line_id", "leaf", "line").agg(F.count("*").alias("uses"), F.min("doc_id").alias("low"))
    distinct = stored(distinct, "distinct-lines")
    fitting = stored(_fitting_templates(distinct), "fitting-templates")
    uses = fitting.join(distinct.select("line_id", "uses"), "line_id").groupBy("template").agg(F.sum("uses").alias("uses"))
    fitting = fitting.join(uses.where(F.col("uses") >= min_documents).select("template"), "template")
    holders = lines.select("line_id", "doc_id").join(fitting, "line_id").select("template", "doc_id").distinct()
    recurring = holders.groupBy("template").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)

    # a line that fits several templates belongs to the one in most documents
    owned = fitting.join(recurring, "template").groupBy("line_id").agg(F.max(F.struct("documents", "template")).alias("top"))
    owned = stored(owned.select("line_id", "top.template").join(distinct.select("line_id", "low"), "line_id"), "recurring-lines")
    keepers = owned.groupBy("template").agg(F.min("low").alias("keeper"))
    dropped = lines.select("line_id", "doc_id", "pos").join(owned.join(keepers, "template").select("line_id", "keeper"), "line_id")
    return dropped.where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_list("pos").alias("lines"))


def without_recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with boilerplate lines cut from ``text``, and their number as ``dropped_lines``.

    A line is boilerplate if its template is in ``min_documents`` or more, so that more
    documents never bring back a line.  Prose repeats by chance more often the more there
    is; give a higher number where that matters.  Lines without a letter or digit, such as
    rules and brackets, stay.

    Needs ``doc_id`` and ``text``; all other columns pass through.  Null and empty
    texts stay as they are.  Rows that repeat an id count as one document and lose
    the same lines.  Rows without an id are left alone.
    """
    found = recurring_lines(documents.where("doc_id IS NOT NULL").select("doc_id", "text"), min_documents)
    found = stored(found.select(F.col("doc_id").alias("dropped_from"), F.col("lines").alias("dropped_at")), "dropped-lines")
    affected, others = split_by_ids(documents, "doc_id", found.select(F.col("dropped_from").alias("id")))
    # the list grows with the documents, so it is sorted and merged, never sent to all executors
    joined = affected.join(found.hint("merge"), F.col("doc_id") == F.col("dropped_from"), "left")
    kept = F.filter(_lines(F.col("text")), lambda line, i: ~F.array_contains("dropped_at", i))
    text = F.when(F.col("dropped_at").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    number = F.when(F.col("dropped_at").isNull(), 0).otherwise(F.size("dropped_at"))
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "dropped_lines")]
    cut = joined.select(*rest, text.alias("text"), number.alias("dropped_lines"))
    return cut.union(others.select(*rest, "text", F.lit(0)))


def run_drop_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines whose template recurs in other documents."""
    return without_recurring_lines(read_table(spark, tables_dir, "documents"))
