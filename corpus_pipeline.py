"""Prepare a document table for training: five stages, each on all that the one before kept.

``STAGES`` lists them as (name, function); a function takes the session, the
documents so far and the folder of tables.  :func:`run` applies them in turn and
writes each result to the shared checkpoint folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import jaccard_join, language_id, line_templates, packing, source_mix
from tillflow.llm.membership import split_by_ids
from tillflow.llm.stored import stored
from tillflow.sources.tables import read_table


def _folded(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the whole row as ``row``, so that added columns can't meet others of the same name."""
    return documents.select(*columns, F.struct("*").alias("row"))


def known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Label documents that have no language yet, and drop those in no known one.

    These are null texts, texts without letters and those in which no word or part of a
    word is known.  If no document at all has a label, nothing can be learned and all
    are kept as they are.  Repeated rows are judged alike; other columns pass through.
    """
    model = language_id.fit_languages(documents)
    if not model.languages:
        return documents
    language = language_id.predicted_language(spark, model, F.col("row.text"))
    # behind a generator, the filter doesn't predict a second time
    found = _folded(documents).select("row", F.explode(F.array(language)).alias("predicted")).where("predicted.known")
    columns = [F.col("row")[c].alias(c) for c in documents.columns]
    columns[documents.columns.index("lang")] = F.coalesce("row.lang", "predicted.lang").alias("lang")
    return found.select(*columns)


def no_recurring_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut boilerplate lines from the texts, and drop documents that were nothing else.

    Null and blank texts stay, and so do rows without an id.  Rows that repeat an id
    lose the same lines.  ``n_chars`` follows the text; other columns pass through.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    folded = documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    cleaned = line_templates.without_recurring_lines(folded).where("dropped_lines = 0 OR trim(text) <> ''")
    columns = {c: F.col("others")[c] for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return cleaned.select(*(columns[c].alias(c) for c in documents.columns))


def one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and all others.

    Null and blank texts and rows without an id are in no group.  Rows that repeat an
    id stay or go together; other columns pass through.
    """
    groups = jaccard_join.jaccard_components(documents.select("doc_id", "text"))
    copies = stored(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("id")).distinct(), "copies")
    suspects, others = split_by_ids(_folded(documents, "doc_id"), "doc_id", copies)
    kept = suspects.join(copies, F.col("doc_id") == F.col("id"), "left_anti").union(others)
    return kept.select("row.*")


def mixed_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources near their target weights.

    Null and blank texts have no words to take and are left out.  Rows without a source
    are one source; rows without an id are left out.  Other columns pass through.
    """
    mix = source_mix.mixed_documents(documents.select("doc_id", "source", "text"))
    copies = mix.where("size > 0").groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("copies"))
    repeated = stored(_folded(documents, "doc_id").join(copies.where("copies > 0"), "doc_id").select("row", "copies"), "repeated")
    # one round per copy; packing puts the copies of a text into different windows
    rounds = [repeated.where(F.col("copies") >= i).select("row.*") for i in range(1, source_mix.MOST_REPEATS + 1)]
    return reduce(DataFrame.union, rounds)


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return packing.packed_sequences(documents, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", known_languages),
    ("recurring lines", no_recurring_lines),
    ("near copies", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), name.replace(" ", "-"))
    return documents
