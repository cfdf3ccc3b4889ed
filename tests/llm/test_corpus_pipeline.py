from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tillflow.llm import jaccard_join, line_templates, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, copies string, predicted int, dropped_at int, row string, others int, size int"
EXTRA = (1, "x", 2, 3, "y", 4, 5)


def _table(spark, rows):
    """``(doc_id, text, lang, source)`` as documents with columns whose names the stages use themselves."""
    return spark.createDataFrame([(*r, len(r[1] or ""), *EXTRA) for r in rows], SCHEMA)


def _prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choices(["kalo", "lomi", "ka", "lo", "miko", "loka", "tami", "noki", "sela", "ruma", "pilo", "deka"], k=words))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"{_prose(i, 60)}\n  Posted on page {i} of the old forum", "aa", f"s{i % 3}") for i in range(20)]
    rows += [(20, rows[3][1], None, None), (21, None, "aa", "s1"), (22, "", "aa", "s1"), (23, " \n", "aa", None), (24, "жук 12", None, "s0"), (25, "%", None, "s2")]
    rows += [(26, _prose(26, 30), None, "s0")] * 2 + [(None, _prose(27, 20), "aa", "s0")]
    return _table(spark, rows)


def _apply(spark, stage, documents):
    found = stage(spark, documents, "")
    assert found.schema.names == documents.schema.names
    rows = found.collect()
    assert all(tuple(r)[5:] == EXTRA for r in rows)
    assert stage(spark, documents.limit(0), "").count() == 0
    return sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"]))


def test_languages_are_filled_in_and_unknown_texts_dropped(spark, documents):
    found = _apply(spark, corpus_pipeline.known_languages, documents)
    assert [r["doc_id"] for r in found] == [*range(21), 26, 26, None]
    assert {r["lang"] for r in found} == {"aa"}
    unlabelled = documents.withColumn("lang", documents.lang.substr(9, 1)).where("lang IS NULL")
    assert corpus_pipeline.known_languages(spark, unlabelled, "").count() == unlabelled.count()


def test_recurring_lines_are_cut(spark, documents):
    found = _apply(spark, corpus_pipeline.no_recurring_lines, documents)
    assert len(found) == documents.count()
    for r in found:
        assert r["n_chars"] == (None if r["text"] is None else len(r["text"]))
        assert ("Posted" in (r["text"] or "")) == (r["doc_id"] == 0)
    only_boilerplate = _table(spark, [(i, "Posted in the old forum", "aa", "s") for i in range(line_templates.MIN_DOCUMENTS)])
    assert [r["doc_id"] for r in corpus_pipeline.no_recurring_lines(spark, only_boilerplate, "").collect()] == [0]


def test_one_document_of_each_group_stays(spark, documents):
    found = _apply(spark, corpus_pipeline.one_of_each_group, documents)
    assert [r["doc_id"] for r in found] == [*range(20), *range(21, 26), 26, 26, None]


def test_sources_are_mixed_in_whole_documents(spark, documents):
    given = {(r["doc_id"], r["text"]) for r in documents.collect()}
    found = _apply(spark, corpus_pipeline.mixed_sources, documents)
    assert {(r["doc_id"], r["text"]) for r in found} <= given
    assert all((r["text"] or "").strip() for r in found)
    assert max(sum(r["doc_id"] == i for r in found) for i in range(20)) <= source_mix.MOST_REPEATS


def test_all_stages_in_turn(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and {r["doc_id"] for r in found} <= set(range(27))
    assert sum(r["length"] for r in found if r["start"] == 0) <= sum(r["doc_tokens"] for r in found if r["start"] == 0)
    assert jaccard_join.jaccard_components(documents).count() == documents.count()
