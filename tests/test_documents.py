from __future__ import annotations

from pyspark.sql.types import StructType

from tillflow.plans.books import read_book_files
from tillflow.sources.documents import damaged_documents, parse_documents


def test_loose_documents_are_read_and_damaged_ones_kept_aside(spark, tmp_path):
    # made-up book documents, some of them damaged on purpose
    (tmp_path / "a.json").write_text(
        "[\n{book_id: 1, author: 'Ann O\\'Hara', title: 'A \"b\", \\\\c', published: 1999, reviews: [{name: 'x, }]', stars: 4}, null, {name: null}]},\n"
        "{book_id: 2, title: 'cut o\n{book_id: 3, reviews: []}\n]\n"
    )
    (tmp_path / "b.json").write_text(
        '{"book_id": 4, "author": "Ünï", "title": " x ", "reviews": null},\n\n{"book_id": 5}, {"book_id": 6}\n{"book_id": 7, "reviews": [{"name": "y"}]\n'
        '{"book_id": "eight"}\n[{"book_id": 9}]\ntext\n{"book_id": 10} more\nnull\n'
    )
    out = str(tmp_path / "out")
    found = {r["book_id"]: tuple(r)[1:] for r in read_book_files(spark, str(tmp_path / "*.json"), out).collect()}
    assert found == {
        1: ("Ann O'Hara", 'A "b", \\c', 1999, [("x, }]", 4), None, (None, None)]),
        3: (None, None, None, []),
        4: ("Ünï", " x ", None, None),
        9: (None, None, None, None),
    }
    damaged = damaged_documents(spark, out).collect()
    assert sorted((r["file"][-6:], r["text"][:16]) for r in damaged) == [
        ("a.json", "{book_id: 2, tit"), ("b.json", "null"), ("b.json", "text"), ("b.json", '{"book_id": "eig'),
        ("b.json", '{"book_id": 10} '), ("b.json", '{"book_id": 5}, '), ("b.json", '{"book_id": 7, "'),
    ]
    assert {r["reason"] for r in damaged} == {"not a whole document", "a value has another type", "not a document"}


def test_no_documents(spark, tmp_path):
    (tmp_path / "empty.json").write_text("[\n]\n\n")
    assert parse_documents(spark, str(tmp_path), StructType().add("a", "long")).count() == 0
