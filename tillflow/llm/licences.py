"""Recognise known licences by the digest of their canonical text.

Case, punctuation, copyright lines and equivalent spellings don't matter.  Whole
texts are looked up, and so is every line, which finds licence notices in
documents.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.stored import stored
from tillflow.sources.tables import read_table

#: Spellings that mean the same in licence texts.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "version": "v",
    "noncommercial": "nc",
    "creative commons": "cc",
    "attribution": "by",
    "the gnu": "gnu",
    "gnu general public license": "gnu gpl",
    "apache software license": "apache license",
    "https": "http",
}

#: Licence ids and the names by which notices refer to them.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}

#: How a notice introduces the name.
NOTICES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
    "SPDX-License-Identifier: {}",
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Whole short licence texts, with the title line they often carry; longer ones are files in ``licence_texts``.
TEXTS = {"MIT": ("MIT License", _MIT_GRANT), "ISC": ("ISC License", _ISC_GRANT)}


#: Licence texts often end here, without the appendix on how to apply them.
_END = "END OF TERMS AND CONDITIONS"


def _filed_texts() -> list[tuple[str, str]]:
    """Licence id and text of every file, with and without what such texts may carry; ``_`` and a word mark another wording."""
    found = []
    for file in (files(__package__) / "licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt").partition("_")[0], file.read_text("utf-8")
        terms = [text, text.partition(_END)[0] + _END, text.partition(_END)[0]] if _END in text else [text]
        titles = ["", *(f"{name}\n" for name in NAMES[licence])]
        found += [(licence, title + rights + part) for part in terms for title in titles for rights in ("", "All rights reserved.\n")]
    return found


#: After the word copyright: what shows that a line is part of the terms, wherever it was wrapped, and states no holder.
_NO_HOLDER = (
    "notice|holder|owner|licen[cs]|law|interest|disclaim|statement|treat|protect|like|"
    "(?:also|and|as|for|in|is|of|on|or|that|the|to|under|which)\\b"
)
_COPYRIGHT_LINE = rf"(?m)^[^\na-z]*(?:copyright\b(?![^\n\w(©\[<]*(?:$|{_NO_HOLDER}))|(?:\(c\)|©)\s*(?:copyright\b|[0-9]))[^\n]*$"


def canonical(text: Column, with_holders: bool = False) -> Column:
    """Lower-case words of a text in one spelling, without lines that state a copyright unless ``with_holders``."""
    text = F.lower(text)
    if not with_holders:
        text = F.when(text.rlike(r"copyright|\(c\)|©"), F.regexp_replace(text, _COPYRIGHT_LINE, " ")).otherwise(text)
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(text)


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of the licences and notices above."""
    rows = [(licence, notice.format(name)) for licence, names in NAMES.items() for name in (licence, *names) for notice in NOTICES]
    rows += [(licence, part) for licence, (title, text) in TEXTS.items() for part in (text, f"{title}\n{text}")]
    rows += _filed_texts()
    return spark.createDataFrame(rows, "licence string, text string")


def licence_matches(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Known licences that each document of ``documents(doc_id, text)`` is or names.

    ``known(licence, text)``.  Returns one row per input row: ``doc_id``,
    ``digest`` of the canonical text, ``licence`` if the whole text is a known one,
    and ``notices``, the sorted licences whose text is a line of the document.  If
    several licences share a canonical text, the first by name counts.

    Null and blank texts match nothing.  Rows that repeat an id share their notices.
    """
    forms = known.select("licence", F.explode(F.array(canonical(F.col("text")), canonical(F.col("text"), True))).alias("text"))
    digests = forms.where("text <> ''")
    digests = digests.groupBy(F.sha2("text", 256).alias("known_digest")).agg(F.min("licence").alias("licence"))
    digests = stored(digests, "licence-digests")  # a small file, which joins send to all tasks as long as it is small
    text = F.coalesce("text", F.lit(""))
    # a text that was wrapped anew may have its copyright statement and terms on one line
    digest, full_digest = (F.sha2(canonical(text, with_holders), 256) for with_holders in (False, True))
    whole = documents.select("doc_id", digest.alias("digest"), full_digest.alias("full_digest"))
    lines = documents.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("doc_id", F.sha2(canonical(F.col("line")), 256).alias("known_digest"))
    notices = lines.join(digests, "known_digest").groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    full = digests.select(F.col("known_digest").alias("known_full"), F.col("licence").alias("full_licence"))
    found = whole.join(digests, F.col("digest") == F.col("known_digest"), "left").join(full, F.col("full_digest") == F.col("known_full"), "left")
    found = found.select("doc_id", "digest", F.coalesce("licence", "full_licence").alias("licence"))
    nothing = F.array().cast("array<string>")
    return found.join(notices, "doc_id", "left").withColumn("notices", F.coalesce("notices", nothing))


def run_licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents are or name."""
    return licence_matches(read_table(spark, tables_dir, "documents"), known_licences(spark))
