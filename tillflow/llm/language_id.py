"""Language of a text from the words it uses.

A known word counts with its log frequency in each language.  An unseen word
falls back to its character n-grams, the longest known ones first.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.sources.tables import read_table

#: Labelled documents per language that a model is fitted on, on average.
SAMPLE_DOCUMENTS = 2000
#: Most frequent words, and n-grams of each length, kept per language.
VOCABULARY = 30_000
LONGEST_GRAM = 4
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 300_000


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    found = _WORD.findall(text.lower())
    if "".join(found).isalpha():
        return found
    # the pattern also takes fractions and the like for letters
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its edges marked by spaces."""
    word = f" {word} " if n > 1 else word
    return [word[i : i + n] for i in range(len(word) - n + 1)]


class LanguageModel:
    """Log frequencies, less their mean over the languages, of words (level 0) and n-grams (levels 1 to 4).

    ``levels[n]`` gives the row of a word or n-gram in ``evidence[n]``, which has a column per language.
    """

    def __init__(self, languages: list[str], levels: list[dict[str, int]], evidence: list[np.ndarray]) -> None:
        self.languages, self.levels, self.evidence = languages, levels, evidence
        self._forget()

    def _forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.seen_evidence = np.zeros((1024, len(self.languages)))

    def word(self, word: str) -> np.ndarray | None:
        """Evidence of one word for each language, or None if neither it nor any n-gram in it is known."""
        if word in self.levels[0]:
            return self.evidence[0][self.levels[0][word]]
        for n in range(LONGEST_GRAM, 0, -1):
            level = self.levels[n]
            found = [level[g] for g in grams_of(word, n) if g in level]
            if found:
                return self.evidence[n][found].mean(axis=0)
        return None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Most likely language, its probability, and whether any word or n-gram speaks for it.

        A text without letters gives ``und`` and 0.  Where nothing is known, all languages are
        as likely, and the first by name is given.
        """
        words = words_of(text or "")
        if not words or not self.languages:
            return UNKNOWN, 0.0, False
        if len(self.seen) > _CACHED_WORDS:
            self._forget()
        for word in set(words).difference(self.seen):
            row, evidence = len(self.seen) + 1, self.word(word)
            if row == len(self.seen_evidence):
                self.seen_evidence = np.concatenate((self.seen_evidence, np.zeros_like(self.seen_evidence)))
            if evidence is None:
                row = 0  # stays zero for all languages
            else:
                self.seen_evidence[row] = evidence
            self.seen[word] = row
        rows = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        total = self.seen_evidence[rows].sum(axis=0)
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum()), bool(rows.any())

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.languages, self.levels, self.evidence)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words[lang].update(words_of(text.as_py()))
        rows = []
        for lang, counts in words.items():
            rows += [(lang, 0, w, c) for w, c in counts.items()]
            for n in range(1, LONGEST_GRAM + 1):
                grams = Counter()
                for w, c in counts.items():
                    for g in grams_of(w, n):
                        grams[g] += c
                rows += [(lang, n, g, c) for g, c in grams.items()]
        yield pa.RecordBatch.from_pydict(dict(zip(("lang", "level", "gram", "uses"), map(list, zip(*rows)))) if rows else {"lang": [], "level": [], "gram": [], "uses": []}, _COUNTS)


_COUNTS = pa.schema([("lang", pa.string()), ("level", pa.int32()), ("gram", pa.string()), ("uses", pa.int64())])


def fit_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Learn a model from ``labelled(doc_id, lang, text)``.

    Reads whole texts of about ``sample_documents`` documents of each language,
    all where there are fewer, chosen by a hash of the id.  The model's size is
    bounded by ``vocabulary``.  Rows without a label or text teach nothing; with
    no rows left, the model knows no language and predicts ``und``.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    have = labelled.groupBy("lang").count()
    share = have.select("lang", (F.lit(sample_documents) / F.col("count") * 1_000_000).alias("share"))
    sample = labelled.join(F.broadcast(share), "lang").where("pmod(xxhash64(doc_id), 1000000) < share").select("lang", "text")
    counts = sample.mapInArrow(_count, "lang string, level int, gram string, uses long").groupBy("lang", "level", "gram").agg(F.sum("uses").alias("uses"))
    order = Window.partitionBy("lang", "level").orderBy(F.desc("uses"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= vocabulary)
    rows = top.select("lang", "level", "gram", "uses").toArrow().to_pylist()

    languages = sorted({r["lang"] for r in rows})
    place = {lang: i for i, lang in enumerate(languages)}
    levels: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
    for r in rows:
        level = levels[r["level"]]
        level.setdefault(r["gram"], len(level))
    evidence = [np.zeros((len(level), len(languages))) for level in levels]
    for r in rows:
        evidence[r["level"]][levels[r["level"]][r["gram"]], place[r["lang"]]] = r["uses"]
    for n, uses in enumerate(evidence):
        if len(uses):
            chance = np.log((uses + 0.5) / (uses.sum(axis=0) + 1))
            evidence[n] = chance - chance.mean(axis=1, keepdims=True)
    return LanguageModel(languages, levels, evidence)


def predicted_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``struct<lang, score, known>`` for a text column.

    A null text and one without letters give ``und`` with score 0; every other text, of
    any length, gives a language of the model.  ``known`` is false if the model knows no
    word or n-gram of the text.  A model without languages always gives ``und``.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, known boolean")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        columns = zip(*found) if found else ((), (), ())
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "score", "known"])

    return predict(text)


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out to measure accuracy."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    )
    model = fit_languages(documents.where("NOT held_out"))
    found = documents.select("doc_id", "held_out", predicted_language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
