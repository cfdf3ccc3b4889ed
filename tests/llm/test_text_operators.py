from __future__ import annotations

import hashlib
import math
import os
import random
import textwrap
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import language_id, licences, line_templates, packing, source_mix
from tillflow.llm.chat_format import ChatTemplate, chat_digests, formatted_chats
from tillflow.llm.word_tokens import WordTokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_word_tokens_equal_the_tokenizer(tokenizer_file):
    texts = ["Hello, World!! don't stop.", "ÉCOLE  naïve\tİstanbul ΣΑΣ", "<|endoftext|> <|ENDOFTEXT|>", "x2y 3.14 a'b 'tis dogs'.", "é 日本語 🙂🙂", "", None, "\x1c a b c"]
    _, found = WordTokens(tokenizer_file).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert [f.tolist() for f in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_keeps_every_token_once(odd_documents, no_documents, tokenizer_file):
    pieces = packing.packed_sequences(odd_documents.where("doc_id <> 6"), tokenizer_file, window=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    by_document, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for row in odd_documents.where("doc_id <> 6").collect():
        own = sorted(by_document[row["doc_id"]], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(p["length"] for p in own[:i]) for i in range(len(own))]
        size = sum(p["length"] for p in own)
        assert size <= 256 and size & (size - 1) == 0
    assert packing.packed_sequences(no_documents, tokenizer_file).count() == 0


def test_related_documents_follow_each_other():
    topic = {0: [1, 2, 3, 4], 1: [5, 6, 7, 8]}
    documents = [np.array(topic[i % 2] + [100 + i]) for i in range(8)]
    order = list(packing.retrieval_order(documents, [5] * 8, 20, 20))
    assert sorted(order) == list(range(8)) and {i % 2 for i in order[:4]} == {0}


def test_documents_are_related_by_any_term():
    heavy, light = np.repeat(np.arange(40), 3), np.arange(40, 44)
    documents = [np.concatenate((heavy, light)), heavy, np.array([90, 91]), light]
    assert list(packing.retrieval_order(documents, [5] * 4, 20, 20))[:4] == [0, 1, 3, 2]


def test_scores_equal_plain_bm25():
    rng = np.random.default_rng(3)
    documents = [rng.zipf(1.4, n) % 300 for n in rng.integers(0, 90, 60)]
    lengths = [len(d) for d in documents]
    index = packing.ShardIndex(documents)
    for seed in range(0, 60, 7):
        expected = np.zeros(60)
        for term in set(documents[seed].tolist()):
            uses = [(d == term).sum() for d in documents]
            holders = sum(u > 0 for u in uses)
            if holders > 1:
                rarity = math.log(1 + (60 - holders + 0.5) / (holders + 0.5))
                expected += [rarity * u * 2.2 / (u + 1.2 * (0.25 + 0.75 * n / np.mean(lengths))) for u, n in zip(uses, lengths)]
        assert np.allclose(index.scores(seed, 60), expected, atol=1e-4)


def test_copies_of_a_text_go_to_different_windows():
    documents = [np.array([1, 2, 3, i // 2]) for i in range(8)]  # four texts, twice each
    order = list(packing.retrieval_order(documents, [5] * 8, 20, 20))
    assert sorted(order) == list(range(8)) and len({i // 2 for i in order[:4]}) == 4


def test_topics_spread_over_the_input_share_sequences(spark, prose, tokenizer_file):
    topics = [prose(500 + t, 12).split() for t in range(40)]
    rng = np.random.default_rng(8)
    for documents in (800, 3200):  # the share of related neighbours doesn't fall as the table grows
        rows = [(i, " ".join([*rng.choice(topics[i % 40], 40), prose(i, 40)])) for i in range(documents)]
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id")
        sequences = defaultdict(list)
        for p in packing.packed_sequences(table, tokenizer_file, window=1024).where("start = 0").collect():
            sequences[p["sequence_id"]].append(p["doc_id"] % 40)
        same = sum(a == b for s in sequences.values() for a in s for b in s) - documents
        assert same > 0.5 * (sum(len(s) ** 2 for s in sequences.values()) - documents)


def test_languages_on_held_out_text(spark, odd_documents, no_documents):
    words = {"aa": ["ka", "lo", "kalo", "lomi"], "bb": ["zer", "unt", "zerunt", "drunz"]}
    rows = [(i, lang, " ".join(np.random.default_rng(i).choice(w, 30))) for i in range(40) for lang, w in words.items()]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert model.predict("Kalo, lomi!")[0] == "aa" and model.predict("undrunt")[0] == "bb"
    for text in ("12 %", None, "½ ²"):
        assert model.predict(text) == ("und", 0.0, False)
    assert model.predict("жук") == model.predict("½жук") == ("aa", 0.5, False)
    found = odd_documents.select("doc_id", language_id.predicted_language(spark, model, F.col("text")).alias("p")).collect()
    assert {r["doc_id"] for r in found if r["p"]["lang"] == "und"} == {2, 3, 4}
    assert language_id.fit_languages(no_documents).predict("text") == ("und", 0.0, False)


def test_mix_reaches_its_targets(spark, odd_documents, no_documents):
    rows = [(i, f"s{i % 4}" if i % 5 else None, "w " * (i % 97)) for i in range(2000)]
    found = source_mix.mixed_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found) and len(found) == 2000
    taken, target = defaultdict(int), {}
    for r in found:
        source = rows[r["doc_id"]][1]
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 * source_mix.BLOCK_WORDS for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(i % 97 for i in range(2000))) < 1e-6
    assert sum(r["size"] == 0 for r in source_mix.mixed_documents(odd_documents).collect()) == 3
    assert source_mix.mixed_documents(no_documents).count() == 0


def test_highest_quotients_win():
    assert source_mix.apportion(np.array([53.0, 24.0, 23.0]), np.array([9, 9, 9]), 7).tolist() == [3, 2, 2]
    assert source_mix.source_targets(np.array([10.0, 100.0]), np.array([5.0, 1.0])).tolist() == [20.0, 145.0]


def test_templates_with_variable_fields_are_dropped(spark, prose, odd_documents, no_documents):
    own = [prose(i, 25) for i in range(12)]
    rows = [(i, f"{own[i]}\nPosted on page {i} by user{i} in the old forum", "kept") for i in range(12)]
    found = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, pos string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: rows[i][1] if i == 0 else own[i] for i in range(12)}
    assert all(r["pos"] == "kept" and r["dropped_lines"] == (r["doc_id"] > 0) for r in found)
    odd = line_templates.without_recurring_lines(odd_documents)
    assert odd.select("doc_id", "text").exceptAll(odd_documents.select("doc_id", "text")).count() == 0 and odd.count() == 10
    assert line_templates.without_recurring_lines(no_documents).count() == 0


def _without_recurring_lines(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in line_templates.without_recurring_lines(rows).orderBy("doc_id").collect()]


def test_templates_that_begin_alike_are_all_found(spark, prose):
    own = [f"Click here to {prose(i, 2)}" for i in range(40)]  # prose of the same length, more than there are copies
    recurring = ["Click here to read more", "Click here to sign up"]
    found = _without_recurring_lines(spark, [f"{own[i]}\n{recurring[i % 2]}" for i in range(20)] + own[20:])
    assert found == [f"{own[i]}\n{recurring[i]}" for i in range(2)] + own[2:]


def test_lines_that_only_begin_alike_stay(spark):
    begun = [f"This was written {more}{word}" for more in ("", "very ") for word in ("quickly.", "badly.", "often.", "early.", "late.", "well.")]
    assert _without_recurring_lines(spark, begun) == begun
    numbered = [f"Listed on page {i}" for i in range(6)]
    assert _without_recurring_lines(spark, numbered) == [numbered[0]] + [""] * 5


def test_indents_and_rules_are_no_agreement(spark):
    words = ["alpha", "bravo", "carol", "delta", "eagle", "fanny"]
    indented = [f"Title {w * 2}\n        {w}\n}}\n--- ---\n| {w} | {w[::-1]} | {w[1:]} | {w[2:]} |" for w in words]
    assert _without_recurring_lines(spark, indented) == indented


def test_cut_lines_recur_in_enough_documents(spark, prose):
    rng = random.Random(6)
    boilerplate = ["  Subscribe to our weekly   letter about gardens", "Read {} comments on this old story now", "\tif value is None: return default {}", "Menu"]
    texts = []
    for i in range(60):
        lines = [prose(100 * i + j, rng.randint(1, 9)) for j in range(4)] + [" " * rng.randint(0, 9) + rng.choice(boilerplate).format(i) for _ in range(2)]
        lines += [f"{prose(rng.randint(0, 40), 3)} {prose(i, 2)}", "}", ""]
        texts.append("\n".join(rng.sample(lines, len(lines))))
    found = _without_recurring_lines(spark, texts)

    def words(line):
        return [w for w in line.split() if any(c.isalnum() for c in w)]

    cut = 0
    for i, (before, after) in enumerate(zip(texts, found)):
        left = after.split("\n") if after else []
        gone = Counter(before.split("\n")) - Counter(left)
        for line in gone:
            own = words(line)
            alike = {j for j, other in enumerate(texts) for w in map(words, other.split("\n")) if len(w) == len(own) and sum(a == b for a, b in zip(w, own)) >= 0.7 * len(own)}
            assert own and len(alike | {i}) >= line_templates.MIN_DOCUMENTS, line
            cut += 1
    assert cut >= 90


def test_lines_recur_alike_among_few_and_many_documents(spark):
    line = "Sign up for the garden letter of this week"
    few = spark.range(5).selectExpr("id AS doc_id", f"concat('own', id, '\n{line}') AS text")
    many = few.union(spark.range(5, 15_000).selectExpr("id", "concat('own', id)"))
    for documents in (few, many):
        found = line_templates.without_recurring_lines(documents).where("dropped_lines > 0").collect()
        assert sorted((r["doc_id"], r["text"]) for r in found) == [(i, f"own{i}") for i in range(1, 5)]


def test_short_lines_recur_as_they_are(spark, prose):
    own = [f"{prose(i, 9)}\n\nRoom {i}" for i in range(6)]
    found = _without_recurring_lines(spark, [f"{text}\nAll rights reserved.\nMenu" for text in own])
    assert found == [f"{own[0]}\nAll rights reserved.\nMenu"] + own[1:]


def test_licences_in_any_spelling(spark, odd_documents, no_documents):
    mit = "The MIT Licence".replace("The ", "") + "\nCopyright (c) 2020 Someone\n" + licences.TEXTS["MIT"][1].upper().replace(",", " ,")
    rows = [(1, mit), (2, "Some text\nlicenced under the apache LICENSE version 2.0"), (3, "a licence to kill"), (4, None)]
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert {r["doc_id"]: (r["licence"], r["notices"]) for r in found} == {1: ("MIT", ["MIT"]), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, [])}
    assert licences.licence_matches(odd_documents, licences.known_licences(spark)).count() == 10
    assert licences.licence_matches(no_documents, licences.known_licences(spark)).count() == 0


def test_whole_licence_texts_are_known(spark):
    texts = {f.stem: f.read_text() for f in (Path(licences.__file__).parent / "licence_texts").iterdir()}
    assert set(texts) == {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause_regents", "GPL-2.0", "GPL-3.0", "MPL-2.0"}
    rows = [(i, f"Copyright 2020 Someone\n\n{text.upper()}") for i, text in enumerate(texts.values())]
    rows.append((7, texts["Apache-2.0"].partition("   APPENDIX")[0]))
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == dict(enumerate([*(name.partition("_")[0] for name in texts), "Apache-2.0"]))


def test_licences_are_known_at_any_width(spark):
    texts = {f.stem.partition("_")[0]: f.read_text() for f in (Path(licences.__file__).parent / "licence_texts").iterdir()}
    texts |= {name: text for name, (_, text) in licences.TEXTS.items()}
    rows = []
    for name, text in texts.items():
        paragraphs = [" ".join(p.split()) for p in text.split("\n\n")]
        rows += [(name, "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs)) for width in (30, 60, 72, 80)]
        rows.append((name, " ".join(paragraphs)))
        rows.append((name, "Copyright Jane Doe\n\n" + "\n\n".join(textwrap.fill(p, 66) for p in paragraphs)) if "Copyright (C)" not in text else rows[-1])
    found = licences.licence_matches(spark.createDataFrame(enumerate(t for _, t in rows), "doc_id long, text string"), licences.known_licences(spark))
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_chats_read_back_exactly(spark):
    # made-up turns full of control strings
    tricks = ["<|end|>", "\\<|turn|>user<|says|>", "a<", "|>\\", "<\\|end|>", "", None, "line\nbreak $1 \\1", "<<||>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricks)] + [(2, 0, "user", "q"), (2, 1, "assistant", "a"), (3, None, None, None)]
    rows = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_digests(rows).collect()}
    turns = "".join(f"{'assistant' if i % 2 else 'user'}\n{t or ''}\n" for i, t in enumerate(tricks))
    learned = "".join(t or "" for t in tricks[1::2])
    assert found[1]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest() and found[1]["loss_chars"] == len(learned)
    assert [found[i]["valid"] for i in (1, 2, 3)] == [False, True, False] and found[3]["n_turns"] == 1
    assert formatted_chats(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate(opener="<<")
