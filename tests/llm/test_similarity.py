from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillflow.llm import jaccard_join, neighbours
from tillflow.llm.components import connected_components, shared_key_links
from tillflow.llm.fingerprints import fingerprint, likeness
from tillflow.llm.text import shingle_sets


def _words(text):
    return (text or "").lower().split()


def _set(text, size):
    words = _words(text)
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def _edited(text, places):
    words = text.split()
    for i in places:
        words[i] = f"edit{i}"
    return " ".join(words)


def test_shingle_sets_have_the_right_sizes(prose):
    texts = ["", None, "a", "A b", "a b c a b c a", "x\x0by", prose(3, 300), "é É"]
    _, bounds = shingle_sets(pa.array(texts, pa.large_string()).fill_null(""), 3)
    assert np.diff(bounds).tolist() == [len(_set((t or "").replace("\x0b", " "), 3)) for t in texts]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (130, 129), (129, 130)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 131)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_join_the_ids_of_a_shared_key_alone(spark):
    near = (7 << 24) + 1  # differs from the key before in its last bits only
    rows = [(1, near - 1), (2, near), (3, -5), (4, -5), (9, -5), (9, -5), (4, 11), (3, 11), (6, 12)]
    found = shared_key_links(spark.createDataFrame(rows, "id long, key long")).collect()
    assert sorted(map(tuple, found)) == [(3, 4), (3, 9)]
    assert shared_key_links(spark.createDataFrame([], "id long, key long")).count() == 0


def test_jaccard_groups_equal_brute_force(spark, prose, monkeypatch):
    texts = {}
    for base in range(12):
        text = prose(base, 60 + 5 * base)
        for copy in range(8):
            texts[100 * base + copy] = _edited(text, [7 * copy % 50, 3 * copy % 40][: copy % 3])
    texts |= {5000: None, 5001: "", 5002: "one", 5003: "ONE", 5004: "one two"}
    root = {i: i for i in texts}
    for a in texts:
        for b in texts:
            x, y = _set(texts[a], 3), _set(texts[b], 3)
            if a < b and x and 100 * len(x & y) >= 90 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for block in (2048, 2):  # one tile, then many
        monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
        found = jaccard_join.jaccard_components(rows, 3, 90).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == root
        assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(_set(t, 3)) for i, t in texts.items()}


def test_jaccard_odd_rows(odd_documents, no_documents):
    found = sorted(map(tuple, jaccard_join.jaccard_components(odd_documents).collect()), key=str)
    assert len(found) == 10
    assert (6, 4996, 5) in found and (2, 0, 2) in found and (None, 1, None) in found
    assert jaccard_join.jaccard_components(no_documents).count() == 0


def test_fingerprints_estimate_similarity(spark, prose):
    text = prose(9, 900)
    pairs = [(text, _edited(text, range(0, 900, step))) for step in (20, 60, 300)] + [(text, prose(8, 900)), (text, text), (None, ""), ("", text), ("a b", "a b")]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    found = rows.select("i", likeness(fingerprint("a"), fingerprint("b")).alias("near")).collect()
    for r in found:
        a, b = (_set(t, 5) for t in pairs[r["i"]])
        assert abs(r["near"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.08


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0]), (9006, [float("inf")] * 16), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    index = neighbours.build_index(neighbours.usable_vectors(table, "vec_id", "embedding").where("size(vector) = 16").distinct(), 20, shard_vectors=700)
    assert index.count() > 3
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0"), 20).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 3000, 100):
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        order = [i for i in sorted(range(3000), key=lambda i: (-exact[q, i], i)) if i != q][:20]
        assert [r for r, _, _ in mine] == list(range(1, 21))
        assert all(abs(s - exact[q, i]) < 1e-9 for _, i, s in mine)
        hits += len(set(order) & {i for _, i, _ in mine})
    assert hits >= 0.95 * 20 * 30
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0), 3).count() == 0
