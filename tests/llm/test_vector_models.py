from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillflow.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    """A folder with uneven, correlated and repeated vectors beside ones that can't be used; and the usable ones."""
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(900, 16)) @ rng.normal(size=(16, 16)) * 0.1 + 0.3).astype(np.float32)
    vectors[300:600] = vectors[300]
    rows = [(i, v.tolist(), None if i % 9 == 0 else i % 4, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [float("nan")] * 16, [None, *[0.5] * 15], [float("-inf")] * 16]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows + [(9000 + i, v, 1, None) for i, v in enumerate(odd)], SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder, vectors


@pytest.fixture(scope="module")
def no_embeddings(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-vectors"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_whitened_vectors_equal_an_eigendecomposition(spark, embeddings, no_embeddings):
    folder, vectors = embeddings
    numbers = np.floor(1024 * vectors.astype(float)) + 100_000
    apart = numbers - numbers.mean(axis=0)
    values, turned = np.linalg.eigh(apart.T @ apart / len(apart))
    want = apart @ turned[:, ::-1] / np.sqrt(values[::-1])
    exact = [sum((len(numbers) * int(x) - int(s)) ** 2 for x, s in zip(row, numbers.sum(axis=0))) for row in numbers[:20]]
    found = whitening.run_whitened_embeddings(spark, folder).collect()
    got = np.zeros((900, 8))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 900 and r["identity_error"] < 1e-9
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12
        assert r["vec_id"] >= 20 or r["deviation"] == exact[r["vec_id"]]
    assert len(found) == 900 * 8
    assert np.allclose(got * np.sign((got * want[:, :8]).sum(axis=0)), want[:, :8], atol=1e-8)
    assert whitening.run_whitened_embeddings(spark, no_embeddings).count() == 0


def test_whitening_has_no_components_without_variance(spark):
    rows = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1.0, 4.0, 7.0],), ([1.0, 3.0, 5.0],)], "v array<double>")
    fit = whitening.fit_whitening(rows, "v", 3)
    assert fit.components.shape == (1, 3)
    assert np.allclose(np.abs(fit.components[0]), np.array([0, 1, 2]) / 5**0.5)
    assert len(whitening.fit_whitening(rows.limit(1), "v", 3).components) == 0


def test_factor_and_rotations():
    rng = np.random.default_rng(2)
    for size, rank in ((1, 1), (7, 7), (12, 5), (3, 0)):
        root = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-3, 4, rank)
        factor = whitening.pivoted_cholesky(root @ root.T)
        assert factor.shape[0] == size and factor.shape[1] == rank
        turned = whitening.orthogonal_columns(factor)
        assert np.allclose(turned @ turned.T, root @ root.T)
        products = turned.T @ turned
        assert np.allclose(products, np.diag(products.diagonal()), atol=1e-9 * np.abs(products).max(initial=1))


def test_nearest_entries_equal_brute_force():
    rng = np.random.default_rng(1)
    for width, spread, offset in ((1, 50, 0), (3, 4, 0), (16, 600, 0), (5, 3, 1 << 26)):
        parts = np.unique(rng.integers(-spread, spread, (1500, width)), axis=0) + offset
        entries = rng.integers(-spread, spread, (40, width)) + offset
        entries[20:] = entries[:20]  # ties
        code, distance = vector_codes.nearest_entries(parts, entries)
        plain = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert code.tolist() == plain.argmin(axis=1).tolist()
        assert distance.tolist() == plain.min(axis=1).tolist()


def test_codes_equal_plain_rounds(spark, embeddings, no_embeddings):
    folder, vectors = embeddings
    numbers = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    codes, error, books = np.zeros((900, 4), int), np.zeros(900, int), []
    for i in range(4):
        parts = numbers[:, 4 * i : 4 * i + 4]
        book = parts[:256].copy()
        for last in (False, False, False, False, True):
            apart = ((parts[:, None] - book) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if not last:
                for entry in set(nearest.tolist()):
                    mine = parts[nearest == entry]
                    book[entry] = mine.sum(axis=0) // len(mine)
        codes[:, i], error, books = nearest, error + apart.min(axis=1), [*books, book]
    digest = hashlib.sha256(",".join(str(x) for x in np.array(books).ravel()).encode()).hexdigest()
    labels = defaultdict(int)
    for i in range(900):
        labels[None if i % 9 == 0 else i % 4] += int(error[i])
    found = vector_codes.run_coded_embeddings(spark, folder).collect()
    want = Counter((i, bytes(codes[i].tolist()).hex(), int(error[i]), labels[None if i % 9 == 0 else i % 4], digest) for i in range(900))
    assert Counter(map(tuple, found)) == want
    assert vector_codes.run_coded_embeddings(spark, no_embeddings).count() == 0
