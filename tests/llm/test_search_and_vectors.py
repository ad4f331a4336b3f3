"""Ranked search, whitening and nearest vectors against plain versions, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.llm import jobs, near_vectors, ranked_search, vectors, whitening
from tests.llm.texts import documents, odd_texts

VECTORS = "vec_id long, embedding array<float>, id string, vector int, rank int, distance int"


def embeddings(spark, values, first_id=0):
    """Vectors numbered from ``first_id``, with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, v, "x", 1, 2, 3) for i, v in enumerate(values, first_id)], VECTORS).repartition(3)


def odd_vectors(n=900, size=12, seed=3):
    """Made-up vectors in clusters, with copies, ties and every kind of row that can't be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, size))
    rows = (centres[rng.integers(0, 9, n)] + rng.normal(scale=0.3, size=(n, size))).astype(np.float32).tolist()
    rows[100:140] = [rows[100]] * 40
    rows[200], rows[201], rows[202], rows[203] = None, [0.0] * size, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]]
    rows[300], rows[204], rows[205] = None, [float("inf"), *rows[0][1:]], rows[0][:5]
    return rows


def plain_search(texts, items, k):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(upper))
    found = [Counter(terms(text)) for text in texts]
    held, length = Counter(t for x in found for t in x), [sum(x.values()) for x in found]
    docs, total = sum(n > 0 for n in length), sum(length)
    out = []
    for item, text in enumerate(items):
        weights = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * held[t] + 1))) for t in set(terms(text))}
        scores = [
            (-sum(w * (10**9 * x[t] // (1000 * x[t] + 20 * (50 + 50 * n * docs // total))) for t, w in weights.items() if t in x), i)
            for i, (x, n) in enumerate(zip(found, length, strict=True))
        ]
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return out


@pytest.mark.parametrize("rows", [1 << 16, 7])
def test_search_ranks_as_a_plain_version_does(spark, monkeypatch, rows):
    monkeypatch.setattr(ranked_search, "WIDTH", 2 if rows == 7 else 64)
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "ñé", "7", "中") for b in ("ra", "Ti", "x-y", "0", "")]
    texts = odd_texts() + [" ".join(rng.choices(vocabulary, k=rng.randrange(90))) for _ in range(120)] + ["kara Kara. tied"] * 9
    items = [None, "", "—", "absent", "kara tied", "KARA kara ñéti; x", " ".join(vocabulary), "alpha delta x", "alpha delta x"]
    queries = spark.createDataFrame([(i, t, 7) for i, t in enumerate(items)], "item_id long, text string, row int")
    found = ranked_search.search(documents(spark, texts), queries, k=rows if rows == 7 else 20)
    assert sorted(map(tuple, found.collect())) == plain_search(texts, items, rows if rows == 7 else 20)


def test_search_without_documents_or_queries_finds_nothing(spark):
    docs, queries = documents(spark, ["some text"]), spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), queries).isEmpty()
    assert ranked_search.search(docs, queries.limit(0)).isEmpty()


def test_whitened_vectors_have_no_correlation_and_follow_the_covariance(spark):
    values = odd_vectors()
    rows = vectors.usable(embeddings(spark, values))
    kept = {i: v for i, v in enumerate(values) if v and len(v) == 12 and None not in v and np.isfinite(v).all()}
    model = whitening.fit(rows, 5)
    white = dict(map(tuple, whitening.whiten(rows, model).collect()))
    assert white.keys() == kept.keys() and model.n == len(kept)
    x = np.array(list(kept.values()))
    w = np.array([white[i] for i in kept])
    assert np.abs(np.cov(w.T, bias=True) - np.eye(5)).max() < 1e-12
    eigenvalues, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - x.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(eigenvalues[::-1][:5])
    assert np.abs(np.abs(plain) - np.abs(w)).max() < 1e-10
    assert np.allclose(model.variances, eigenvalues[::-1][:5], rtol=1e-12)


def test_whitening_of_equal_or_no_vectors_has_no_components(spark):
    for values in ([[1.0, 2.0]] * 5, [None, []], []):
        rows = vectors.usable(embeddings(spark, values))
        model = whitening.fit(rows)
        assert len(model.components) == 0
        assert {tuple(r["whitened"]) for r in whitening.whiten(rows, model).collect()} <= {()}


@pytest.mark.parametrize("spectrum", [[9, 5, 5, 5, 1], [7, 3 + 1e-9, 3, 1e-3, 0], [1e9, 1e9 * (1 + 1e-7), 2, 1, 1], [4, 4, 4, 4, 4]])
def test_eigenvectors_of_clustered_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    a = (turn * np.array(spectrum)) @ turn.T
    values, x = whitening.eigenvectors((a + a.T) / 2)
    assert np.allclose(values, sorted(spectrum, reverse=True), rtol=1e-13, atol=1e-13 * max(spectrum))
    assert np.abs(x.T @ x - np.eye(5)).max() < 1e-14
    assert np.abs(a @ x - x * values).max() < 1e-14 * max(spectrum)


def test_whitened_query_states_exact_deviations(spark, tmp_path):
    values = odd_vectors(320)
    embeddings(spark, values).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    whole = {i: [math.floor(1024 * c) + 100000 for c in v] for i, v in enumerate(values) if v and len(v) == 12 and None not in v and np.isfinite(v).all()}
    n, sums = len(whole), [sum(x) for x in zip(*whole.values(), strict=True)]
    assert len(rows) == 8 * n and {r["component"] for r in rows} == set(range(1, 9))
    assert all(r["n"] == n and r["identity_error"] < 1e-9 for r in rows)
    assert all(r["deviation"] == sum((n * c - s) ** 2 for c, s in zip(whole[r["vec_id"]], sums, strict=True)) for r in rows)


def test_nearest_vectors_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SEGMENT_ROWS", 400)
    monkeypatch.setattr(near_vectors, "LEAST_ROWS", 100)
    monkeypatch.setattr(near_vectors, "QUERY_BLOCK", 40)
    values = odd_vectors(1500)
    usable = {i: np.array(v) for i, v in enumerate(values) if v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)}
    found = near_vectors.search(embeddings(spark, values), F.col("id") % 10 == 0, k=10).collect()
    asked = {i for i in usable if i % 10 == 0}
    assert {r["query"] for r in found} == asked and len(found) == 10 * len(asked)
    hits = 0
    for query in asked:
        plain = sorted((np.sqrt(((v - usable[query]) ** 2).sum()), i) for i, v in usable.items() if i != query)[:10]
        mine = sorted((r for r in found if r["query"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(math.isclose(r["distance"], np.linalg.norm(usable[r["id"]] - usable[query]), abs_tol=1e-12) for r in mine)
        assert [(r["distance"], r["id"]) for r in mine] == sorted((r["distance"], r["id"]) for r in mine)
        hits += len({i for _, i in plain} & {r["id"] for r in mine})
    assert hits >= 0.95 * 10 * len(asked)


def test_few_repeated_or_no_vectors(spark):
    rows = embeddings(spark, [[1.0, 0.0], [0.0, 2.0], [1.0, 0.0], None])
    found = near_vectors.search(rows.union(rows), F.col("id") == 0)
    assert [(r["id"], r["distance"]) for r in found.orderBy("rank").collect()] == [(2, 0.0), (1, math.sqrt(5))]
    assert near_vectors.search(rows.limit(0), F.col("id") == 0).isEmpty()
    assert near_vectors.search(rows.filter("vec_id = 0"), F.col("id") == 0).isEmpty()
