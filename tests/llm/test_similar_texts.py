"""The shingle join against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from repolens.llm import similar_texts, words as W
from repolens.llm.similar_texts import drop_similar, similar_groups
from tests.llm.texts import documents, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def expected(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and name[i] != name[j]:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if x == old else x for x in name]
    return {i: (len(s), name[i]) for i, s in enumerate(sets)}


def near_copies(seed):
    """Texts made up for the test: copies of a few base texts with a few words changed."""
    rng = random.Random(seed)
    texts = []
    for size in (6, 12, 30, 90, 250, 2051):  # copies of the longest have 2048 shingles or a few more
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(24):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(size)] = f"n{rng.randrange(900)}"
            texts.append(" ".join(copy[rng.randrange(2) :]))
    rng.shuffle(texts)
    return texts + odd_texts()


def _node(text):
    """The name of a text's set, by which hubs are put in order."""
    keys = similar_texts._sets(pa.array([text], pa.large_string()), 5)[1]
    return int(W.mix(keys ^ np.uint64(5)).sum(dtype=np.uint64).view(np.int64))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, size, percent):
    texts = near_copies(size)
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(documents(spark, texts), shingle=size, percent=percent).collect()}
    assert found == expected(texts, size, percent)


def test_one_document_of_each_group_stays(spark):
    texts = near_copies(8)
    docs = documents(spark, texts)
    docs = docs.union(docs.limit(1).selectExpr("null", *docs.columns[1:]))
    kept = drop_similar(docs)
    assert kept.schema == docs.schema
    names = {name for _, name in expected(texts, 5, 80).values()}
    assert {r["doc_id"] for r in kept.collect()} == names | {None}
    assert drop_similar(docs.limit(0)).count() == 0


def test_related_texts_that_are_not_similar_are_turned_down_early(spark, monkeypatch):
    rng, pairs = random.Random(4), []
    base = [f"w{i}" for i in range(150)]
    # Made up for the test: copies of one text, each with three changed words, so that few pairs are similar.
    texts = []
    for _ in range(120):
        changed = set(rng.sample(range(5, 145), 3))
        texts.append(" ".join(f"n{rng.randrange(10**6)}" if i in changed else word for i, word in enumerate(base)))

    def counted(df, saved=similar_texts.saved):
        stored = saved(df)
        if {"a", "b"} <= set(df.columns):
            pairs.append(stored.count())
        return stored

    monkeypatch.setattr(similar_texts, "saved", counted)
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(documents(spark, texts)).collect()}
    assert found == expected(texts, 5, 80)
    assert max(pairs) < 4 * len(texts), pairs


def test_shingles_with_the_same_holders_are_looked_at_once(spark, monkeypatch):
    # Made up for the test: pairs of texts that differ in their last word and share all early shingles.
    texts = [" ".join([f"p{pair}w{i}" for i in range(200)] + [f"end{side}"]) for pair in range(20) for side in range(2)]
    batches, sizes, name = set(), [], "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)

    def counted(df, saved=similar_texts.saved):
        batches.add(spark.conf.get(name))
        stored = saved(df)
        if "token" in df.columns:
            sizes.append(stored.count())
        return stored

    monkeypatch.setattr(similar_texts, "saved", counted)
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(documents(spark, texts)).collect()}
    assert found == expected(texts, 5, 80)
    assert max(sizes) == len(texts), sizes
    assert batches == {similar_texts.BATCH_BYTES} and spark.conf.get(name) == before


def test_an_odd_hub_does_not_keep_a_group_apart(spark, monkeypatch):
    # Made up for the test: copies of one text with a changed last word, and others with many changes in their second half.
    base, pairs = [f"w{i}" for i in range(150)], []
    texts = [" ".join([*base[:-1], f"end{i}"]) for i in range(90)]
    odd = [" ".join([*base[:75], *(f"odd{i}n{j}" for j in range(75))]) for i in range(400)]
    nodes = {text: _node(text) for text in texts + odd}
    first = min(nodes[text] for text in texts)
    texts += [text for text in odd if nodes[text] < first][:3]
    assert len(texts) > 90

    def counted(df, saved=similar_texts.saved):
        stored = saved(df)
        if {"a", "b"} <= set(df.columns):
            pairs.append(stored.count())
        return stored

    monkeypatch.setattr(similar_texts, "saved", counted)
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(documents(spark, texts)).collect()}
    assert found == expected(texts, 5, 80)
    assert max(pairs) < 3 * len(texts), pairs


def test_texts_of_very_different_length_share_no_early_shingle(spark, monkeypatch):
    # Made up for the test: each text begins like all others and is half as long again as the one before.
    sizes, texts = [], [" ".join(f"w{i}" if i < 8 else f"t{n}w{i}" for i in range(n)) for n in (20, 30, 45, 68, 102)]

    def counted(df, saved=similar_texts.saved):
        stored = saved(df)
        if "token" in df.columns:
            sizes.append(stored.count())
        return stored

    monkeypatch.setattr(similar_texts, "saved", counted)
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(documents(spark, texts)).collect()}
    assert found == expected(texts, 5, 80)
    assert max(sizes) == 0, sizes
