"""Exact copies, repeated lines and repeated passages against plain one-machine versions."""

from __future__ import annotations

import re

import pytest

from repolens.llm import exact_dedup, repeated_lines, repeated_passages
from tests.llm.texts import documents, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_copy_groups_keep_the_largest_id(spark):
    texts = odd_texts()
    found = by_id(exact_dedup.copy_groups(documents(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))


def test_dropping_copies_leaves_one_row_of_each_text_and_all_columns(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id % 5 = 0")).union(docs.limit(1).selectExpr("null", *docs.columns[1:]))
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    rows = [r for r in kept.collect() if r["doc_id"] is not None]
    assert len(rows) == len({t or "" for t in texts}) and kept.count() == len(rows) + 1


def test_repeated_lines_stay_in_the_smallest_id_only(spark):
    texts = odd_texts()
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    found = by_id(repeated_lines.drop_repeated_lines(documents(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert found[i]["text"] == "\n".join(kept)


@pytest.mark.parametrize("window", [50, 5])
def test_repeated_passages_stay_in_earlier_documents_only(spark, window):
    texts = odd_texts()
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s : s + window]), i)
    found = by_id(repeated_passages.drop_repeated_passages(documents(spark, texts), window=window))
    assert len(found) == len(texts)
    for i, w in enumerate(words):
        gone = {p for s in range(len(w) - window + 1) if first[tuple(w[s : s + window])] < i for p in range(s, s + window)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["text"] == " ".join(x for p, x in enumerate(w) if p not in gone)


@pytest.mark.parametrize(
    "operator", [exact_dedup.copy_groups, exact_dedup.drop_copies, repeated_lines.drop_repeated_lines, repeated_passages.drop_repeated_passages]
)
def test_no_rows_in_no_rows_out(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("operator", [repeated_lines.drop_repeated_lines, repeated_passages.drop_repeated_passages])
def test_repeated_ids_are_one_document_and_rows_without_id_stay_whole(spark, operator):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(7, text), (7, text), (9, text), (None, text), (None, text)], "doc_id long, text string")
    out = sorted((r["id"] or 0, r["text"] != "") for r in operator(docs).collect())
    assert out == [(0, True), (0, True), (7, True), (7, True), (9, False)]
