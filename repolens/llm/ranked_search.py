"""The best documents for many queries at once, ranked by the weight of the terms they share.

Documents lie in index segments that one task can hold, in order of their ids. A segment has one
posting list per term that the queries use, and over each list a sparse table which tells the posting
of greatest impact within any stretch of documents. The sum of these greatest impacts bounds the score
of every document in a stretch. Search always opens the stretch with the highest bound: it scores the
document of greatest impact there and splits the stretch at it. When no bound is left above the k-th
best score, all other documents are ruled out without having been scored.

A term is a longest run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from repolens.llm import words as W
from repolens.llm.shared import saved
from repolens.llm.vectors import blocks

SEGMENT_DOCS = 1 << 16
SEGMENT_POSTINGS = 1 << 20
QUERY_BLOCK = 1 << 13
WIDTH = 64  # stretches opened at once
LENGTH_SHARE = 50  # percent of a document's relative length that counts against its terms
SATURATION = 20  # how slowly repeats of a term add to its impact
_SEPARATORS = bytes(32 if not chr(b).isalnum() else b for b in range(128)) + bytes(range(128, 256))


def _terms(column: pa.Array | pa.ChunkedArray) -> Iterator[W.Words]:
    """The terms of a text column, block by block: separators are turned into spaces first."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    offsets, data = column.buffers()[1:]
    if data is not None:
        column = pa.LargeStringArray.from_buffers(len(column), offsets, pa.py_buffer(data.to_pybytes().translate(_SEPARATORS)), offset=column.offset)
    for _, texts in W.blocks(column):
        yield W.split(texts, lower=True)


class Queries(NamedTuple):
    """Queries with their terms as numbers of the sorted ``vocabulary`` of hashes."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Queries:
        ids, hashes = table["id"].combine_chunks(), []
        for found in _terms(table["text"]):
            hashes += [np.unique(found.hashes[a:b]) for a, b in zip(found.rows[:-1], found.rows[1:], strict=True)]
        vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        return cls(ids, vocabulary, [np.searchsorted(vocabulary, x) for x in hashes])


class Statistics(NamedTuple):
    """Documents with a term, terms with repeats, and the weight of every term of the vocabulary."""

    docs: int
    length: int
    weights: np.ndarray


def index(docs: DataFrame, queries: Queries) -> DataFrame:
    """Index segments of (id, text): one row each, with postings sorted by term and then by document."""
    sent = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)
    names = ["ids", "lengths", "terms", "counts", "docs", "repeats"]

    def segment(ids: list, lengths: list, found: list) -> pa.RecordBatch:
        ids = pa.chunked_array(ids).combine_chunks()
        order = np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        term, doc, repeats = np.concatenate(found, axis=1)
        doc = place[doc]
        by = np.lexsort((doc, term))
        terms, counts = np.unique(term, return_counts=True)
        columns = [ids.take(pa.array(order)), np.concatenate(lengths)[order], terms, counts, doc[by].astype(np.int32), repeats[by]]
        return pa.RecordBatch.from_arrays([pa.array([x.to_pylist() if isinstance(x, pa.Array) else x], type=pa.list_(pa.array(x).type)) for x in columns], names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, size = sent.value, len(sent.value)
        ids, lengths, found, docs, postings = [], [], [], 0, 0
        for batch in batches:
            ids.append(batch.column(0))
            for words in _terms(batch.column(1)):
                term = np.searchsorted(vocabulary, words.hashes)
                hit = np.flatnonzero(vocabulary[np.minimum(term, size - 1)] == words.hashes) if size else np.zeros(0, np.int64)
                doc = np.searchsorted(words.rows, hit, "right") - 1
                key, repeats = np.unique(doc * size + term[hit], return_counts=True)
                lengths.append(np.diff(words.rows))
                found.append(np.stack([key % max(size, 1), docs + key // max(size, 1), repeats]))
                docs, postings = docs + len(words.rows) - 1, postings + len(key)
            if docs >= SEGMENT_DOCS or postings >= SEGMENT_POSTINGS:
                yield segment(ids, lengths, found)
                ids, lengths, found, docs, postings = [], [], [], 0, 0
        if docs:
            yield segment(ids, lengths, found)

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"ids array<{kind}>, lengths array<bigint>, terms array<bigint>, counts array<bigint>, docs array<int>, repeats array<bigint>"
    return docs.select("id", "text").mapInArrow(build, schema)


def statistics(segments: DataFrame, queries: Queries) -> Statistics:
    """Counts over all segments, and from them the weight of each term."""
    size = F.col("lengths")
    add = lambda column: F.aggregate(column, F.lit(0).cast("bigint"), lambda total, x: total + x)
    docs, length = segments.agg(F.sum(F.size(F.filter(size, lambda n: n > 0))), F.sum(add(size))).first()
    counts = segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).groupBy("x.terms").agg(F.sum("x.counts")).collect()
    held = np.zeros(len(queries.vocabulary), np.int64)
    for term, count in counts:
        held[term] = count
    weights = np.floor(1000 * np.log((2 * (docs or 0) + 2) / (2 * held + 1))).astype(np.int64)
    return Statistics(docs or 0, length or 0, weights)


class Segment:
    """One index segment with the impact of every posting and sparse tables over its lists."""

    def __init__(self, row: dict, facts: Statistics):
        self.ids, self.doc = row["ids"], row["docs"].astype(np.int64)
        ends = np.cumsum(row["counts"])
        self.lists = dict(zip(row["terms"].tolist(), zip((ends - row["counts"]).tolist(), ends.tolist(), strict=True), strict=True))
        term = np.repeat(row["terms"], row["counts"])
        relative = LENGTH_SHARE * row["lengths"].astype(object) * facts.docs // max(facts.length, 1)  # beyond 64 bits for long texts
        length = (100 - LENGTH_SHARE + relative).astype(np.int64)[self.doc]
        self.impact = facts.weights[term] * (1000000000 * row["repeats"] // (1000 * row["repeats"] + SATURATION * length))
        self.key = term * len(self.ids) + self.doc
        self.best = [np.arange(len(self.doc), dtype=np.int32)]
        step = 1
        while 2 * step <= row["counts"].max(initial=0):
            last = self.best[-1]
            left, right = last[:-step], last[step:]
            self.best.append(np.where(self.impact[left] >= self.impact[right], left, right))
            step *= 2
        width = len(self.doc)
        self.best = np.stack([np.pad(x, (0, width - len(x))) for x in self.best])

    def bounds(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For stretches (rows) of several lists (columns): the bound of the score, the document of greatest impact."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        left = self.best[level, np.minimum(start, len(self.doc) - 1)]
        right = self.best[level, np.maximum(end - (1 << level), 0)]
        place = np.where(self.impact[left] >= self.impact[right], left, right)
        impact = np.where(size > 0, self.impact[place], 0)
        top = impact.argmax(1)
        return impact.sum(1), self.doc[place[np.arange(len(top)), top]]

    def search(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (places in ``ids``) and scores of the ``k`` best with a score above 0; of equal scores, the first."""
        lists = [(t, *self.lists[t]) for t in terms.tolist() if t in self.lists]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not lists:
            return docs, scores
        term, start, end = np.array(lists).T
        first, start, end = np.zeros(1, np.int64), start[None], end[None]
        bound, split = self.bounds(start, end)
        least, last = 0, -1  # score and document that others have to beat
        while len(bound):
            order = np.argsort(-bound, kind="stable")
            now, later = order[:WIDTH], order[WIDTH:]
            doc, a, b = split[now], start[now], end[now]
            at = np.searchsorted(self.key, term * len(self.ids) + doc[:, None])
            hit = (at < b) & (self.doc[np.minimum(at, len(self.doc) - 1)] == doc[:, None])
            scores = np.append(scores, np.where(hit, self.impact[np.minimum(at, len(self.doc) - 1)], 0).sum(1))
            docs = np.append(docs, doc)
            best = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[best], scores[best]
            if len(docs) == k:
                least, last = scores[-1], docs[-1]
            a, b = np.concatenate([a, at + hit]), np.concatenate([at, b])
            opened = np.concatenate([first[now], doc + 1])
            inner, middle = self.bounds(a, b)
            first, start, end = (np.concatenate([x[later], y]) for x, y in ((first, opened), (start, a), (end, b)))
            bound, split = np.concatenate([bound[later], inner]), np.concatenate([split[later], middle])
            open_ = (bound > least) | ((bound == least) & (first < last))
            first, start, end, bound, split = (x[open_] for x in (first, start, end, bound, split))
        kept = scores > 0
        return docs[kept], scores[kept]


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """(query, rank, id, score): the ``k`` documents with the highest score above 0 for each query, best first.

    A score sums, over the query's distinct terms, the term's weight times its impact: the weight falls
    with the number of documents that hold the term, the impact rises with its repeats in the document
    and falls with the document's length. All counts cover all documents, and all arithmetic is on whole
    numbers. Equal scores are ranked by id. Null texts have no terms. Every input row counts as a
    document or a query of its own; rows without an id take no part.

    Queries are taken in blocks of bounded size; each block indexes the terms that its queries use.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    queries = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).filter("id is not null")
    kind, query_kind = (x.schema["id"].dataType.simpleString() for x in (docs, queries))
    names = ["query", "row", "id", "score"]
    found = docs.sparkSession.createDataFrame([], f"query {query_kind}, row bigint, id {kind}, score bigint")
    first = 0
    for block in blocks(queries, QUERY_BLOCK):
        asked = Queries.of(block)
        segments = saved(index(docs, asked))
        sent = docs.sparkSession.sparkContext.broadcast((asked, statistics(segments, asked), first))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked, facts, first = sent.value
            for batch in batches:
                for at in range(len(batch)):
                    row = {name: column[at].values for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                    segment = Segment({name: x if name == "ids" else x.to_numpy() for name, x in row.items()}, facts)
                    for number, terms in enumerate(asked.terms):
                        places, scores = segment.search(terms, k)
                        query = asked.ids.take(pa.array([number] * len(places), pa.int64()))
                        rows = pa.array(np.full(len(places), first + number))
                        yield pa.RecordBatch.from_arrays([query, rows, segment.ids.take(pa.array(places)), pa.array(scores)], names)

        found = found.union(segments.mapInArrow(scan, found.schema))
        first += len(asked.terms)
    best = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query", "rank", "id", "score")
