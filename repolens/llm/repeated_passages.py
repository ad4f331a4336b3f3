"""Passages of many words that an earlier document already holds are removed.

The corpus is seen as one set of suffixes, each starting at a word, and a repeated passage is a node
of their suffix tree at a depth of ``window`` words or more. The tree is never held whole. Suffixes
are first grouped by a prefix of half a window, at sampled positions: every window contains the
smallest of its half-window hashes, and equal windows agree on it. Groups with one document end
there. Only suffixes below repeated prefixes go on to the full depth, where each node keeps just its
smallest document id, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F

from repolens.llm import words as W

WINDOW = 50


def _windows(texts: pa.Array, window: int) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and for every window its text, first word, hash and sampled prefix hash."""
    words = W.split(texts)
    text, start, key = W.runs(words, window)
    half = window // 2
    of, at, short = W.runs(words, half)
    dense = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, np.uint64)
    dense[at] = short
    anchor = sliding_window_view(dense, window - half + 1).min(1)[start] if len(start) else key
    return words, text, start, key, anchor


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per input row: ``id``, ``text`` of the kept words, ``n_words``, ``n_removed``.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a smaller
    id; runs are judged on the input. Kept words are joined by one space. Null texts have no words.
    Rows that repeat an id are one document; rows without an id lose nothing and count for none.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.blocks(batch.column(1)):
                _, text, _, _, anchor = _windows(texts, window)
                new = np.ones(len(text), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[new] + at)), pa.array(anchor[new].view(np.int64))], ["id", "prefix"]
                )

    found = docs.filter("id is not null").mapInArrow(prefixes, f"id {kind}, prefix bigint")
    shared = found.groupBy("prefix").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    open_groups = found.join(shared, "prefix").groupBy("id").agg(F.collect_set("prefix").alias("prefixes"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.blocks(batch.column(1)):
                words, text, start, key, anchor = _windows(texts, window)
                edges = np.searchsorted(text, np.arange(len(texts) + 1))
                go_on = np.zeros(len(text), bool)
                for i, keys in enumerate(batch.column(2).slice(at, len(texts))):
                    if keys.is_valid:
                        a, b = edges[i : i + 2]
                        go_on[a:b] = np.isin(anchor[a:b].view(np.int64), keys.values.to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text[go_on] + at)),
                        pa.array(key[go_on].view(np.int64)),
                        pa.array((start - words.rows[text])[go_on].astype(np.int32)),
                    ],
                    ["id", "key", "start"],
                )

    # Both joins with the texts are outer joins on the id, so that the texts are shuffled once.
    deep = docs.join(open_groups, "id", "left").mapInArrow(suffixes, f"id {kind}, key bigint, start int")
    nodes = deep.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    later = deep.join(nodes, "key").filter("id > first").groupBy("id").agg(F.collect_set("start").alias("starts"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.blocks(batch.column(1)):
                words, out, removed = W.split(texts), [], np.zeros(len(texts), np.int64)
                for i, starts in enumerate(batch.column(2).slice(at, len(texts))):
                    a, b = words.rows[i : i + 2]
                    keep = np.ones(b - a, bool)
                    if starts.is_valid:
                        step = np.zeros(b - a + 1, np.int64)
                        opened = np.unique(starts.values.to_numpy())
                        step[opened] += 1
                        step[opened + window] -= 1
                        keep = np.cumsum(step)[:-1] == 0
                        removed[i] = (~keep).sum()
                    out.append(W.joined(words, np.flatnonzero(keep) + a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(out, pa.string()), pa.array(np.diff(words.rows)), pa.array(removed)],
                    ["id", "text", "n_words", "n_removed"],
                )

    return docs.join(later, "id", "left").mapInArrow(rebuild, f"id {kind}, text string, n_words bigint, n_removed bigint")
