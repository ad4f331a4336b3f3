"""Passages of test items inside training documents, edited copies included.

Runs of a few words that an item shares with a document are seeds. Around its seeds the document's passage is
aligned with the item word by word (Smith-Waterman), which tolerates replaced, added and lost words. Every pair
that shares a seed is judged on its own, however many other documents hold the same words; only passages with too
few of the item's words to reach the least similarity are passed over.

Items are compared with all documents in blocks of bounded size, so documents are read once per block but never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from repolens.llm import words as W

SEED_WORDS = 5
BLOCK_ITEM_BYTES = 16 << 20
LEAST_SIMILARITY = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1


class Items(NamedTuple):
    """Test items of a block: their words, and seeds sorted by hash with item and place."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _items(rows: list) -> Items:
    ids, words, seeds, item, place = [], [], [], [], []
    column = pa.array([r["text"] for r in rows], pa.string())
    for at, texts in W.blocks(column):
        found = W.split(texts, lower=True)
        text, start, key = W.runs(found, SEED_WORDS)
        seeds.append(key)
        item.append(text + at)
        place.append(start - found.rows[text])
        words += [found.hashes[a:b] for a, b in zip(found.rows[:-1], found.rows[1:], strict=True)]
    ids = [r["item"] for r in rows]
    seeds, item, place = (np.concatenate(x) for x in (seeds, item, place))
    order = np.argsort(seeds, kind="stable")
    return Items(ids, words, seeds[order], item[order], place[order])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score as a share of the item's own, and the item's first word in the passage.

    A cell holds its score above 32 bits that tell where the item would start, so that of equal scores the first
    place counts.
    """
    one = 1 << 32
    places = np.arange(len(passage), -1, -1)
    steps = places[::-1] * (-GAP * one)
    row, best = places, 0
    for at, word in enumerate(item, 1):
        across = row[:-1] + np.where(passage == word, MATCH * one, MISMATCH * one)
        row = np.maximum(np.append(0, np.maximum(across, row[1:] + GAP * one)), places + at)
        row = np.maximum.accumulate(row + steps) - steps  # gaps in the item
        best = max(best, int(row.max()))
    return (best >> 32) / (MATCH * len(item)), len(passage) - best % one


def _best_passage(item: np.ndarray, text: np.ndarray, shifts: np.ndarray, least: float) -> tuple[float, int]:
    """Similarity and first word of the passage closest to the item; 0 if none can reach ``least``.

    Around each seed lies as much text as an alignment that reaches ``least`` can span; where such places overlap
    they are aligned as one.
    """
    slack = math.ceil(MATCH * len(item) * (1 - least) / -GAP)
    shifts = np.unique(shifts)
    cuts = np.flatnonzero(np.diff(shifts) > len(item) + 2 * slack) + 1
    best, start = 0.0, 0
    for place in np.split(shifts, cuts):
        a = max(0, int(place[0]) - slack)
        passage = text[a : int(place[-1]) + len(item) + slack]
        if np.isin(item, passage).sum() / len(item) >= least:  # no more words can match
            score, first = align(item, passage)
            if score > best:
                best, start = score, max(0, a + first)
    return best, start


def _hits(words: W.Words, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, start, key = W.runs(words, SEED_WORDS)
    at = np.searchsorted(seeds, key)
    hit = seeds[np.minimum(at, len(seeds) - 1)] == key
    return text[hit], (start - words.rows[text])[hit], key[hit]


def _ranges(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``lo[i]`` to ``hi[i]``: (i, number)."""
    which = np.repeat(np.arange(len(lo)), hi - lo)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(hi - lo) - hi, hi - lo)


def _candidates(items: Items, place: np.ndarray, key: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every item that shares a seed with a text, and per shared seed the word of the text where the item would start."""
    order = np.argsort(key, kind="stable")
    place, key = place[order], key[order]
    held = np.unique(key)
    _, seed = _ranges(np.searchsorted(items.seeds, held), np.searchsorted(items.seeds, held, "right"))
    seed = seed[np.argsort(items.item[seed], kind="stable")]
    found, first = np.unique(items.item[seed], return_index=True)
    for i, own in zip(found.tolist(), np.split(seed, first[1:]), strict=True):
        which, at = _ranges(np.searchsorted(key, items.seeds[own]), np.searchsorted(key, items.seeds[own], "right"))
        yield i, place[at] - items.place[own][which]


def _aligned(docs: DataFrame, items: Items, item_type: str, least: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    id_type = docs.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            rows, items_hit, starts, scores = [], [], [], []
            for at, texts in W.blocks(batch.column(1)):
                words = W.split(texts, lower=True)
                text, place, key = _hits(words, items.seeds)
                hit = np.unique(text)
                for t, a, b in zip(hit.tolist(), np.searchsorted(text, hit), np.searchsorted(text, hit, "right"), strict=True):
                    for i, shifts in _candidates(items, place[a:b], key[a:b]):
                        score, start = _best_passage(items.words[i], words.hashes[words.rows[t] : words.rows[t + 1]], shifts, least)
                        if score >= least:
                            rows.append(t + at)
                            items_hit.append(items.ids[i])
                            starts.append(start)
                            scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items_hit, kind), pa.array(starts, pa.int64()), pa.array(scores, pa.float64())],
                ["id", "item", "start", "similarity"],
            )

    kind = pa.string() if item_type == "string" else pa.int64()
    return docs.mapInArrow(search, f"id {id_type}, item {'string' if item_type == 'string' else 'bigint'}, start bigint, similarity double")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", least: float = LEAST_SIMILARITY,
) -> DataFrame:
    """Documents that hold a test item: ``id``, ``item``, ``start`` (word) and ``similarity``.

    One row per document row and item, for the closest passage that shares five words in a row with the item, if its
    alignment reaches ``least`` of the item's own score. Words are compared with A-Z in lower case. Null and empty texts match nothing, and
    items of fewer than five words have no seeds.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.filter(F.length(item_text_col) > 0).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_ITEM_BYTES) or 1
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        own = _items(rows) if rows else None
        if own is not None and len(own.seeds):
            found.append(_aligned(docs, own, items.schema["item"].dataType.simpleString(), least))
    if not found:
        item = F.lit(None).cast(items.schema["item"].dataType)
        return docs.limit(0).select("id", item.alias("item"), F.lit(0).cast("long").alias("start"), F.lit(0.0).alias("similarity"))
    return reduce(DataFrame.union, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no test item; columns unchanged. Rows without an id stay."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col("id").alias("leak id")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["leak id"], "left_anti")
