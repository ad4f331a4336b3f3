"""Lines that several documents share are kept only in the document with the smallest id.

Two Bloom filters over all lines come first: one of keys seen once, one of keys seen again. Every
task fills its own pair, and pairs are merged block by block. Only lines that the second filter
suspects are shuffled, by a 128-bit hash, to confirm the repeat and to choose the smallest id. The
filters have a fixed size: a corpus beyond their capacity raises false suspicions, which the exact
step clears, and never misses a repeat.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from repolens.llm import words as W

FILTER_BITS = 27  # each filter has 2 ** 27 bits: 16 MB
BLOCK_BITS = 18
MERGE_WAYS = 256
MIN_CHARS = 10


class Lines(NamedTuple):
    """Lines of a block of texts; lines ``rows[i]`` to ``rows[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    keys: np.ndarray  # two hashes of the trimmed line with A-Z in lower case
    long_enough: np.ndarray


def lines_of(texts: pa.Array, min_chars: int = MIN_CHARS) -> Lines:
    """Split every text of a slice at line feeds; an empty text has one empty line."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    rows = np.concatenate([[0], np.cumsum(1 + np.diff(np.searchsorted(feeds, offsets)))])
    solid = np.flatnonzero(~W.WHITE[data])
    lo, hi = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = hi > lo
    first = np.where(some, solid[np.minimum(lo, len(solid) - 1)], starts) if len(solid) else starts
    last = np.where(some, solid[np.maximum(hi, 1) - 1] + 1, first) if len(solid) else starts
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    lower = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    keys = np.stack([W.range_hashes(table[lower], first, last) for table in W.BYTE_VALUES], 1)
    return Lines(starts, ends, rows, keys, chars[last] - chars[first] >= min_chars)


def _keys_by_text(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of the distinct long lines of every text."""
    lines = lines_of(texts, min_chars)
    text = np.repeat(np.arange(len(texts)), np.diff(lines.rows))[lines.long_enough]
    keys = lines.keys[lines.long_enough]
    order = np.lexsort((keys[:, 0], text))
    text, keys = text[order], keys[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (keys[1:, 0] != keys[:-1, 0])
    return text[new], keys[new]


def _bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two positions per key, as byte numbers and bit masks."""
    at = np.stack([keys[:, 0] >> np.uint64(64 - FILTER_BITS), keys[:, 1] >> np.uint64(64 - FILTER_BITS)])
    return (at >> np.uint64(3)).astype(np.int64), (np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)).astype(np.uint8)


def filter_holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at, mask = _bits(keys)
    return ((bits[at] & mask) != 0).all(0)


def _add(bits: np.ndarray, keys: np.ndarray) -> None:
    at, mask = _bits(keys)
    np.bitwise_or.at(bits, at.ravel(), mask.ravel())


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    once, again = np.zeros((2, (1 << BLOCK_BITS) // 8), np.uint8)
    for a, b in zip(group["once"], group["again"], strict=True):
        a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
        again |= b | (once & a)
        once |= a
    packed = [zlib.compress(x.tobytes(), 1) for x in (once, again)]
    return pd.DataFrame({"block": group["block"][:1], "way": [0], "once": packed[:1], "again": packed[1:]})


def repeat_filter(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """The filter of keys that seem to occur at least twice, as packed bits.

    ``keys_of`` gives the keys of a batch of ``rows`` in arrays of two hashes per key.
    """
    schema = "block int, way int, once binary, again binary"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros((2, (1 << FILTER_BITS) // 8), np.uint8)
        for batch in batches:
            for keys in keys_of(batch):
                keys = keys[np.argsort(keys[:, 0])]
                twin = np.zeros(len(keys), bool)
                twin[1:] = keys[1:, 0] == keys[:-1, 0]
                _add(again, keys[twin | filter_holds(once, keys)])
                _add(once, keys)
        step, way = (1 << BLOCK_BITS) // 8, TaskContext.get().partitionId() % MERGE_WAYS
        full = np.flatnonzero(once.reshape(-1, step).any(1))
        for part in np.array_split(full, max(1, len(full) // 64)):
            parts = [[zlib.compress(x[b * step : (b + 1) * step].tobytes(), 1) for b in part] for x in (once, again)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array([way] * len(part), pa.int32()), *(pa.array(x, pa.binary()) for x in parts)],
                ["block", "way", "once", "again"],
            )

    pairs = rows.mapInArrow(fill, schema)
    merged = pairs.groupBy("block", "way").applyInPandas(_merge, schema).groupBy("block").applyInPandas(_merge, schema)
    found = np.zeros((1 << (FILTER_BITS - BLOCK_BITS), (1 << BLOCK_BITS) // 8), np.uint8)
    for row in merged.select("block", "again").collect():  # at most 16 MB, whatever the corpus
        found[row["block"]] = np.frombuffer(zlib.decompress(row["again"]), np.uint8)
    return found.ravel()


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS
) -> DataFrame:
    """One row per input row: ``id``, ``text`` without repeated lines, ``n_lines``, ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower case. Keys of fewer
    than ``min_chars`` characters always stay. A null text is empty: one empty line. Rows that
    repeat an id are one document, so they lose the same lines; rows without an id lose none.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    line_keys = lambda batch: (_keys_by_text(texts, min_chars)[1] for _, texts in W.blocks(batch.column(0)))
    filter_bits = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs.filter("id is not null").select("text"), line_keys))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.blocks(batch.column(1)):
                text, keys = _keys_by_text(texts, min_chars)
                hit = filter_holds(filter_bits.value, keys)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[hit] + at)), *(pa.array(k[hit].view(np.int64)) for k in keys.T.copy())],
                    ["id", "key", "check"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    lines = docs.filter("id is not null").mapInArrow(suspected, f"id {kind}, key bigint, check bigint")
    repeats = lines.groupBy("key", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    extra = lines.join(repeats, ["key", "check"]).filter("id > first")
    drops = extra.groupBy("id").agg(F.collect_set("key").alias("drops"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.blocks(batch.column(1)):
                lines, out, dropped = lines_of(texts, min_chars), texts.to_pylist(), np.zeros(len(texts), np.int64)
                for i, keys in enumerate(batch.column(2).slice(at, len(texts))):
                    if keys.is_valid:
                        a, b = lines.rows[i : i + 2]
                        gone = lines.long_enough[a:b] & np.isin(lines.keys[a:b, 0].view(np.int64), keys.values.to_numpy())
                        dropped[i] = gone.sum()
                        out[i] = "\n".join(x for x, g in zip(out[i].split("\n"), gone, strict=True) if not g)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(out, pa.string()), pa.array(np.diff(lines.rows)), pa.array(dropped)],
                    ["id", "text", "n_lines", "n_dropped"],
                )

    return docs.join(drops, "id", "left").mapInArrow(rebuild, f"id {kind}, text string, n_lines bigint, n_dropped bigint")
