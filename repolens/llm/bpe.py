"""Byte-level BPE encoding and decoding in batches.

Texts are cut into pieces by the tokenizer's split pattern, and each distinct piece of a batch is merged
once. The symbols of all pieces lie in one flat array. A round looks up every neighbouring pair by
binary search over the sorted merge keys, finds the lowest rank of each piece, and merges that pair
wherever the piece has it. Rounds end when no piece has a pair left to merge.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from repolens.llm import words as W

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPLIT_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
CACHED_PIECES = 800_000
NONE = np.iinfo(np.int64).max


def _byte_of_character() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def split(text: str) -> list[str]:
    """The pieces of a text within which merges happen."""
    return (SPLIT_ASCII if text.isascii() else SPLIT).findall(text)


class _Numbers(dict[str, int]):
    """Numbers pieces as they are first asked for and lists the new ones."""

    def __init__(self) -> None:
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.fresh.append(piece)
        number = self[piece] = len(self)
        return number


class Tokenizer:
    """A vocabulary with its merges, read from a tokenizer file in JSON."""

    def __init__(self, text: str):
        config = json.loads(text)
        vocabulary, byte = config["model"]["vocab"], _byte_of_character()
        self.special = {x["content"]: x["id"] for x in config["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.bytes: list[bytes] = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if token in self.special else bytes(byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.first = np.zeros(256, np.int64)
        for c, b in byte.items():
            self.first[b] = vocabulary[c]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in config["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.forget()

    def rank_of(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge ranks of the pairs that start at the given positions, NONE where there is no merge."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[found] == key) & (piece[at] == piece[after]) & (after > at), self.ranks[found], NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and where each piece starts and ends in it."""
        symbols = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece = np.repeat(np.arange(len(pieces)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = self.rank_of(symbols, piece, np.arange(len(symbols)))
        while len(symbols):
            first = np.concatenate([[True], piece[1:] != piece[:-1]])
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(rank, starts)[np.cumsum(first) - 1]
            live = best != NONE
            done.append((piece[~live], symbols[~live]))
            hit = (rank == best) & live
            after = np.concatenate([[False], hit[:-1]])
            if (hit & after).any():  # in a run such as aaaa every second pair merges
                index = np.arange(len(hit))
                hit &= (index - np.maximum.accumulate(np.where(hit & ~after, index, 0))) % 2 == 0
                after = np.concatenate([[False], hit[:-1]])
            symbols[hit] = self.merged[best[hit]]
            keep = live & ~after
            symbols, piece, rank, hit = symbols[keep], piece[keep], rank[keep], hit[keep]
            stale = np.flatnonzero(hit | np.append(hit[1:], False))
            rank[stale] = self.rank_of(symbols, piece, stale)
        if not done:
            return symbols, np.zeros(len(pieces) + 1, np.int64)
        piece, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(piece, kind="stable")
        return symbols[order], np.searchsorted(piece[order], np.arange(len(pieces) + 1))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text starts and ends in it."""
        pieces: list[str] = []
        edges = [0]
        for text in texts:
            if self.parts and any(s in text for s in self.special):
                for part in self.parts.split(text):
                    pieces += [part] if part in self.special else split(part)
            else:
                pieces += split(text)
            edges.append(len(pieces))
        if len(self.number) > CACHED_PIECES:
            self.forget()
        number = np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))
        if fresh := self.number.fresh:
            ids, cuts = self.merge([b"" if p in self.special else p.encode() for p in fresh])
            own = [(cuts[i], self.special[p]) for i, p in enumerate(fresh) if p in self.special]
            if own:
                ids = np.insert(ids, *zip(*own, strict=True))
                cuts = cuts + np.cumsum([0, *(p in self.special for p in fresh)])
            self.cuts = np.concatenate([self.cuts, cuts[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.number.fresh = []
        starts, size = self.cuts[number], self.cuts[number + 1] - self.cuts[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(starts - ends[:-1], size) + np.arange(ends[-1])], ends[edges]

    def forget(self) -> None:
        """Start with no merged pieces at hand."""
        self.number = _Numbers()
        self.ids, self.cuts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join([self.bytes[i] for i in ids.tolist()]).decode("utf-8", "replace")


@lru_cache(1)
def _tokenizer(text: str) -> Tokenizer:
    return Tokenizer(text)


def _file(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per input row: ``id`` and ``tokens``, the ids of the whole text; null has none.

    ``tokenizer`` is a tokenizer file on the driver, by default the byte-level one in TOKENIZER_DIR.
    Special tokens are recognised in the text, and none is added.
    """
    file = docs.sparkSession.sparkContext.broadcast(_file(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizer(file.value)
        for batch in batches:
            for at, texts in W.blocks(batch.column(1)):
                ids, edges = coder.encode(texts.to_pylist())
                tokens = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), tokens], ["id", "tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``id``, ``tokens`` and the ``text`` that the tokens spell; null tokens spell nothing."""
    file = encoded.sparkSession.sparkContext.broadcast(_file(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizer(file.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [coder.decode(t.values.to_numpy()) if t.is_valid else "" for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "tokens", "text"])

    rows = encoded.select("id", "tokens")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>, text string")
