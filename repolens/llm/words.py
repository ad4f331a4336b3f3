"""Words of many texts at once, held in flat numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words and runs of words are named by 64-bit hashes that depend on their content
alone, so tasks on different machines agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, (2, 256), dtype=np.uint64)  # for two hashes
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a block of texts; words ``rows[i]`` to ``rows[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


class _Powers:
    """Powers of the hash base and of its inverse, computed as far as they are needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << int(n).bit_length()
            steps = np.full(size, _BASE, np.uint64)
            back = np.full(size, _INVERSE, np.uint64)
            steps[0] = back[0] = 1
            cls.up, cls.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range, independent of where the range lies."""
    up, down = _Powers.of(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into slices of about ``size`` bytes; null becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, column.slice(at, end - at)
        at = end


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a slice made by ``blocks``; ``lower`` turns A-Z into a-z first."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    inside = np.append(~WHITE[data], False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets] = inside[offsets]  # a word never runs on into the next text
    starts = np.flatnonzero(first)
    after = ~inside
    after[offsets] = True
    breaks = np.flatnonzero(after)
    ends = breaks[np.searchsorted(breaks, starts, "right")] if len(starts) else starts
    hashes = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), 1 << 18):  # bounded working memory for very long texts
        s, e = starts[a : a + (1 << 18)], ends[a : a + (1 << 18)]
        hashes[a : a + (1 << 18)] = range_hashes(BYTE_VALUES[0][data[s[0] : e[-1]]], s - s[0], e - s[0])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def runs(words: Words, length: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` consecutive words of one text: (text, first word, hash).

    With ``whole_if_short`` a text of fewer words gives its whole word sequence as one run.
    """
    counts = np.diff(words.rows)
    number = np.maximum(counts - length + 1, 0)
    if whole_if_short:
        number = np.where((number == 0) & (counts > 0), 1, number)
    text = np.repeat(np.arange(len(counts)), number)
    inner = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    starts = words.rows[text] + inner
    ends = np.minimum(starts + length, words.rows[text + 1])
    return text, starts, range_hashes(words.hashes, starts, ends)


def joined(words: Words, chosen: np.ndarray) -> str:
    """The chosen words with one space between them."""
    data, starts, ends = words.data, words.starts[chosen].tolist(), words.ends[chosen].tolist()
    return b" ".join([data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]).decode()
