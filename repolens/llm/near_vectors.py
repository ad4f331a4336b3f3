"""Nearest neighbours by counting collisions on random projections.

Vectors lie in segments that one task can hold. A segment keeps, for each of many random directions,
its vectors sorted by their place on that direction. Around a query's own place a window is open on
every direction; a vector collides as often as it lies in such a window. Vectors close to the query
collide more often than distant ones, so only those above a threshold are compared exactly. Widening
all windows together serves for a larger search radius without hashing anything again.

Each segment widens its windows until it holds the wanted number of vectors within the radius, or all
of its vectors; there is no cap on candidates. A vector within the radius passes the threshold with a
probability set by ``MARGIN``, 0.95 at its edge and more inside.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from repolens.llm.vectors import blocks, matrix, usable

DIRECTIONS = 128
REACH = 2.0  # half a window's width, as a multiple of the search radius
MARGIN = 1.65  # standard deviations between the collisions expected at the radius and the threshold
PROBES = 64  # vectors whose distances to a query set its first radius
START = 0.9  # first radius, as a multiple of the smallest of these distances
GROWTH = 1.08  # of the radius from one widening to the next
SEGMENT_ROWS = 1 << 16  # at most
LEAST_ROWS = 1 << 14  # smaller input partitions are read together
QUERY_BLOCK = 1 << 15

_HIT = erf(REACH / sqrt(2))
THRESHOLD = int(DIRECTIONS * _HIT - MARGIN * sqrt(DIRECTIONS * _HIT * (1 - _HIT)))


def directions(size: int) -> np.ndarray:
    """The random directions for vectors of ``size`` entries, the same on every machine."""
    return np.random.default_rng(20240229).normal(size=(size, DIRECTIONS))


class Segment:
    """Vectors with their sorted places on every direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.lines = ids[order], vectors[order], lines
        places = (self.vectors @ lines).T
        self.order = np.argsort(places, axis=1)
        # All directions lie behind one another in one sorted array, each shifted beyond the last.
        self.low, self.step = places.min(), 2 * (places.max() - places.min()) + 1
        self.shift = np.arange(DIRECTIONS) * self.step - self.low
        self.places = (np.take_along_axis(places, self.order, 1) + self.shift[:, None]).ravel()
        self.order = self.order.ravel()

    def colliding(self, place: np.ndarray, reach: float) -> np.ndarray:
        """Rows in at least ``THRESHOLD`` of the windows ``reach`` to either side of a query's places."""
        n, edges = len(self.ids), np.arange(DIRECTIONS) * len(self.ids)
        start = np.clip(np.searchsorted(self.places, np.maximum(place - reach, self.low) + self.shift), edges, edges + n)
        end = np.searchsorted(self.places, np.minimum(place + reach, self.low + self.step / 2) + self.shift, "right")
        end = np.clip(end, start, edges + n)
        inside = 2 * (end - start).sum() <= len(self.order)
        if not inside:  # fewer lie outside: count those
            start, end = np.append(0, end), np.append(start, len(self.order))
        parts = [self.order[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        count = np.bincount(np.concatenate(parts), minlength=n)
        return np.flatnonzero(count >= THRESHOLD if inside else count <= DIRECTIONS - THRESHOLD)

    def nearest(self, own: object, query: np.ndarray, place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` vectors found nearest to a query, without those of its own id."""
        distance = lambda rows: np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
        radius = START * distance(np.linspace(0, len(self.ids) - 1, PROBES).astype(np.int64)).min()
        span = np.abs(self.places[[0, -1]] - self.shift[[0, -1]]).max() + np.abs(place).max()
        while True:
            rows = self.colliding(place, REACH * radius) if REACH * radius < span else np.arange(len(self.ids))
            rows = rows[self.ids[rows] != own]
            far = distance(rows)
            if len(rows) >= k and np.partition(far, k - 1)[k - 1] <= radius or REACH * radius >= span:
                order = np.lexsort((rows, far))[:k]
                return self.ids[rows[order]], far[order]
            radius = max(radius * GROWTH, span * 1e-6)


def search(rows: DataFrame, asked: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query, rank, id, distance): the ``k`` vectors found nearest to each query, nearest first.

    Queries are the rows whose ``id`` fulfils ``asked``; each is searched for among all other ids.
    Distances are Euclidean and exact; of equal ones the smaller id comes first. Rows without an id and
    vectors that are zero or not comparable (see ``vectors.usable``) take no part. An id that occurs
    several times stands for its smallest vector. With ``k`` or fewer other ids all of them are found.

    Queries are sent to the rows in blocks of bounded size, each searched in one pass over the rows.
    """
    rows = usable(rows, id_col, vector_col, zero=False).filter("id is not null")
    counts = rows.groupBy("id").count().agg(F.count("*"), F.max("count")).first()
    if (counts[1] or 1) > 1:
        rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["query", "id", "distance"]
    found = rows.sparkSession.createDataFrame([], f"query {kind}, id {kind}, distance double")
    segments = rows.coalesce(max(1, counts[0] // LEAST_ROWS))
    for block in blocks(rows.filter(asked), QUERY_BLOCK):
        sent = rows.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            queries = sent.value.combine_chunks()
            if not len(queries):
                return
            own, vectors = queries["id"].to_numpy(), matrix(queries["vector"])
            lines = directions(vectors.shape[1])
            places = vectors @ lines
            for part in _segments(batches):
                segment = Segment(part["id"].to_numpy(), matrix(part["vector"]), lines)
                for at in range(len(own)):
                    ids, far = segment.nearest(own[at], vectors[at], places[at], k)
                    yield pa.RecordBatch.from_arrays([queries["id"].combine_chunks().take(pa.array([at] * len(ids), pa.int64())), pa.array(ids, part["id"].type), pa.array(far)], names)

        found = found.union(segments.mapInArrow(scan, found.schema))
    nearest = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    return found.withColumn("rank", nearest).filter(F.col("rank") <= k).select("query", "rank", "id", "distance")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``SEGMENT_ROWS`` rows at most."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(map(len, held)) + len(batch) > SEGMENT_ROWS:
            yield pa.Table.from_batches(held)
            held = []
        if len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
