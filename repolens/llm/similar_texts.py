"""Groups of similar texts: an exact Jaccard join of word shingles by vertical partitioning.

All shingles have one global order: rare ones come first and the most frequent last, as far as counts of
hash slots can tell them apart. Two sets can only be similar if they share a shingle among their first few
in that order, which for most texts are shingles that no other text has. The order is cut into fragments;
overlaps are counted within each fragment on its own and summed per pair, so that no task needs a long
text's whole set.

Equal sets are one node from the start. A parity sketch, one bit per shingle hash, bounds the difference
of two sets from below and turns down most pairs before their sets are read. Every set first meets a few
hubs, members that all holders of its most common early shingle share; it is compared with the first hub
that the sketches find close, so one odd hub does not keep a large group of near copies apart, and sets
that are close to two hubs join these. Then come the pairs that hubs left apart and sketches let through:
first the closest pair of every two groups, and then what is still apart. No link between groups is lost,
as the bound holds for every pair. Links within a group are not all looked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from repolens.llm import words as W
from repolens.llm.repeated_lines import MERGE_WAYS, filter_holds, repeat_filter
from repolens.llm.shared import components, saved

SLOT_BITS = 22
BLOCK_BITS = 16
RARE = 16  # a slot whose shingles occur so much more often than chance explains holds a frequent one
SKETCH_BITS = 64  # at least
DIFFERENCE_BITS = 8  # of a sketch for every difference that similar sets may have, or up to twice as many
FRAGMENT_BITS = 2
HUBS = 16  # sets that the holders of a shingle are compared with by their sketches
MARK_BITS = 25  # of the filter that names documents to read again: 4 MB
BATCH_BYTES = "4m"  # of texts that a task hands to Python at once


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the memory that texts take on their way to Python, on both sides; results don't depend on it."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of every text, in that order."""
    text, _, key = W.runs(W.split(texts, lower=True), shingle, whole_if_short=True)
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
    return text[new], key[new]


def _totals(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[edges[1:]] - total[edges[:-1]]


def _packed(counts: np.ndarray) -> bytes:
    """Counts with all their low bytes first, then the next ones: high bytes are nearly all zero and take no room."""
    return zlib.compress(counts.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _sum_blocks(group: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(1 << BLOCK_BITS, np.int64)
    for packed in group["counts"]:
        total += _unpacked(packed)
    return pd.DataFrame({"block": group["block"][:1], "way": [0], "counts": [_packed(total)]})


def frequent_slots(docs: DataFrame, shingle: int) -> np.ndarray:
    """For every slot of the hash range a class: 0, or higher the more often its shingles occur beyond the mean.

    Every task counts all slots; counts are added up block by block.
    """
    schema = "block int, way int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, texts in W.blocks(batch.column(0)):
                seen += np.bincount((_sets(texts, shingle)[1] >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(seen))
        parts, way = seen.reshape(-1, 1 << BLOCK_BITS), TaskContext.get().partitionId() % MERGE_WAYS
        full = np.flatnonzero(parts.any(1)).astype(np.int32)
        packed = pa.array([_packed(parts[b]) for b in full], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(np.full(len(full), way, np.int32)), packed], ["block", "way", "counts"])

    counted = docs.select("text").mapInArrow(count, schema)
    merged = counted.groupBy("block", "way").applyInPandas(_sum_blocks, schema).groupBy("block").applyInPandas(_sum_blocks, schema)
    blocks = merged.collect()  # packed, 32 MB at most, whatever the corpus
    mean = sum(int(_unpacked(row["counts"]).sum()) for row in blocks) / (1 << SLOT_BITS)
    classes = np.zeros((1 << (SLOT_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    for row in blocks:
        excess = np.maximum(_unpacked(row["counts"]) - mean - 5 * np.sqrt(mean) - RARE, 0)
        classes[row["block"]] = np.ceil(4 * np.log2(1 + excess)).clip(max=255)
    return classes.ravel()


def _sketches(text: np.ndarray, key: np.ndarray, differences: np.ndarray) -> pa.ListArray:
    """Per text the parity of its shingle hashes in each of some slots per allowed difference."""
    width = np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(DIFFERENCE_BITS * differences, 1))).astype(np.int64))
    base = np.concatenate([[0], np.cumsum(width)])
    bit = base[text] + (key % width[text].astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(bit, minlength=base[-1]) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array((base // 64).astype(np.int32)), pa.array(np.packbits(odd).view(np.int64)))


def _described(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per row: id, node (a hash of the whole set), n, a sketch and the first shingles in global order."""
    classes = docs.sparkSession.sparkContext.broadcast(frequent_slots(docs, shingle))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.blocks(batch.column(1)):
                text, key = _sets(texts, shingle)
                edges = np.searchsorted(text, np.arange(len(texts) + 1))
                n = np.diff(edges)
                differences = 2 * n * (100 - percent) / (100 + percent)
                order = np.lexsort((key, classes.value[(key >> np.uint64(64 - SLOT_BITS)).astype(np.int64)], text))
                rank = np.arange(len(text)) - edges[text]
                early = rank <= n[text] - (percent * n[text] + 99) // 100
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[early], minlength=len(texts)))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(_totals(W.mix(key ^ np.uint64(shingle)), edges).view(np.int64)),
                        pa.array(n),
                        _sketches(text, key, differences),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(key[order][early].view(np.int64))),
                    ],
                    ["id", "node", "n", "sketch", "early"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {kind}, node bigint, n bigint, sketch array<bigint>, early array<bigint>")


def _tokens(n: pa.Array, early: pa.ListArray, percent: int) -> np.ndarray:
    """Two names for each early shingle, made with the set's size class and with the next.

    Sets of which one is too small to be similar to the other rarely share a name; similar ones always do.
    """
    width = np.log(100 / percent) + 1e-9  # a little more than the sizes of similar sets can differ
    size_class = np.floor(np.log(n.to_numpy()) / width).astype(np.uint64)
    classes = W.mix(size_class[:, None] + np.arange(1, 3, dtype=np.uint64))
    shingles = early.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return W.mix(shingles[:, None] ^ np.repeat(classes, early.value_lengths().to_numpy(), 0)).ravel()


def _two_hashes(tokens: np.ndarray) -> np.ndarray:
    first = W.mix(tokens)
    return np.stack([first, W.mix(first)], 1)


def _suspected(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, n, at, token) of the early shingles that a filter of fixed size takes for shared by two sets."""
    keys = lambda batch: [_two_hashes(_tokens(*batch.columns, percent))]
    shared = nodes.sparkSession.sparkContext.broadcast(repeat_filter(nodes.select("n", "early"), keys))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, size = _tokens(batch.column(1), batch.column(2), percent), 2 * batch.column(2).value_lengths().to_numpy()
            hit = filter_holds(shared.value, _two_hashes(tokens))
            row = np.repeat(np.arange(len(size)), size)
            at = (np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)) // 2
            row = pa.array(row[hit])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(at[hit]), pa.array(tokens[hit].view(np.int64))],
                ["node", "n", "at", "token"],
            )

    found = nodes.select("node", "n", "early").mapInArrow(choose, "node bigint, n bigint, at bigint, token bigint")
    return found.filter("token is not null")  # none is null: a join would add this filter and then not share the shuffle


def _telling(early: DataFrame) -> DataFrame:
    """The tokens, and the numbers of sets with them, that pairs must be looked for at: of those that the very same sets share, the first in global order.

    All of them give the same pairs, and no other leaves a pair more room. Its place in one set is enough
    to find it, as the order is the same in all sets.
    """
    who = F.xxhash64("node")
    held = early.groupBy("token").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(who).alias("sets"), F.min("node").alias("node"), F.min_by("at", "node").alias("at"))
    return held.filter("size > 1").groupBy("size", "sets", "node").agg(F.min_by("token", "at").alias("token")).select("token", "size")


def _room(n: str, i: str, m: str, j: str, percent: int) -> Column:
    """Whether sets of sizes n and m whose first common shingle is at places i and j can be similar."""
    n, i, m, j = map(F.col, (n, i, m, j))
    return (100 + percent) * F.least(n - i, m - j) >= percent * (n + m)


def _apart(x: Column, y: Column) -> Column:
    """Bits in which the sketches of two sets differ; one of twice the other's length is folded in half first."""
    x, y = x["sketch"], y["sketch"]
    short = F.least(F.size(x), F.size(y))
    word = lambda bits, i: F.get(bits, i).bitwiseXOR(F.coalesce(F.get(bits, i + short), F.lit(0)))
    return F.aggregate(
        F.sequence(F.lit(0), short - 1), F.lit(0), lambda total, i: total + F.bit_count(word(x, i).bitwiseXOR(word(y, i)))
    )


def _close(x: Column, y: Column, percent: int) -> Column:
    """Whether sizes and sketches of two sets leave room for a similarity of ``percent``.

    Sketches of which one has more than twice the other's length do not judge a pair.
    """
    n, m = x["n"], y["n"]
    short, long = (f(F.size(x["sketch"]), F.size(y["sketch"])) for f in (F.least, F.greatest))
    sizes = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    return sizes & ((long > 2 * short) | ((100 + percent) * _apart(x, y) <= (100 - percent) * (n + m)))


def _introduced(early: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that join most of every large group: sets with a hub, and with a second one to join the two hubs.

    Hubs are the first holders of a set's most common early shingle. Those that are well within the bound
    come before others, as sketches can take sets for closer than they are.
    """
    own = early.groupBy("node").agg(F.max(F.struct("size", "token")).alias("most")).select("node", "most.token")
    place = F.row_number().over(Window.partitionBy("token").orderBy("node"))
    hubs = early.join(own.select("token").distinct(), "token", "left_semi").select("token", "node", place.alias("place"))
    hubs = hubs.filter(F.col("place") <= HUBS).join(facts, "node").groupBy("token").agg(F.collect_list(F.struct("node", "n", "sketch")).alias("hubs"))
    me = F.struct("n", "sketch")
    near = F.filter("hubs", lambda hub: (hub["node"] < F.col("node")) & _close(me, hub, percent))
    unsure = lambda hub: 5 * (100 + percent) * _apart(me, hub) > 4 * (100 - percent) * (F.col("n") + hub["n"])
    near = F.array_sort(F.transform(near, lambda hub: F.struct(unsure(hub).alias("unsure"), hub["node"].alias("node"))))
    met = saved(own.join(facts, "node").join(hubs, "token").select("node", near.alias("near")).filter(F.size("near") > 0))
    first = met.select(F.col("near")[0]["node"].alias("a"), F.col("node").alias("b"))
    second = F.get("near", (1 + F.pmod("node", F.size("near") - 1)).cast("int"))
    both = met.filter(F.size("near") > 1).select(F.col("near")[0]["node"].alias("a"), second.alias("hub"), "node")
    both = both.groupBy("a", F.col("hub.node").alias("b")).agg(F.min(F.struct("hub.unsure", "node")).alias("by"))
    return first.union(both.join(first, ["a", "b"], "left_anti").select("b", "by.node")).distinct()


def _marks(ids: DataFrame) -> np.ndarray:
    """A bitmap of hashed ids; its size does not depend on their number."""
    place = _place() + 1
    bits = np.zeros(((1 << MARK_BITS) >> 15, 1 << 12), np.uint8)
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for row in parts.collect():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("id"), 64 - MARK_BITS)


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose sets are similar, by overlaps per fragment."""
    pairs = saved(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("id")
    marks = docs.sparkSession.sparkContext.broadcast(_marks(wanted))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            batch = batch.filter(pa.array((marks.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            for _, texts in W.blocks(batch.column(0)):
                text, key = _sets(texts, shingle)
                edges = np.searchsorted(text, np.arange(len(texts) + 1))
                node = _totals(W.mix(key ^ np.uint64(shingle)), edges).view(np.int64)
                group = (text << FRAGMENT_BITS) + (key >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
                cuts = np.searchsorted(group, np.arange((len(texts) << FRAGMENT_BITS) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(node, 1 << FRAGMENT_BITS)),
                        pa.array(np.tile(np.arange(1 << FRAGMENT_BITS, dtype=np.int32), len(texts))),
                        pa.array(np.repeat(np.diff(edges), 1 << FRAGMENT_BITS)),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(key.view(np.int64))),
                    ],
                    ["node", "fragment", "n", "part"],
                )

    parts = docs.select("text", _place()).mapInArrow(cut, "node bigint, fragment int, n bigint, part array<bigint>")
    side = lambda x: parts.select(F.col("node").alias(x), "fragment", F.col("n").alias(f"n_{x}"), F.col("part").alias(f"part_{x}"))
    overlaps = (
        pairs.join(side("a"), "a")
        .join(side("b"), ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("part_a", "part_b")).alias("shared"))
        .distinct()  # a set that was read from several texts counts once
    )
    total = overlaps.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return total.filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: ``id``, ``n_shingles`` and ``component_id``.

    Texts are compared by their distinct runs of ``shingle`` words, A-Z in lower case; a shorter text
    is one run. Two link when their sets' Jaccard similarity is at least ``percent``; a component is
    named by its smallest id. Null texts and texts without words have no shingles and link with
    nothing. Equal ids are one document. A row without an id links with nothing and has a null
    component. Sets are told apart by 64-bit hashes.

    The result is groups, not links: texts that others already join are not compared with each other.
    """
    with _small_batches(docs.sparkSession):
        return _groups(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle, percent)


def _groups(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    rows = saved(_described(docs, shingle, percent))
    filled = rows.filter("id is not null and n > 0")
    nodes = saved(filled.groupBy("node").agg(F.min("id").alias("id"), *(F.first(x).alias(x) for x in ("n", "sketch", "early"))))
    early = _suspected(nodes, percent)
    early = saved(early.join(_telling(early), "token"))
    links = saved(_linked(_introduced(early, nodes.select("node", "n", "sketch"), percent), docs, nodes, shingle, percent))
    label = components(links).withColumnsRenamed({"id": "node"})

    placed = early.drop("size").join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    placed = placed.join(mixed, "token", "left_semi").join(nodes.select("node", "sketch"), "node")
    x, y = placed.alias("x"), placed.alias("y")
    room = _room("x.n", "x.at", "y.n", "y.at", percent)
    other = (F.col("x.token") == F.col("y.token")) & F.expr("x.node < y.node and x.component <> y.component")
    one, two = (F.struct(f"{side}.n", f"{side}.sketch") for side in "xy")
    groups = (f("x.component", "y.component").alias(name) for f, name in ((F.least, "lo"), (F.greatest, "hi")))
    rest = x.join(y, other & room & _close(one, two, percent))
    rest = saved(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), _apart(one, two).alias("apart"), *groups).distinct())
    closest = rest.groupBy("lo", "hi").agg(F.min(F.struct("apart", "a", "b")).alias("best")).select("best.a", "best.b")
    links = links.union(saved(_linked(closest, docs, nodes, shingle, percent)))
    label = components(links)
    for group in ("lo", "hi"):
        rest = rest.join(label.toDF(group, f"now_{group}"), group, "left")
    rest = rest.filter(F.coalesce("now_lo", "lo") != F.coalesce("now_hi", "hi")).select("a", "b").join(closest, ["a", "b"], "left_anti")
    links = links.union(_linked(rest, docs, nodes, shingle, percent))

    label = components(links).withColumnRenamed("id", "node")
    member = rows.select("id", "node", "n").join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = member.filter("id is not null and n > 0").groupBy("component").agg(F.min("id").alias("name"))
    named = member.join(names, "component", "left")
    return named.select("id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("name")).otherwise(F.col("id"))).alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of similar texts, the smallest id; columns unchanged."""
    groups = similar_groups(docs, id_col, text_col, shingle, percent)
    extra = groups.filter("id > component_id").select(F.col("id").alias("similar id")).distinct()
    return docs.join(extra, docs[id_col] == extra["similar id"], "left_anti")
