"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a row's hash to a shard. A bucket beyond the byte limit splits on
its next bit; all others stay as they are. Sizes are summed for eight more bits at a time, and only for
buckets that are still too large, so the directory holds a few entries per shard and each round reads
hashes and sizes alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from repolens.llm.shared import saved

SHARD_BYTES = 128 << 20
ROUND_BITS = 8
HASH_BITS = 64


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the row's hash as a number."""
    return F.shiftrightunsigned("hash", HASH_BITS - bits)


def _round(rows: DataFrame, done: int, limit: int) -> DataFrame:
    """Cells of ``done + ROUND_BITS`` bits with the fewest bits (``depth``) at which each fits; null: none."""
    bits = done + ROUND_BITS
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("size").alias("size"))
    depths = range(done, bits + 1)
    for depth in depths:
        bucket = Window.partitionBy(F.shiftright("cell", ROUND_BITS), F.shiftright("cell", bits - depth))
        cells = cells.withColumn(f"size_{depth}", F.sum("size").over(bucket))
    depth = F.coalesce(*(F.when(F.col(f"size_{d}") <= limit, F.lit(d)) for d in depths))
    size = F.coalesce(*(F.when(F.col(f"size_{d}") <= limit, F.col(f"size_{d}")) for d in depths), "size")
    return cells.select("cell", depth.alias("depth"), size.alias("shard_bytes"))


def _row_hash(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """One row per input row: ``id``, ``size``, ``shard`` (its hash bits as text), ``shard_bytes`` and ``hash``.

    Sizes are UTF-8 bytes of the text; a null text has none. Rows are hashed by id and text, so rows
    that repeat an id part as soon as their texts differ. Equal rows cannot be parted by any bit: if
    together they exceed the limit, they are numbered and dealt to further shards, named with ``+``. A
    single text above the limit is a shard of its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("size"), _row_hash(id_col, text_col).alias("hash")))
    placed = []
    for done in range(0, HASH_BITS, ROUND_BITS):
        cells = saved(_round(rows, done, limit))
        marked = rows.withColumn("cell", _prefix(done + ROUND_BITS)).join(cells, "cell")
        name = F.expr(f"substring(lpad(bin(cell), {done + ROUND_BITS}, '0'), 1, depth)")
        placed.append(marked.filter("depth is not null").select("id", "size", name.alias("shard"), "shard_bytes", "hash"))
        rows = marked.filter("depth is null").select("id", "size", "hash")
        if cells.filter("depth is null").isEmpty():
            return reduce(DataFrame.union, placed)
    per_shard = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("size")))
    number = F.row_number().over(Window.partitionBy("hash").orderBy("id")) - 1
    part = F.floor(number / per_shard)
    count = F.count("*").over(Window.partitionBy("hash", "part"))
    equal = rows.withColumn("part", part).withColumn("shard_bytes", F.col("size") * count)
    shard = F.concat(F.lpad(F.bin("hash"), HASH_BITS, "0"), F.lit("+"), F.col("part").cast("string"))
    return reduce(DataFrame.union, [*placed, equal.select("id", "size", shard.alias("shard"), "shard_bytes", "hash")])


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet with one folder per shard; every row is written once.

    Rows find their shards by their hashes. Rows of equal hash may belong to several shards, so they are
    counted off on both sides; which of them goes where makes no difference to the shards' sizes.
    """
    place = lambda *order: F.row_number().over(Window.partitionBy("shard hash").orderBy(*order))
    shards = assign_shards(docs, id_col, text_col, limit).select(F.col("hash").alias("shard hash"), "shard")
    shards = shards.withColumn("shard place", place("shard"))
    rows = docs.withColumn("shard hash", _row_hash(id_col, text_col))
    rows = rows.withColumn("shard place", place(F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))))
    placed = rows.join(shards, ["shard hash", "shard place"]).drop("shard hash", "shard place")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
