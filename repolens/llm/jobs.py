"""Corpus queries: each reads whole tables from a data folder and returns one result table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from repolens.llm import bpe, decontaminate, exact_dedup, html_text, near_vectors, quality, ranked_search, repeated_lines, repeated_passages, sharding, similar_texts, toxicity, vectors, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts, with a digest of every text."""
    docs = _table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    groups = exact_dedup.copy_groups(docs).withColumnRenamed("id", "doc_id")
    return groups.join(digests, "doc_id")


def text_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier document holds them."""
    out = repeated_lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def text_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses because an earlier document holds the passage."""
    out = repeated_passages.drop_repeated_passages(_table(spark, data_dir, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _held_out(parts: int, part: int) -> Column:
    """Rows kept from every training sample, by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def _scored(scores: DataFrame, parts: int, part: int) -> DataFrame:
    scores = scores.withColumnRenamed("id", "doc_id").withColumn("held_out", _held_out(parts, part))
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the ids is held out of training."""
    docs, labels = (_table(spark, data_dir, x) for x in ("documents", "labels"))
    return _scored(quality.score_quality(docs, labels.filter(~_held_out(4, 2))), 4, 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out of training."""
    docs, labels = (_table(spark, data_dir, x) for x in ("documents", "labels"))
    return _scored(toxicity.score_toxicity(docs, labels.filter(~_held_out(3, 1))), 3, 1)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, for shards of at most 128 MB of text."""
    return sharding.assign_shards(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id").drop("hash")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    out = bpe.decode(bpe.encode(_table(spark, data_dir, "documents")))
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return out.select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    groups = similar_texts.similar_groups(_table(spark, data_dir, "documents"), shingle=3, percent=90)
    return groups.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    out = html_text.extract_text(_table(spark, data_dir, "pages"))
    return out.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the place and closeness of the passage."""
    out = decontaminate.find_leaks(*(_table(spark, data_dir, x) for x in ("documents", "benchmark")))
    return out.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight directions of most variance, scaled to variance one.

    Entries are first turned into whole numbers, so that sums are exact. ``deviation`` is a vector's
    squared distance from the mean, times n squared; it is null where it exceeds a bigint.
    """
    rows = vectors.usable(_table(spark, data_dir, "embeddings"))
    rows = rows.withColumn("vector", F.transform("vector", lambda c: F.floor(1024 * c) + 100000))
    model = whitening.fit(rows)
    white = whitening.whiten(rows, model)
    spread = whitening.covariance(white, "whitened")[2]
    error = float(abs(spread - np.eye(len(spread))).max(initial=0))
    sums, shares = F.lit([int(s) for s in model.sums]), F.lit([float(v / model.total) for v in model.variances])
    away = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x), s))
    deviation = F.aggregate(away, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    return (
        whitening.whiten(rows.withColumn("deviation", deviation), model, keep=["deviation"])
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
            "whitened", F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all others."""
    found = near_vectors.search(_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, by weighted terms."""
    found = ranked_search.search(*(_table(spark, data_dir, x) for x in ("documents", "benchmark")))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
