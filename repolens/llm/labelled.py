"""Bounded samples of labelled documents and calibration of raw scores."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

SAMPLE_PER_CLASS = 4000


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """At most ``per_class`` rows (id, text, label, fold, weight) of each label, chosen by a hash of the id.

    ``docs`` holds id and text, ``labels`` id and label (0 or 1; other values are left out). ``fold``
    is 0 for rows that build a model and 1 for those that calibrate its score; ``weight`` makes up for
    labels of which fewer are sampled.
    """
    order = F.xxhash64("id", F.lit("sample"))
    known = labels.filter("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    chosen = [known.filter(F.col("label") == x).orderBy(order, "id").limit(per_class) for x in (0, 1)]
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, counts.get(1, 0) / per_class).otherwise(counts.get(0, 0) / per_class)
    picked = chosen[0].union(chosen[1]).withColumn("weight", F.greatest(F.lit(1.0), share))
    rows = docs.join(F.broadcast(picked), "id")  # 2 * per_class ids at most
    return rows.withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(2)).cast("int"))


def calibrated(scored: DataFrame, sample: DataFrame) -> DataFrame:
    """``scored`` with ``score``: the share of label 1 among sampled rows of like ``raw`` value.

    The share never falls as ``raw`` rises. ``sample`` has raw and label; if it is empty, scores are 0.5.
    """
    sample = sample.select("raw", F.col("label").cast("double").alias("label"), "weight")
    if sample.isEmpty():
        return scored.withColumn("score", F.lit(0.5))
    model = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score", weightCol="weight").fit(sample)
    return model.transform(scored)
