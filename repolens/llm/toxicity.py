"""Toxicity of texts: gradient-boosted trees over a few dense features, with isotonic calibration.

The lexicon holds word stems that labelled toxic texts use far more often than others, in any language. The
features are how often a text uses them, how close they stand to second-person pronouns, and its rates of
capitals, exclamation marks and other punctuation, and words that mix letters with digits or symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from repolens.llm import words as W
from repolens.llm.labelled import SAMPLE_PER_CLASS, calibrated, labelled_sample
from repolens.llm.shared import saved

STEM_BYTES = (4, 5, 6)
LEAST_TEXTS = 4  # toxic texts that must use a stem
LEAST_LIFT = 12.0  # times as often as in other texts
NEAR_WORDS = 5
SECOND_PERSON = "you your yours yourself tu te toi ton ta tes vous votre vos tú ti usted ustedes du dich dir dein deine ihr euch euer".split()


def _stems(words: W.Words) -> np.ndarray:
    """Hashes of every word without its edge punctuation and of its first bytes; 0 for shorter words."""
    starts, ends = words.starts, words.ends
    if not len(starts):
        return np.zeros((0, 1 + len(STEM_BYTES)), np.uint64)
    letter = np.append(~_PUNCTUATION[words.data], False)
    lead = starts + ~letter[starts]
    tail = np.maximum(ends - ~letter[ends - 1], lead)
    out = [_hashes(words.data, lead, tail)]
    for size in STEM_BYTES:
        out.append(np.where(tail - lead > size, _hashes(words.data, lead, np.minimum(lead + size, tail)), 0).astype(np.uint64))
    return np.stack(out, 1)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return W.range_hashes(W.BYTE_VALUES[0][data], starts, np.maximum(starts, ends))


_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _pronouns() -> np.ndarray:
    return np.sort(W.split(next(W.blocks(pa.array([" ".join(SECOND_PERSON)])))[1]).hashes)


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Stem hashes typical of label 1 in ``sample`` (text, label), sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.blocks(batch.column(0)):
                words = W.split(texts, lower=True)
                text = np.repeat(np.arange(len(texts)), np.diff(words.rows))
                stems = _stems(words)
                pairs = np.unique(np.stack([np.repeat(text, stems.shape[1]).astype(np.uint64), stems.ravel()], 1), axis=0)
                toxic = batch.column(1).slice(at, len(texts)).to_numpy(zero_copy_only=False)[pairs[:, 0].astype(np.int64)] == 1
                stem, inverse = np.unique(pairs[:, 1], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stem.view(np.int64)), *(pa.array(np.bincount(inverse[m], minlength=len(stem))) for m in (toxic, ~toxic))],
                    ["stem", "toxic", "other"],
                )

    counts = sample.select("text", "label").mapInArrow(count, "stem bigint, toxic bigint, other bigint")
    size = sample.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other")).first()
    lift = (F.sum("toxic") / max(1, size["toxic"])) / ((F.sum("other") + 0.5) / max(1, size["other"]))
    rows = counts.filter("stem <> 0").groupBy("stem").agg(F.sum("toxic").alias("n"), lift.alias("lift"))
    rows = rows.filter((F.col("n") >= LEAST_TEXTS) & (F.col("lift") >= LEAST_LIFT)).select("stem").collect()  # from the sample alone
    return np.sort(np.array([r["stem"] for r in rows], np.int64).view(np.uint64))


def _within(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(keys.shape, bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``id`` and ``features`` of every row of ``docs`` (id, text); an empty text has zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pronouns = _pronouns()
        for batch in batches:
            for at, texts in W.blocks(batch.column(1)):
                words = W.split(texts, lower=True)
                counts = np.diff(words.rows)
                text = np.repeat(np.arange(len(texts)), counts)
                per_text = lambda flags: np.bincount(text[flags], minlength=len(texts))
                listed = _within(shared.value, _stems(words)).any(1)
                you = np.concatenate([[0], np.cumsum(_within(pronouns, words.hashes))])
                index = np.arange(len(text))
                lo, hi = np.maximum(index - NEAR_WORDS, words.rows[text]), np.minimum(index + NEAR_WORDS + 1, words.rows[text + 1])
                raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
                raw, offsets = raw[offsets[0] : offsets[-1]], offsets - offsets[0]
                digit, mark = (raw >= 48) & (raw < 58), _PUNCTUATION[raw]
                sums = [np.concatenate([[0], np.cumsum(x)]) for x in ((raw >= 65) & (raw < 91), raw == 33, mark, digit | mark)]
                capitals, shouts, marks = (s[offsets[1:]] - s[offsets[:-1]] for s in sums[:3])
                inner = np.maximum(words.ends - 2, words.starts + 1)
                mixed = sums[3][inner] > sums[3][np.minimum(words.starts + 1, inner)]
                size, n = np.maximum(np.diff(offsets), 1), np.maximum(counts, 1)
                columns = [
                    per_text(listed) / n, np.minimum(per_text(listed), 10), per_text(listed & (you[hi] > you[lo])) / n,
                    capitals / size, shouts / size, marks / size, per_text(mixed) / n, np.log1p(counts),
                ]
                values = np.stack(columns, 1).astype(float)
                cuts = pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(cuts, pa.array(values.ravel()))], ["id", "features"]
                )

    rows = docs.select("id", "text").mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, features array<double>")
    return rows.withColumn("features", array_to_vector("features"))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    per_class: int = SAMPLE_PER_CLASS, trees: int = 10,
) -> DataFrame:
    """One row per input row: ``id``, ``raw`` and ``score`` between 0 and 1, higher for toxic texts.

    Null texts count as empty. ``labels`` gives the classes of some ids; at most ``per_class`` of each
    are used, half to learn lexicon and trees and half to calibrate. If a class is missing, scores are 0.5.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = saved(labelled_sample(docs, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), per_class))
    lexicon = learn_lexicon(sample.filter("fold = 0"))
    known = saved(features(sample, lexicon).join(sample.select("id", "label", "fold", "weight").distinct(), "id"))
    train = known.filter("fold = 0")
    if train.select("label").distinct().count() < 2:
        return features(docs, lexicon).select("id", F.lit(0.0).alias("raw"), F.lit(0.5).alias("score"))
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=3, seed=7).fit(train)
    raw = lambda rows: model.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    return calibrated(raw(features(docs, lexicon)).select("id", "raw"), raw(known.filter("fold = 1")))
