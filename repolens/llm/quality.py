"""Quality of texts by compression: does a text compress better with good or with bad examples at hand?

One zstandard dictionary is built from texts labelled good and one from texts labelled bad. A text is
compressed with both, in pieces of about a kilobyte so that the dictionaries matter as much at its end as
at its start. The difference of the two sizes, divided by the text's size, is calibrated to a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from repolens.llm.labelled import SAMPLE_PER_CLASS, calibrated, labelled_sample
from repolens.llm.shared import saved

DICTIONARY_BYTES = 128 << 10
EXAMPLE_CHARS = 2048
PIECE_BYTES = 1024
LEVEL = 3


def _dictionary(examples: list[bytes]) -> bytes:
    """A trained dictionary, or the examples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, examples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(examples)[-DICTIONARY_BYTES:]


def _gain(docs: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``docs`` (id, text) with ``raw``: bytes saved by the good dictionary over the bad, per byte."""
    both = docs.sparkSession.sparkContext.broadcast((good, bad))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for content in both.value:
            table = zstandard.ZstdCompressionDict(content)
            table.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=table, write_content_size=False, write_dict_id=False))
        for batch in batches:
            raw = []
            for text in batch.column(1):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                step = -(-len(data) // max(1, round(len(data) / PIECE_BYTES))) or 1
                pieces = [data[i : i + step] for i in range(0, len(data), step)]
                good_size, bad_size = (sum(len(c.compress(p)) for p in pieces) for c in coders)
                raw.append((bad_size - good_size) / (len(data) + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.float64())], ["id", "raw"])

    return docs.select("id", "text").mapInArrow(measure, f"id {docs.schema['id'].dataType.simpleString()}, raw double")


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    per_class: int = SAMPLE_PER_CLASS,
) -> DataFrame:
    """One row per input row: ``id``, ``raw`` and ``score`` between 0 and 1, higher for better texts.

    Null texts count as empty; empty texts have a raw value of 0 and its score. ``labels`` gives the
    classes of some ids; at most ``per_class`` examples of each are used. Without any, scores are 0.5.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = saved(labelled_sample(docs, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), per_class))
    start = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.char_length("text") - EXAMPLE_CHARS)).cast("int") + 1
    example = F.substring("text", start, F.lit(EXAMPLE_CHARS)).alias("example")
    rows = sample.filter("fold = 0 and text <> ''").select("label", example).orderBy("id").collect()  # 2 KB a row
    good, bad = (_dictionary([r["example"].encode() for r in rows if r["label"] == x]) for x in (1, 0))
    known = _gain(sample.filter("fold = 1"), good, bad).join(sample.select("id", "label", "weight").distinct(), "id")
    return calibrated(_gain(docs, good, bad), known)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", least: float = 0.5
) -> DataFrame:
    """The documents that score at least ``least``; columns unchanged. Rows without an id stay."""
    low = score_quality(docs, labels, id_col, text_col, label_col).filter(F.col("score") < least)
    low = low.select(F.col("id").alias("low id")).distinct()
    return docs.join(low, docs[id_col] == low["low id"], "left_anti")
