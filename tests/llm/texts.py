"""Small tables of documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, key long, count long"


def documents(spark, texts, first_id=0):
    """Documents numbered from ``first_id``, with extra columns whose names operators also use."""
    rows = [(i, t, "en", "s", len(t or ""), "x", 1, 2) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def odd_texts(seed=1):
    """Copies, shared lines and passages, white space of every kind, empty, null and long texts."""
    rng = random.Random(seed)
    vocabulary = ["alpha", "Beta", "γάμμα", "delta,", "x", "été", "ZZ", "9"]
    words = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, line = words(70), "A line that  many share"
    texts = [None, "", " ", "\n", "\n\n", "x", "one word", words(49), words(50), words(51), words(3000)]
    for _ in range(25):
        a, b = words(rng.randrange(60)), words(rng.randrange(60))
        texts.append(f"{a}\n{line}\t\n{passage}\r\n{b}")
        texts.append(f"{a} {passage[: rng.randrange(len(passage))]} {b}\n  {line.upper()}")
    return texts + texts[8:20] + [words(200) + "\x0b" + passage + "\x0c"] + ["same text"] * 9
