"""Adding deliveries one by one gives the tables of a full refresh."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from repolens.operators import marts
from repolens.plans import incremental, stages
from repolens.sources.tables import read_table
from tests.rows import raw_rows


def listing(spark, n=160):
    """Made-up rows with repeats across deliveries, missing names and invalid first copies."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        name = rng.choice([None, "NA", "o/hot"] + [f"o/{k}" for k in range(70)])
        stars = rng.choice(["-3", None, "x"] + [str(rng.randrange(10 ** rng.randrange(1, 6))) for _ in range(9)])
        rows.append({"full_name": name, "stars": stars, "forks": str(rng.randrange(300 + 20 * i)), "domain": rng.choice("ABC"),
                     "topics": ",".join(rng.sample("abcdefgh", rng.randrange(6)))})
    return raw_rows(spark, rows)


def same(spark, root, full, name):
    a, b = (read_table(spark, x, name).drop("delivery") for x in (root, full))
    assert a.columns == b.columns, name
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect())), name


def test_deliveries_add_up_to_a_full_refresh(spark, scratch):
    raw, root, full = listing(spark), f"{scratch}/parts", f"{scratch}/full"
    stages.transform_table(spark, raw, full)
    stages.load_stage(spark, full)
    parts = [raw.filter("src_row <= 70"), raw.filter("src_row > 70 and src_row <= 72"), raw.filter("src_row > 50")]
    assert all([incremental.add_delivery(spark, part, root) for part in parts])
    for name in [stages.PROCESSED, *marts.PUBLISHED]:
        same(spark, root, full, name)
    assert read_table(spark, root, stages.RAW).count() == raw.count()
    before = sorted(map(str, read_table(spark, root, stages.PROCESSED).collect()))
    assert not incremental.add_delivery(spark, parts[1], root) and not incremental.add_delivery(spark, raw.limit(0), root)
    assert sorted(map(str, read_table(spark, root, stages.PROCESSED).collect())) == before
    with pytest.raises(ValueError):
        incremental.add_delivery(spark, raw.withColumn("src_row", F.lit(0).cast("bigint")).limit(1), root)
