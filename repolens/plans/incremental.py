"""Bringing the stored tables up to date with a new delivery, without loading or cleaning earlier rows again.

Under one root folder every delivery adds a partition to the raw table, to the features of its new
repositories and to the counts of their stars, forks and topics. The caps of the popularity score come
from all counts together. Only if they moved are earlier scores computed anew, from stored features. The
published tables are then rebuilt from the processed table.

A delivery is recorded when all its tables are stored. One that failed before can simply be added again:
its partitions are replaced.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from repolens.operators.cleaning import normalize_missing, validate
from repolens.operators.features import own_features, popularity_score, score_caps, score_values
from repolens.plans.stages import PROCESSED, RAW, load_stage
from repolens.schema import PROCESSED_COLUMNS, RAW_COLUMNS
from repolens.session import prepare
from repolens.sources.seen_names import first_new_rows, store_seen
from repolens.sources.tables import read_table, table_path

log = logging.getLogger("repolens.incremental")

FEATURES = "repo_features"
VALUES = "score_values"
NAMES = "seen_names"
DELIVERIES = "deliveries"
CAPS_SCHEMA = "p99_stars double, p99_forks double, max_topics int"


def _store(df: DataFrame, root: str, name: str, delivery: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path(root, name)}/delivery={delivery}")


def deliveries(spark: SparkSession, root: str) -> list[Row]:
    """The deliveries loaded so far, in order: number, last ``src_row`` and the caps after it."""
    try:
        return read_table(spark, root, DELIVERIES).orderBy("delivery").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _new_rows(spark: SparkSession, rows: DataFrame, root: str, last: int) -> DataFrame:
    """Rows beyond the last one loaded; those before it must be known, as a later row can't come first."""
    known = read_table(spark, root, RAW).select("src_row")
    unknown = rows.filter(F.col("src_row") <= last).select("src_row").join(known, "src_row", "left_anti")
    if not unknown.isEmpty():
        raise ValueError(f"the delivery has new rows numbered below {last}, the last row loaded")
    return rows.filter(F.col("src_row") > last)


def add_delivery(spark: SparkSession, rows: DataFrame, root: str, as_of: str | None = None) -> bool:
    """Add raw rows to all stored tables under ``root``; false if they were all loaded before.

    Afterwards every table holds what a full refresh over all deliveries gives; stored tables have the
    number of the ``delivery`` as an additional column. New rows must have larger ``src_row`` values
    than all loaded ones; rows that were loaded before are left out.
    """
    prepare(spark)
    done = deliveries(spark, root)
    number = len(done)
    if done:
        rows = _new_rows(spark, rows, root, done[-1]["last_row"])
        if rows.isEmpty():
            log.info("delivery %d: nothing new", number)
            return False
    _store(rows.select(*RAW_COLUMNS), root, RAW, number)
    added = read_table(spark, root, RAW).filter(F.col("delivery") == number).drop("delivery")

    names = table_path(root, NAMES)
    firsts = first_new_rows(normalize_missing(added), names, number)
    store_seen(firsts, names, number)
    _store(own_features(validate(firsts), as_of), root, FEATURES, number)

    features = read_table(spark, root, FEATURES)
    new = features.filter(F.col("delivery") == number)
    _store(score_values(new), root, VALUES, number)
    caps = score_caps(read_table(spark, root, VALUES)).first()
    moved = bool(done) and tuple(caps) != tuple(done[-1][c] for c in caps.__fields__)
    scored = popularity_score(features if moved else new, spark.createDataFrame([caps], CAPS_SCHEMA))
    if moved:
        (scored.select(*PROCESSED_COLUMNS, "delivery").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("delivery").parquet(table_path(root, PROCESSED)))
    else:
        _store(scored.select(*PROCESSED_COLUMNS), root, PROCESSED, number)
    load_stage(spark, root)

    last = added.agg(F.max("src_row")).first()[0]
    record = spark.createDataFrame([(last if last is not None else -1, *caps)], f"last_row bigint, {CAPS_SCHEMA}")
    _store(record, root, DELIVERIES, number)
    log.info("delivery %d: loaded, earlier scores %s", number, "changed" if moved else "kept")
    return True
