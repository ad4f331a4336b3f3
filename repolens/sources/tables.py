"""Reading and writing named tables under a root folder, as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table; Parquet keeps lists and types, so nothing is re-derived."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Replace a named table in full, so a rerun never appends."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_table_counted(df: DataFrame, root: str, name: str) -> int:
    """Replace a named table and return the number of rows written.

    The count is observed while the rows are written (``DataFrame.observe``),
    so the table is not read back to count it.
    """
    obs = Observation(f"rows_{name}")
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name)
    return int(obs.get["rows"])


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when a complete table is stored: Spark writes the ``_SUCCESS`` marker
    only after every task of the write has committed."""
    try:
        spark.read.text(f"{table_path(root, name)}/_SUCCESS").limit(1).collect()
    except AnalysisException:
        return False
    return True
