"""repolens: analytics over catalogues of software repositories, built on Spark.

The package turns raw repository listings (delivered CSV files or a raw
table) into a cleaned, feature-rich processed table and a set of published
tables: one staging table, two intermediate tables and thirteen marts.  It
also provides profiling queries, chart data, report measures under saved
slicer states, approximate statistics and streaming ingestion.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

from repolens.schema import AS_OF_DEFAULT

__all__ = ["AS_OF_DEFAULT"]
