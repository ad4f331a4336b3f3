"""Topics for repositories that have none, found in their own names and descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.session import scratch_dir
from repolens.sources.tables import read_table, write_table

WORD = r"[\p{L}\p{M}\p{N}+#]+"


def words(text: Column) -> Column:
    """Longest runs of letters, marks, numbers, + and #, in lower case; NULL has none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


def topics_in_use(processed: DataFrame) -> DataFrame:
    """One row per topic: its words, most used spelling and number of repositories.

    Spellings with the same words in the same order are one topic. On ties the first spelling in
    code-point order is used; a repository with several spellings counts once.
    """
    key = lambda topic: F.array_join(words(topic), " ")
    spellings = processed.select(F.explode(F.array_distinct("topics_list")).alias("topic")).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    named = spellings.groupBy(key(F.col("topic")).alias("key")).agg(F.min(F.struct(-F.col("n"), "topic")).getField("topic").alias("topic"))
    repos = processed.select(F.explode(F.array_distinct(F.transform("topics_list", key))).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("nb_repos"))
    return named.filter("key <> ''").join(repos, "key")


def suggest_topics(processed: DataFrame) -> DataFrame:
    """Each repository without topics with every topic whose words its name or description holds side by side.

    Texts are cut into words once. Runs of words are only formed in the lengths that topics have, and
    repeats within a repository are dropped before the join, so a frequent word costs one row per repository.
    """
    spark = processed.sparkSession
    scratch = scratch_dir(spark, "topics")
    write_table(topics_in_use(processed), scratch, "topics")  # stored, so that Spark knows whether it can be broadcast
    topics = read_table(spark, scratch, "topics")
    lengths = [r[0] for r in topics.select(F.size(F.split("key", " "))).distinct().collect()]  # few: word counts of topics

    def runs(found: str) -> list[Column]:
        run = lambda n: F.transform(F.sequence(F.lit(1), F.size(found) - n + 1), lambda at: F.array_join(F.slice(found, at, F.lit(n)), " "))
        return [F.when(F.size(found) >= n, run(n)).otherwise(F.array().cast("array<string>")) for n in lengths or [1]]

    bare = processed.filter(F.coalesce(F.size("topics_list"), F.lit(0)) <= 0)
    # A projection of its own: within the runs, the words would be looked for again at every word.
    texts = bare.select("full_name", words(F.col("repo_name")).alias("in_name"), words(F.col("description")).alias("in_text"))
    held = texts.select("full_name", F.explode(F.array_distinct(F.flatten(F.array(*runs("in_name"), *runs("in_text"))))).alias("key"))
    return held.join(topics, "key").select("full_name", "topic", "nb_repos")
