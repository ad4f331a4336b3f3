"""Which staging attributes predict a high star count.

A key-influencers visual fits a logistic regression of a binary target on
categorical factors.  The same is done here with Spark MLlib, trained on the
whole staging table: the target is a star count in the top quarter (at or
above the exact 75th percentile), each factor value is one-hot encoded, and
the fitted coefficients are reported per value next to the observed rate of
high-star repositories.  Factors are ranked by their strongest value.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.measures import INFLUENCE_FACTORS

HIGH_QUANTILE = 0.75


def _value_text(c):
    """Factor values as non-empty text: NULL and empty text get visible names."""
    t = c.cast("string")
    return F.when(t.isNull(), F.lit("(missing)")).when(t == "", F.lit("(blank)")).otherwise(t)


def star_influencers_model(stg: DataFrame, factors=INFLUENCE_FACTORS, reg: float = 0.01,
                           max_iter: int = 100) -> DataFrame:
    """Per factor value: repositories, share with high stars, fitted coefficient and odds ratio,
    the factor's influence (largest absolute coefficient) and its rank."""
    threshold = stg.agg(F.percentile(F.col("stars").cast("double"), HIGH_QUANTILE)).scalar()
    data = stg.select(
        (F.col("stars").cast("double") >= threshold).cast("double").alias("label"),
        *[_value_text(F.col(f)).alias(f) for f in factors],
    )
    # One multi-column indexer: a single pass over the data for all factors.
    indexer = StringIndexer(inputCols=list(factors), outputCols=[f"{f}__idx" for f in factors],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"{f}__idx" for f in factors],
                            outputCols=[f"{f}__vec" for f in factors], dropLast=False)
    assembler = VectorAssembler(inputCols=[f"{f}__vec" for f in factors], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=max_iter, standardization=True)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(data)
    coefs = model.stages[-1].coefficients.toArray().tolist()
    rows, pos = [], 0
    for f, labels_of in zip(factors, model.stages[0].labelsArray):
        labels = list(labels_of) + ["(unseen)"]
        for value in labels:
            c = float(coefs[pos])
            rows.append((f, value, c, math.exp(c)))
            pos += 1
    spark = stg.sparkSession
    fitted = spark.createDataFrame(rows, "factor string, value string, coefficient double, odds_ratio double")
    long = data.unpivot(["label"], list(factors), "factor", "value")
    observed = long.groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("nb_repos"), F.avg("label").alias("high_star_share"))
    out = observed.join(fitted, ["factor", "value"], "inner")
    influence = F.max(F.abs("coefficient")).over(Window.partitionBy("factor"))
    out = out.withColumn("factor_influence", influence)
    ranks = (out.select("factor", "factor_influence").distinct()
                .withColumn("factor_rank", F.rank().over(Window.orderBy(F.desc("factor_influence"))).cast("int"))
                .select("factor", "factor_rank"))
    return (out.join(ranks, "factor")
               .select("factor_rank", "factor", "value", "nb_repos", "high_star_share",
                       "coefficient", "odds_ratio", "factor_influence")
               .orderBy("factor_rank", F.desc("coefficient"), "value"))
