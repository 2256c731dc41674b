"""A chance of buying for each intent score, learned from all examples without sampling or a model.

The chance never falls as the score rises and is as close to the examples as such a function can be, so over
the examples it adds up to the number that bought.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_chance(pairs: DataFrame, examples: DataFrame, score: str = "score", bought: str = "label") -> DataFrame:
    """``pairs`` with the column ``chance``, fitted on the 0 or 1 in ``bought`` of ``examples``.

    A score that no example has takes the chance of the next lower one, or of the lowest; without examples the
    chance is null.  Examples are averaged per score first, so the fit sees a row per score.
    """
    by_score = examples.groupBy(F.col(score).cast("double").alias("score")).agg(F.avg(bought).alias("share"), F.count("*").cast("double").alias("n"))
    if by_score.isEmpty():
        return pairs.withColumn("chance", F.lit(None).cast("double"))
    fitted = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n").fit(by_score)
    starts, chances = fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()
    steps = Bucketizer(splits=[float("-inf"), *starts, float("inf")], inputCol="__score", outputCol="__step")
    placed = steps.transform(pairs.withColumn("__score", F.col(score).cast("double")))
    return placed.withColumn("chance", F.get(F.lit([chances[0], *chances]), F.col("__step").cast("int"))).drop("__score", "__step")
