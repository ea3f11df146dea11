"""Ridge regression with the penalty as usually stated."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ridge(data: DataFrame, penalty: float) -> list[float]:
    """The coefficients w that minimize sum (target - features * w)^2 + penalty * sum w^2, without an intercept.

    Spark ML solves the normal equations up to 4,096 features and uses L-BFGS beyond. It scales the label to unit deviation before
    penalizing, so the penalty is passed as ``penalty * std(target) / n``.
    """
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("target").alias("sd")).first()
    regression = LinearRegression(
        featuresCol="features",
        labelCol="target",
        fitIntercept=False,
        standardization=False,
        elasticNetParam=0.0,
        regParam=penalty * (stats["sd"] or 1.0) / stats["n"],
        maxIter=500,
        tol=1e-12,
    )
    return [float(w) for w in regression.fit(data).coefficients.toArray()]
