"""Finding whole minutes that hold no row inside a span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeparts import MICROS_PER_MINUTE


def missing_minutes(spark: SparkSession, minutes: DataFrame, col: str) -> DataFrame:
    """Minutes from the least to the greatest value of ``col`` (inclusive) that no row holds.

    ``col`` must hold minute-aligned timestamps. Only the two bounds reach the driver;
    the candidate minutes come from a distributed ``range`` and the present ones are
    removed with an anti join, so neither side is gathered into one task.
    """
    present = minutes.select(F.col(col)).where(F.col(col).isNotNull()).distinct()
    bounds = present.agg(
        F.min(F.unix_micros(F.col(col))).alias("lo"), F.max(F.unix_micros(F.col(col))).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], f"{col} TIMESTAMP")
    lo, hi = bounds["lo"] // MICROS_PER_MINUTE, bounds["hi"] // MICROS_PER_MINUTE
    every = spark.range(lo, hi + 1).select(F.timestamp_micros(F.col("id") * F.lit(MICROS_PER_MINUTE)).alias(col))
    return every.join(present, col, "left_anti")
