"""Results between the steps of an operator, kept in the cluster's shared folder."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from murmur.session import fresh_dir, ship_package


def free_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of steps that nothing refers to any more.

    Spark deletes them once the JVM of the driver has collected the step's plan, which may take hours; a plan is gone after two collections.
    """
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.2)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    The lineage ends there, so the loss of an executor never repeats earlier steps, whose shuffle files are freed.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    free_shuffles(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
