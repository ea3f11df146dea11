"""Writing tables partitioned by UTC date, safe to rerun and to stop at any moment."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeparts import utc_date
from murmur.session import exists, file_system, fresh_dir, read_text, write_bytes

DATE_PARTITION = "arrival_date"
PLAN = "_plan.json"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    system, hadoop_path = file_system(spark, path)
    return [status.getPath().getName() for status in system.listStatus(hadoop_path)] if system.exists(hadoop_path) else []


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Move partitions that were written whole, but not all moved in before a stop, to their places in the table at ``path``.

    The partitions that they replace stay under ``_old-...``, which readers of the table don't see, until somebody deletes them.
    """
    system, table = file_system(spark, path)
    child = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in folder_names(spark, path):
        if not folder.startswith("_new-") or not exists(spark, f"{path}/{folder}/{PLAN}"):
            continue
        run = folder.removeprefix("_new-")
        old = child(table, f"_old-{run}")
        system.mkdirs(old)
        for name in json.loads(read_text(spark, f"{path}/{folder}/{PLAN}")):
            current, new, kept = child(table, name), child(table, f"{folder}/{name}"), child(old, name)
            if system.exists(current) and not system.exists(kept) and (system.exists(new) or name not in folder_names(spark, f"{path}/{folder}")):
                system.rename(current, kept)
            if system.exists(new):
                system.rename(new, current)
        system.rename(child(table, folder), child(table, f"_done-{run}"))


def replace_partitions(df: DataFrame, path: str, column: str, replaces: Callable[[dt.date], bool] | None = None) -> DataFrame:
    """Write ``df`` partitioned by its date ``column``, replacing the dates that it holds, and return the whole table.

    ``replaces`` tells which other dates go too, because ``df`` is complete for them and has no rows there. New partitions are first written
    aside and take their places only once they are whole. Until then the table keeps the old ones, also if the job is stopped.
    A ``rebalance`` hint clusters rows by date so each task writes few files, while a date much larger than the others is split.
    """
    spark = df.sparkSession
    finish_replacements(spark, path)
    aside = f"{path}/_new-{uuid.uuid4().hex}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(aside)
    names = {name for name in folder_names(spark, aside) if "=" in name}
    for name in folder_names(spark, path):
        day = name.partition("=")[2]
        if replaces is not None and name.startswith(f"{column}=") and day[:1].isdigit() and replaces(dt.date.fromisoformat(day)):
            names.add(name)
    write_bytes(spark, f"{aside}/{PLAN}", json.dumps(sorted(names)).encode())
    finish_replacements(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, time_col: str, partition_col: str = DATE_PARTITION, whole: bool = False) -> DataFrame:
    """Write ``df`` partitioned by the UTC date of ``time_col`` and return the table.

    Only the dates present in ``df`` are replaced, so a rerun over the same input replaces rather than duplicates, and a
    backfill of some days leaves the other days alone. With ``whole``, ``df`` is the complete table: dates that it no longer holds go too.
    """
    return replace_partitions(df.withColumn(partition_col, utc_date(F.col(time_col))), path, partition_col, (lambda day: True) if whole else None)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there."""
    finish_replacements(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write rows that several later steps read to the shared work folder, and read them back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
