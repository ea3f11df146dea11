"""An archive of distinct posts keyed by post id, merged batch by batch.

Layout under ``archive_dir`` (plain Parquet, no table format needed):

* ``deliveries/`` -- one row per delivered post (``msg_seq, id, user_id, user_lang,
  arrival_ts``). A batch appends only deliveries whose ``msg_seq`` is not there yet, so
  rerunning a batch or merging overlapping batches adds nothing twice.
* ``deletions/``  -- one row per delete notice naming a post (``msg_seq, id,
  arrival_ts``), deduplicated the same way.
* ``posts/``      -- the archive itself: one row per post id with its account, first and
  last arrival, number of deliveries, and whether any delete notice names it.

All three are partitioned by the day on which a post was created, as its id tells: the upper
bits of an id are a time in milliseconds. A merge reads and rewrites only the days of the
posts that its batch delivers or deletes, whatever the size of the archive. Those days are
recomputed from the two logs, so a merge interrupted half-way is repaired by running it
again, and a notice that arrives after its post updates the mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.decode import STATUS_DELETE, STATUS_POST
from murmur.sinks.tables import read_if_written, replace_partitions, saved

DELIVERY_COLUMNS = ("msg_seq", "id", "user_id", "user_lang", "arrival_ts")
DELETION_COLUMNS = ("msg_seq", "id", "arrival_ts")
ARCHIVE_COLUMNS = ("id", "user_id", "user_lang", "first_arrival", "last_arrival", "deliveries", "deleted")
ID_DAY = "id_day"
# Ids hold a count within the millisecond in this many lower bits.
SEQUENCE_BITS = 22
DAY_MILLIS = 86_400_000


def id_day(post_id: Column) -> Column:
    """Days from the ids' own first day to the post's creation, or -1 for ids that are no 64-bit numbers: at most 25,500 values a sign."""
    millis = F.shiftright(post_id.try_cast("bigint"), SEQUENCE_BITS)
    return F.coalesce(F.floor(millis / F.lit(DAY_MILLIS)).cast("int"), F.lit(-1))


def _append_new(spark: SparkSession, rows: DataFrame, path: str, days: list[int]) -> None:
    """Append the rows whose ``msg_seq`` the log at ``path`` does not hold yet."""
    existing = read_if_written(spark, path)
    if existing is not None:
        rows = rows.join(existing.where(F.col(ID_DAY).isin(days)).select("msg_seq"), "msg_seq", "left_anti")
    rows.dropDuplicates(["msg_seq"]).hint("rebalance", ID_DAY).write.mode("append").partitionBy(ID_DAY).parquet(path)


def merge_posts(spark: SparkSession, archive_dir: str, decoded_batch: DataFrame) -> None:
    """Merge one batch of decoded messages into the archive."""
    named = F.when(F.col("status") == STATUS_POST, F.col("id")).when(F.col("status") == STATUS_DELETE, F.col("deleted_id"))
    batch = decoded_batch.select("msg_seq", named.alias("id"), "user_id", "user_lang", "arrival_ts", "status", id_day(named).alias(ID_DAY))
    batch = saved(batch.where(F.col("id").isNotNull()), "archive-batch")
    days = [r[0] for r in batch.select(ID_DAY).distinct().collect()]
    deliveries = batch.where(F.col("status") == STATUS_POST).select(*DELIVERY_COLUMNS, ID_DAY)
    deletions = batch.where(F.col("status") == STATUS_DELETE).select(*DELETION_COLUMNS, ID_DAY)
    _append_new(spark, deliveries, f"{archive_dir}/deliveries", days)
    _append_new(spark, deletions, f"{archive_dir}/deletions", days)
    rebuild_days(spark, archive_dir, days)


def archive_from_logs(deliveries: DataFrame, deletions: DataFrame | None) -> DataFrame:
    """The per-post archive computed from the delivery and deletion logs."""
    # Account fields come from the first delivery carrying them (a repeated id carries the same post).
    merged = deliveries.groupBy("id").agg(
        F.min(F.struct("arrival_ts", "msg_seq")).alias("first"),
        F.max("arrival_ts").alias("last_arrival"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("user_id", F.struct(F.col("user_id").isNull(), "arrival_ts", "msg_seq")).alias("user_id"),
        F.min_by("user_lang", F.struct(F.col("user_lang").isNull(), "arrival_ts", "msg_seq")).alias("user_lang"),
    )
    if deletions is not None:
        withdrawn = deletions.select("id").distinct().withColumn("deleted", F.lit(True))
        merged = merged.join(withdrawn, "id", "left")
    else:
        merged = merged.withColumn("deleted", F.lit(None).cast("boolean"))
    return merged.select(
        "id",
        "user_id",
        "user_lang",
        F.col("first.arrival_ts").alias("first_arrival"),
        "last_arrival",
        "deliveries",
        F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted"),
    )


def rebuild_days(spark: SparkSession, archive_dir: str, days: list[int]) -> None:
    """Replace the archive's posts of the given days by what the logs hold of them."""
    deliveries = read_if_written(spark, f"{archive_dir}/deliveries")
    if deliveries is None:
        return
    touched = F.col(ID_DAY).isin(days)
    deletions = read_if_written(spark, f"{archive_dir}/deletions")
    archive = archive_from_logs(deliveries.where(touched), None if deletions is None else deletions.where(touched))
    replace_partitions(archive.withColumn(ID_DAY, id_day(F.col("id"))), f"{archive_dir}/posts", ID_DAY)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    archive = read_if_written(spark, f"{archive_dir}/posts")
    if archive is None:
        return spark.createDataFrame(
            [],
            "id STRING, user_id STRING, user_lang STRING, first_arrival TIMESTAMP, "
            "last_arrival TIMESTAMP, deliveries BIGINT, deleted BOOLEAN",
        )
    return archive.select(*ARCHIVE_COLUMNS)
