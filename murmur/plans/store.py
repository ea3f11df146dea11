"""The result store: duplicate documents, gaps, drift against a recomputation, and upserts.

The store held one document per window, inserted without a key, so replays left
copies. Here the window bounds are the document's identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeparts import duration_micros, utc_date
from murmur.operators import windows as W
from murmur.operators.gaps import missing_minutes
from murmur.plans.common import english_tallies
from murmur.plans.rolling import window_rollup
from murmur.session import fresh_dir
from murmur.sinks.documents import StoreOptions, document_folder, document_key
from murmur.sinks.tables import read_if_written, saved, write_partitioned
from murmur.sources import read_stored_windows

DAY = "day"
COUNTERS = ("post_count", "positive", "neutral", "negative")


def bounded(stored: DataFrame) -> DataFrame:
    """Stored documents that carry window bounds (legacy counter-only documents excluded)."""
    return stored.where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())


def kept_copies(stored: DataFrame, keys=("window_start", "window_end")) -> DataFrame:
    """One document per window: the latest ``written_at``, ties by the greater ``doc_id``."""
    latest = bounded(stored).groupBy(*keys).agg(
        F.max_by(F.struct(*stored.columns), F.struct("written_at", "doc_id")).alias("doc"), F.count(F.lit(1)).alias("copies")
    )
    return latest.select(*[F.col(f"doc.{c}").alias(c) for c in stored.columns], "copies")


def open_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """The documents of the store folder, partitioned by the day their window starts on.

    A store that doesn't exist yet is first filled with the stored documents of ``data_dir``.
    """
    stored = read_if_written(spark, store_dir)
    return write_partitioned(read_stored_windows(spark, data_dir), store_dir, "window_start", DAY) if stored is None else stored


def without_bounds(stored: DataFrame) -> DataFrame:
    """Stored documents that lack one window bound or both; they are copies of no other."""
    return stored.where(F.col("window_start").isNull() | F.col("window_end").isNull())


def stored_window_dedup(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Windows the insert-only sink stored more than once, with the copy to keep.

    The other copies are deleted from the store; only days that hold such copies are rewritten, and documents without
    window bounds stay. The report names all windows.
    """
    store_dir = store_dir or fresh_dir(spark, "window-store")
    stored = open_store(spark, data_dir, store_dir)
    report = kept_copies(stored).select(DAY, "window_start", "window_end", F.col("doc_id").alias("keep_doc_id"), "copies")
    report = saved(report, "stored-copies")
    days = report.where("copies > 1").select(DAY).distinct()
    affected = stored.join(days, DAY, "left_semi")
    write_partitioned(kept_copies(affected).drop("copies").unionByName(without_bounds(affected)), store_dir, "window_start", DAY)
    return report.drop(DAY)


def stored_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes inside the stored period with no window document starting there."""
    starts = bounded(read_stored_windows(spark, data_dir)).select("window_start")
    return missing_minutes(spark, starts, "window_start")


def windows_between(spark: SparkSession, data_dir: str, first_start, last_start) -> DataFrame:
    """Recomputed windows starting in ``[first_start, last_start]``.

    Such windows hold only rows that arrived from ``first_start`` to 15 minutes past
    ``last_start``; that arrival-time range reaches the Parquet scan, so only the part
    of the feed that overlaps the period is read and decoded.
    """
    end = F.lit(last_start) + F.expr(f"INTERVAL {duration_micros(W.WINDOW_SIZE) // 1_000_000} SECONDS")
    tallies = english_tallies(spark, data_dir).where(
        (F.col("arrival_ts") >= F.lit(first_start)) & (F.col("arrival_ts") < end)
    )
    windows = W.sliding_counts(tallies, sums=("positive", "neutral", "negative"))
    return windows.where(F.col("window_start").between(F.lit(first_start), F.lit(last_start)))


def stored_window_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored windows against a recomputation from the feed, for windows present in both.

    Only the stored period is recomputed; its two bounds are the only values that
    reach the driver.
    """
    stored = kept_copies(read_stored_windows(spark, data_dir), keys=("window_start",))
    span = stored.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
    if span["lo"] is None:
        computed = window_rollup(spark, data_dir).limit(0)
    else:
        computed = windows_between(spark, data_dir, span["lo"], span["hi"])
    joined = stored.select("window_start", *[F.col(c).alias(f"stored_{c}") for c in COUNTERS]).join(
        computed.select("window_start", *[F.col(c).alias(f"computed_{c}") for c in COUNTERS]), "window_start"
    )
    differs = (
        (F.col("stored_positive") != F.col("computed_positive"))
        | (F.col("stored_neutral") != F.col("computed_neutral"))
        | (F.col("stored_negative") != F.col("computed_negative"))
        | F.coalesce(F.col("stored_post_count") != F.col("computed_post_count"), F.lit(False))
    )
    return joined.select(
        "window_start",
        "stored_post_count",
        "computed_post_count",
        "stored_positive",
        "computed_positive",
        "stored_neutral",
        "computed_neutral",
        "stored_negative",
        "computed_negative",
        differs.alias("differs"),
    )


def merge_windows(current: DataFrame, computed: DataFrame) -> DataFrame:
    """``current`` documents, one for each window start, after the computed windows have replaced theirs.

    The id of a computed document follows from its window bounds. A document that was computed before with the same
    totals stays as it is, time of writing included, so a second merge of the same windows changes nothing.
    """
    name = F.substring(F.sha2(document_key(F.col("window_start"), F.col("window_end")), 256), 1, 24)
    fresh = computed.withColumns({"doc_id": name, "written_at": F.current_timestamp()})
    columns = ("doc_id", "window_start", "window_end", *COUNTERS, "written_at")
    old = current.select("window_start", F.struct(*columns).alias("old"))
    new = fresh.select("window_start", F.struct(*columns).alias("new"))
    same = F.lit(True)
    for column in ("doc_id", *COUNTERS):
        same = same & F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    document = F.when(F.col("new").isNull() | same, F.col("old")).otherwise(F.col("new"))
    return old.join(new, "window_start", "full_outer").select(document.alias("doc")).select("doc.*")


def window_documents_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None, options: StoreOptions | None = None) -> DataFrame:
    """Merge freshly computed windows into the store so each window has one current document.

    The store is the folder ``store_dir``, or the one that ``options`` name; they are checked before anything
    is read. Only days with computed windows or with several copies of a window are rewritten. All other
    documents stay, those of earlier merges and those without window bounds included. Returns the store's
    documents with window bounds; ``source`` tells whether this run computed the window.
    """
    if options is not None:
        store_dir = document_folder(options.validate())
    store_dir = store_dir or fresh_dir(spark, "window-store")
    computed = saved(window_rollup(spark, data_dir), "computed-windows")
    stored = open_store(spark, data_dir, store_dir)
    copies = bounded(stored).groupBy(DAY, "window_start").count().where("count > 1").select(DAY)
    days = computed.select(utc_date(F.col("window_start")).alias(DAY)).union(copies).distinct()
    affected = stored.join(days, DAY, "left_semi")
    current = kept_copies(affected, keys=("window_start",))
    documents = merge_windows(current, computed)
    rest = without_bounds(affected).select(*documents.columns)
    merged = bounded(write_partitioned(documents.unionByName(rest), store_dir, "window_start", DAY))
    source = F.when(F.col("fresh"), "computed").otherwise("stored").alias("source")
    marked = merged.join(computed.select("window_start", F.lit(True).alias("fresh")), "window_start", "left")
    return marked.select("window_start", "window_end", *COUNTERS, source)
