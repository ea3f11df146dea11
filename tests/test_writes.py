"""Writing jobs: reruns replace rather than duplicate, and day ranges touch only their days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmur.plans import backfill, deletes, messages, rolling, store
from murmur.sinks import tables


def test_daily_report_range_rerun_touches_only_its_days(spark, sf_small, tmp_path):
    out = str(tmp_path / "report")
    full = backfill.daily_window_report(spark, sf_small, out)
    days = sorted({r["day"] for r in full.select("day").collect()})
    assert len(days) >= 3
    before = sorted(tuple(r) for r in full.collect())
    middle = days[1]
    again = backfill.daily_window_report(spark, sf_small, out, first_day=middle, last_day=middle)
    assert sorted(tuple(r) for r in again.collect()) == before
    expected = sorted(tuple(r) for r in rolling.window_rollup(spark, sf_small).collect())
    assert sorted(tuple(r)[1:] for r in again.collect()) == expected


def test_day_range_reads_only_what_it_needs(spark, sf_small):
    day = dt.date(2026, 3, 3)
    windows = backfill.daily_windows(spark, sf_small, day, day)
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(arrival_ts), GreaterThanOrEqual(arrival_ts" in plan
    got = {r["window_start"]: tuple(r)[3:] for r in windows.collect()}
    full = rolling.window_rollup(spark, sf_small).where(F.to_date("window_start") == F.lit(day))
    assert got == {r["window_start"]: tuple(r)[2:] for r in full.collect()}


def test_message_landing_rerun_does_not_duplicate(spark, sf_small, tmp_path):
    out = str(tmp_path / "landing")
    first = messages.message_ingest(spark, sf_small, out).count()
    second = messages.message_ingest(spark, sf_small, out)
    assert second.count() == first == second.select("msg_seq").distinct().count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.where(~F.col("status").isin("malformed", "no_language")).count() == 0


def test_deduplicated_store_keeps_one_copy_per_window(spark, sf_small, tmp_path):
    cleaned = str(tmp_path / "store")
    report = store.stored_window_dedup(spark, sf_small, cleaned)
    kept = spark.read.parquet(cleaned)
    bounded = kept.where(F.col("window_start").isNotNull())
    assert bounded.count() == report.count() == bounded.select("window_start", "window_end").distinct().count()
    assert set(r["doc_id"] for r in bounded.collect()) == set(r["keep_doc_id"] for r in report.collect())


def test_backfill_from_landed_table_matches_raw(spark, sf_small, tmp_path):
    out = str(tmp_path / "landing")
    messages.message_ingest(spark, sf_small, out)
    day = dt.date(2026, 3, 3)
    landed = backfill.daily_windows_from_landed(spark, f"{out}/messages", sf_small, day, day)
    raw = backfill.daily_windows(spark, sf_small, day, day)
    assert sorted(landed.collect()) == sorted(raw.collect())
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_date" in plan and "from_json" not in plan
    full = sorted(backfill.daily_windows_from_landed(spark, f"{out}/messages", sf_small).collect())
    assert full == sorted(backfill.daily_windows(spark, sf_small).collect())


STORED = (
    "doc_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, post_count BIGINT, positive BIGINT, neutral BIGINT, "
    "negative BIGINT, written_at TIMESTAMP"
)
NOON = dt.datetime(2024, 1, 1, 12, 0)


def window(day, totals=(1, 1, 0, 0)):
    start = NOON + dt.timedelta(days=day)
    return (start, start + dt.timedelta(minutes=15), *totals)


def feed_folder(spark, root, sf_small, name, rows):
    """A data folder with the given messages and stored documents and the usual word list."""
    folder = f"{root}/{name}"
    spark.createDataFrame(rows, "msg_seq BIGINT, msg_key STRING, arrival_ts TIMESTAMP, value STRING").write.parquet(f"{folder}/feed_messages.parquet")
    spark.read.parquet(f"{sf_small}/lexicon_terms.parquet").write.parquet(f"{folder}/lexicon_terms.parquet")
    stored = [("a", *window(9), NOON), ("b", *window(9), NOON + dt.timedelta(days=1)), ("old", None, None, None, 5, 5, 5, NOON)]
    spark.createDataFrame(stored, STORED).write.parquet(f"{folder}/stored_windows.parquet")
    return folder


# Message made up for the test.
POST = '{"id":1,"text":"Fine.","user":{"id":10,"lang":"en"}}'


def test_store_keeps_earlier_merges_and_reruns_change_nothing(spark, sf_small, tmp_path):
    first = feed_folder(spark, tmp_path, sf_small, "first", [(1, None, NOON, POST)])
    second = feed_folder(spark, tmp_path, sf_small, "second", [(2, None, NOON + dt.timedelta(days=1), POST)])
    target = str(tmp_path / "store")
    assert store.window_documents_upsert(spark, first, target).where("source = 'computed'").count() == 15
    merged = store.window_documents_upsert(spark, second, target)
    assert {tuple(r) for r in merged.groupBy("source").count().collect()} == {("computed", 15), ("stored", 16)}
    before = sorted(map(str, spark.read.parquet(target).collect()))
    assert len(before) == 15 + 15 + 1 + 1  # both days, the window stored twice, and the document without bounds
    store.window_documents_upsert(spark, second, target).count()
    assert sorted(map(str, spark.read.parquet(target).collect())) == before


def test_dedup_deletes_copies_from_the_store(spark, sf_small, tmp_path):
    folder = feed_folder(spark, tmp_path, sf_small, "data", [(1, None, NOON, POST)])
    target = str(tmp_path / "store")
    for copies in (2, 1):
        report = store.stored_window_dedup(spark, folder, target).collect()
        assert [(r["keep_doc_id"], r["copies"]) for r in report] == [("b", copies)]
        assert {r["doc_id"] for r in spark.read.parquet(target).collect()} == {"b", "old"}


def test_corrected_day_leaves_no_old_quarantine(spark, sf_small, tmp_path):
    bad = feed_folder(spark, tmp_path, sf_small, "bad", [(1, None, NOON, "{"), (2, None, NOON + dt.timedelta(days=1), "")])
    good = feed_folder(spark, tmp_path, sf_small, "good", [(1, None, NOON, POST)])
    out = str(tmp_path / "landing")
    messages.message_ingest(spark, bad, out)
    assert {r["value"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"{", ""}
    messages.message_ingest(spark, good, out)
    assert {r["value"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {""}


def test_documents_with_one_bound_stay(spark, sf_small, tmp_path):
    folder = feed_folder(spark, tmp_path, sf_small, "data", [(1, None, NOON, POST)])
    half = [("start only", NOON + dt.timedelta(days=9), None, None, 1, 1, 1, NOON), ("end only", None, NOON, None, 1, 1, 1, NOON)]
    spark.createDataFrame(half, STORED).write.mode("append").parquet(f"{folder}/stored_windows.parquet")
    for job in (store.stored_window_dedup, store.window_documents_upsert):
        target = f"{tmp_path}/{job.__name__}"
        job(spark, folder, target).count()
        assert {"start only", "end only", "b"} <= {r["doc_id"] for r in spark.read.parquet(target).collect()}


def test_days_that_became_empty_leave_the_report(spark, sf_small, tmp_path):
    two_days = [(1, None, NOON, POST), (2, None, NOON + dt.timedelta(days=1), POST)]
    full = feed_folder(spark, tmp_path, sf_small, "full", two_days)
    less = feed_folder(spark, tmp_path, sf_small, "less", [])
    out = str(tmp_path / "report")
    assert backfill.daily_window_report(spark, full, out).count() == 30
    rest = backfill.daily_window_report(spark, less, out, NOON.date(), NOON.date())
    assert {r["day"] for r in rest.collect()} == {NOON.date() + dt.timedelta(days=1)}
    assert backfill.daily_window_report(spark, less, out).count() == 0


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_a_stopped_write_loses_no_day(spark, tmp_path, monkeypatch, moves):
    def table(*values):
        return spark.createDataFrame([(NOON + dt.timedelta(days=k), v) for k, v in enumerate(values)], "at TIMESTAMP, n INT")

    class Stopping:
        """A file system that stops the job after some moves."""

        def __init__(self, system):
            self.system = system

        def __getattr__(self, name):
            return getattr(self.system, name)

        def rename(self, *paths):
            if not left:
                raise InterruptedError
            left.pop()
            return self.system.rename(*paths)

    path, left = str(tmp_path / "table"), [None] * moves
    tables.write_partitioned(table(1, 2, 3), path, "at")
    usual = tables.file_system
    monkeypatch.setattr(tables, "file_system", lambda *a: (Stopping(usual(*a)[0]), usual(*a)[1]))
    with pytest.raises(InterruptedError):
        tables.write_partitioned(table(10, 20), path, "at")
    monkeypatch.setattr(tables, "file_system", usual)
    assert sorted(r["n"] for r in tables.read_if_written(spark, path).collect()) == [3, 10, 20]
    assert sorted(r["n"] for r in tables.write_partitioned(table(5), path, "at", whole=True).collect()) == [5]
    assert sorted(r["n"] for r in spark.read.parquet(path).collect()) == [5]


def test_writing_jobs_accept_feeds_without_their_rows(spark, sf_small, tmp_path):
    clean = feed_folder(spark, tmp_path, sf_small, "clean", [(1, None, NOON, POST)])
    empty = feed_folder(spark, tmp_path, sf_small, "none", [])
    spark.createDataFrame([], STORED).write.mode("overwrite").parquet(f"{empty}/stored_windows.parquet")
    assert messages.message_quarantine(spark, clean).count() == 0
    assert messages.message_ingest(spark, empty).count() == 0
    assert deletes.compliance_purge(spark, empty).count() == 0
    assert deletes.post_archive_upsert(spark, empty).count() == 0
    assert store.stored_window_dedup(spark, empty).count() == 0
    assert store.window_documents_upsert(spark, empty).count() == 0
    spark.read.parquet(f"{clean}/feed_messages.parquet").write.mode("overwrite").parquet(f"{tmp_path}/posts/feed_messages.parquet")
    for name in ("lexicon_terms", "stored_windows"):
        spark.read.parquet(f"{empty}/{name}.parquet").write.parquet(f"{tmp_path}/posts/{name}.parquet")
    assert store.window_documents_upsert(spark, f"{tmp_path}/posts").count() == 15
