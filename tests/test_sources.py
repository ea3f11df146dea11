"""Sources: raw JSON lines as messages, arrival stamping, and the command line."""

from __future__ import annotations

import subprocess
import sys

from murmur.operators import messages as M
from murmur.sources import text_messages
from murmur.sources.tables import stamp_arrival


def test_raw_json_lines_become_messages(spark, tmp_path):
    # Lines made up for the test: a post, a delete notice and a broken line.
    lines = [
        '{"id":1,"text":"Good.","user":{"id":10,"lang":"en"}}',
        '{"delete":{"status":{"id":1}}}',
        '{"id":2,"text":',
    ]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines) + "\n")
    feed = text_messages(spark, str(tmp_path))
    assert feed.columns == ["msg_seq", "msg_key", "arrival_ts", "value"]
    rows = M.decode_messages(feed).select("value", "status", "arrival_ts", "msg_seq").collect()
    assert sorted(r["status"] for r in rows) == ["delete", "malformed", "post"]
    assert all(r["arrival_ts"] is not None for r in rows)
    assert len({r["msg_seq"] for r in rows}) == 3


def test_stamp_arrival_keeps_a_supplied_time(spark):
    df = spark.createDataFrame([("x",)], "value STRING")
    assert "arrival_ts" in stamp_arrival(df).columns
    stamped = stamp_arrival(df)
    assert stamp_arrival(stamped) is stamped


def test_command_line_lists_jobs():
    out = subprocess.run([sys.executable, "-m", "murmur", "--list"], capture_output=True, text=True, check=True)
    names = out.stdout.split()
    assert "rolling_post_counts" in names and "rolling_sentiment" in names


def test_stream_launch_without_store_options_fails_before_starting(tmp_path):
    # Flags made up for the test; the password must never be echoed.
    cmd = [sys.executable, "-m", "murmur", "stream", "sentiment", "--landing", str(tmp_path), "--heartbeats",
           str(tmp_path), "--checkpoint", str(tmp_path), "--mongo-collection", "w", "--mongo-host", "h",
           "--mongo-user", "u", "--mongo-pass", "made-up-secret"]
    out = subprocess.run(cmd, capture_output=True, text=True)
    assert out.returncode == 2
    assert "no_database" in out.stderr and "made-up-secret" not in out.stderr + out.stdout


def test_stream_counts_from_the_command_line(spark, tmp_path):
    import datetime as dt
    import os

    from murmur.sources.tables import FEED_SCHEMA

    # Messages made up for the test.
    rows = [(1, "1", dt.datetime(2024, 1, 1, 12, 0), '{"id":1,"text":"Hi.","user":{"id":1,"lang":"en"}}'),
            (2, "2", dt.datetime(2024, 1, 1, 12, 3), '{"id":2,"text":"Yo.","user":{"id":2,"lang":"fr"}}')]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing"))
    os.makedirs(tmp_path / "beats")
    spark.createDataFrame([(-1, None, dt.datetime(2024, 1, 1, 13, 0), None)], FEED_SCHEMA).write.parquet(
        str(tmp_path / "beats" / "b0"))
    cmd = [sys.executable, "-m", "murmur", "stream", "counts", "--landing", str(tmp_path / "landing"),
           "--heartbeats", str(tmp_path / "beats" / "b0"), "--checkpoint", str(tmp_path / "ck"),
           "--out", str(tmp_path / "out"), "--once", "--master", "local[2]"]
    subprocess.run(cmd, capture_output=True, text=True, check=True, timeout=600)
    out = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(out) == 15 and all(r["post_count"] == 1 for r in out)


def test_work_files_go_through_hadoop(spark, tmp_path):
    import murmur.session as session

    uri = f"file://{tmp_path}/remote/model.json"
    session.write_bytes(spark, uri, b'{"kind": "lexicon", "weights": {"good": 2}}')
    assert session.read_text(spark, uri) == '{"kind": "lexicon", "weights": {"good": 2}}'
