"""Raw JSON lines as a feed, the caller's own model on a stream, and progress reports. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from murmur.operators.model import register_model_kind, save_python_model
from murmur.sinks.documents import StoreOptions
from murmur.sources import text_messages
from murmur.sources.tables import FEED_SCHEMA
from murmur.streaming import reports
from murmur.streaming import rolling as RS

LINES = {
    "hour=2024-01-01T05": [
        '{"id":1,"text":"a","user":{"id":12345678901234567890,"lang":"en"}}\r',
        "",
        '{"delete":{"status":{"id":1,"user_id":77}}}',
        "{'user':{'id':1}}",
        "",
    ],
    "hour=2024-01-01T06": ['{"scrub_geo":{"user_id":8}}', '{"status_withheld":{"user_id":9}}', '{"limit":{"track":3}}', '{"user":"x"}', '{"user":{"id":4}} x'],
}
KEYS = {LINES["hour=2024-01-01T05"][0]: "12345678901234567890", LINES["hour=2024-01-01T05"][2]: "77"}
KEYS |= {LINES["hour=2024-01-01T06"][0]: "8", LINES["hour=2024-01-01T06"][1]: "9"}


def write_lines(folder, names):
    for name in names:
        os.makedirs(folder / name, exist_ok=True)
        (folder / name / "part.txt").write_bytes("".join(line + "\n" for line in LINES[name]).encode())


def test_stored_lines_have_the_same_numbers_on_every_run(spark, tmp_path):
    write_lines(tmp_path, LINES)
    runs = [sorted(tuple(r) for r in text_messages(spark, f"{tmp_path}/*").select("msg_seq", "msg_key", "value").collect()) for _ in range(2)]
    assert runs[0] == runs[1]
    assert [(r[0], r[2]) for r in runs[0]] == list(enumerate(line for name in sorted(LINES) for line in LINES[name]))


def message(minute, text):
    return (minute, "1", dt.datetime(2024, 1, 1, 12, minute), f'{{"id":{minute},"text":"{text}","user":{{"id":1,"lang":"en"}}}}')


def test_a_model_saved_again_takes_effect_at_the_next_start(spark, tmp_path):
    class Shout:
        """Calls sentences with the given word positive, and all others negative."""

        def __init__(self, spec):
            self.word = spec["word"]

        def predict(self, texts):
            return ["Positive" if self.word in text else "Negative" for text in texts]

    register_model_kind("shout", Shout)
    landing, beats, model = f"{tmp_path}/landing", f"{tmp_path}/beats", f"{tmp_path}/model"
    os.makedirs(beats)
    options = StoreOptions(database="d", collection="c", uri=f"file:{tmp_path}/store")

    def start():
        return RS.start_rolling_sentiment(spark, f"{landing}/*", beats, f"{tmp_path}/ck", model, options)

    save_python_model(spark, model, "shout", word="ja")
    spark.createDataFrame([message(0, "ja. nein."), message(1, "ja.")], FEED_SCHEMA).write.parquet(f"{landing}/0")
    start().awaitTermination()
    save_python_model(spark, model, "shout", word="nein")
    spark.createDataFrame([message(40, "ja. ja. nein.")], FEED_SCHEMA).write.parquet(f"{landing}/1")
    RS.drain(spark, start, beats)
    rows = {r.window_start: (r.positive, r.neutral, r.negative) for r in RS.read_documents(spark, options).collect()}
    assert len(rows) == 31
    assert rows[dt.datetime(2024, 1, 1, 12, 0)] == (2, 0, 1)
    assert rows[dt.datetime(2024, 1, 1, 12, 40)] == (1, 0, 2)


def test_lag_between_arrivals_and_watermark(spark, tmp_path):
    landing, beats = f"{tmp_path}/landing", f"{tmp_path}/beats"
    os.makedirs(beats)
    listener = reports.ReportFiles(spark, f"{tmp_path}/reports")
    spark.streams.addListener(listener)
    try:
        for number, rows in enumerate(([(9, None, dt.datetime(2024, 1, 1, 11), "")], [message(0, "a."), message(5, "b.")], [message(30, "c.")])):
            spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{landing}/{number}")
            query = RS.start_rolling_counts(spark, f"{landing}/*", beats, f"{tmp_path}/ck", f"{tmp_path}/out", delay="1 minute", name="counts")
            query.awaitTermination()
            assert listener.wait(query.id)
            listener.ended.clear()
    finally:
        spark.streams.removeListener(listener)
    rows = [tuple(r) for r in reports.lag_report(spark, f"{tmp_path}/reports").orderBy("batch_no").collect()]
    noon = dt.datetime(2024, 1, 1, 12)
    minutes = [noon + dt.timedelta(minutes=m) for m in (5, 30, 4)]
    assert rows == [("counts", 0, 1, dt.datetime(2024, 1, 1, 11), None, None), ("counts", 1, 2, minutes[0], None, None), ("counts", 2, 1, minutes[1], minutes[2], 26 * 60.0)]
