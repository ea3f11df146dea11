"""Progress reports of standing queries as a table: how far the watermark lags behind the newest message.

Spark keeps the last 100 reports of a query. The listener here files every one of them, so a job can be judged over weeks.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from murmur.session import write_bytes
from murmur.streaming.rolling import ARRIVALS

REPORT_SCHEMA = "job STRING, batch_id BIGINT, messages BIGINT, newest_arrival_us BIGINT, watermark STRING"


class ReportFiles(StreamingQueryListener):
    """Writes a report for each micro-batch of the named queries to ``folder``; a repeated batch replaces its report."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self.ended.setdefault(str(event.id), threading.Event())

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        arrivals = progress.observedMetrics.get(ARRIVALS)
        if progress.name and arrivals:
            report = {"job": progress.name, "batch_id": progress.batchId, **arrivals.asDict(), "watermark": progress.eventTime.get("watermark")}
            write_bytes(self.spark, f"{self.folder}/{progress.name}-{progress.batchId:09d}.json", json.dumps(report).encode())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.setdefault(str(event.id), threading.Event()).set()

    def wait(self, query_id: str, seconds: float = 60) -> bool:
        """Wait until the last report of a stopped query is filed."""
        return self.ended.setdefault(str(query_id), threading.Event()).wait(seconds)


def lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per job and micro-batch that held messages, numbered from 0 in their order.

    Returns job, batch_no, messages, newest_arrival, watermark (the time before which the job took its input as complete; null until
    the first English post) and lag_s, the seconds between the two. Heartbeats that come more rarely than the lag should be leave windows open.
    """
    reports = spark.read.schema(REPORT_SCHEMA).json(folder).where("messages > 0")
    newest = F.timestamp_micros("newest_arrival_us")
    mark = F.to_timestamp("watermark")
    mark = F.when(F.unix_micros(mark) > 0, mark)
    return reports.select(
        "job",
        (F.row_number().over(Window.partitionBy("job").orderBy("batch_id")) - 1).cast("long").alias("batch_no"),
        "messages",
        newest.alias("newest_arrival"),
        mark.alias("watermark"),
        ((F.col("newest_arrival_us") - F.unix_micros(mark)) / 1e6).alias("lag_s"),
    )
