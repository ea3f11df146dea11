"""Delivering window documents to stores. Addresses and logins are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmur.plans.delivery import store_delivery
from murmur.plans.rolling import rolling_sentiment
from murmur.session import ship_package
from murmur.sinks.documents import DeliveryError, StoreOptions, StoreOptionsError, connector_options, deliver
from murmur.sinks.file_store import FORMAT, FileStore

SECRET = "made-up-secret"
WINDOWS = "window_start TIMESTAMP, window_end TIMESTAMP, positive BIGINT"


@pytest.fixture(scope="module")
def store(spark):
    ship_package(spark)
    spark.dataSource.register(FileStore)


def windows(spark, *positives):
    noon = dt.datetime(2024, 1, 1, 12)
    return spark.createDataFrame([(noon + dt.timedelta(minutes=k), noon + dt.timedelta(minutes=k + 15), n) for k, n in enumerate(positives)], WINDOWS)


def documents(spark, options, root):
    rows = spark.read.format(FORMAT).options(**connector_options(options), root=root).load().collect()
    assert len({r["_id"] for r in rows}) == len(rows)
    return sorted(json.loads(r.document)["positive"] for r in rows)


def test_repeated_deliveries_replace_documents(spark, store, tmp_path):
    options = StoreOptions(database="d", collection="c", host="db", user="me", password=SECRET)
    other = StoreOptions(database="d", collection="c2", host="db")
    deliver(windows(spark, 1, 2, 3), options, FORMAT, root=str(tmp_path))
    deliver(windows(spark, 1, 20), options, FORMAT, root=str(tmp_path))
    deliver(windows(spark, 7), other, FORMAT, root=str(tmp_path))
    assert documents(spark, options, str(tmp_path)) == [1, 3, 20]
    assert documents(spark, other, str(tmp_path)) == [7]
    assert not any(SECRET in path.name or SECRET in path.read_text(errors="replace") for path in tmp_path.rglob("*") if path.is_file())


def test_failed_delivery_changes_nothing_and_hides_the_login(spark, store, tmp_path):
    options = StoreOptions(database="d", collection="c", uri=f"mongodb://me:{SECRET}@db/")
    deliver(windows(spark, 1, 2), options, FORMAT, root=str(tmp_path))
    broken = windows(spark, 5, 6, 7).withColumn("positive", F.when(F.col("positive") < 7, F.col("positive")).otherwise(F.raise_error(F.lit(f"no login {SECRET}"))))
    with pytest.raises(DeliveryError) as failure:
        deliver(broken, StoreOptions(database="d", collection="c", host="db", user="me", password=SECRET), FORMAT, root=str(tmp_path))
    assert SECRET not in str(failure.value) and failure.value.__context__ is None
    assert documents(spark, options, str(tmp_path)) == [1, 2]
    with pytest.raises(StoreOptionsError):
        deliver(broken, StoreOptions(database="d", host="db"), FORMAT, root=str(tmp_path))


def test_only_the_successful_attempt_of_a_task_counts(tmp_path):
    source = FileStore({"connection.uri": "mongodb://db/", "database": "d", "collection": "c", "root": str(tmp_path)})
    writer = source.writer(StructType.fromDDL("_id STRING, n BIGINT"), False)
    writer.write(iter([Row("a", 1), Row("b", 1)]))  # this attempt's executor is lost before it reports
    repeated = writer.write(iter([Row("a", 2), Row("b", 2)]))
    writer.abort([writer.write(iter([Row("a", 3)])), None])
    writer.commit([repeated, None])
    reader = source.reader(StructType.fromDDL("_id STRING, document STRING"))
    assert sorted(json.loads(d)["n"] for part in reader.partitions() for _, d in reader.read(part)) == [2, 2]


def test_every_valid_launch_is_delivered(spark, store, sf_small):
    rows = store_delivery(spark, sf_small).collect()
    wanted = rolling_sentiment(spark, sf_small).count()
    assert rows and all(r.documents == wanted for r in rows)
    assert {r.access for r in rows} <= {"uri", "login", "host"}
    assert all((r.host is None) == (r.access == "uri") for r in rows)
