"""Result documents, tally text, and store options."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmur.functions import formats
from murmur.plans.launch import store_options_from_argv
from murmur.sinks.documents import StoreOptions, StoreOptionsError


def test_window_documents(spark):
    start = dt.datetime(2024, 1, 1, 12, 0)
    df = spark.createDataFrame([(start, start + dt.timedelta(minutes=15), 1, 2, 3)],
                               "s TIMESTAMP, e TIMESTAMP, p BIGINT, n BIGINT, g BIGINT")
    row = df.select(
        formats.window_document(F.col("s"), F.col("e"), F.col("p"), F.col("n"), F.col("g")).alias("doc"),
        formats.counters_document(F.col("p"), F.col("n"), F.col("g")).alias("legacy"),
    ).first()
    assert row["doc"] == ('{"window_start":"2024-01-01T12:00:00.000Z","window_end":"2024-01-01T12:15:00.000Z",'
                          '"positive":1,"neutral":2,"negative":3}')
    assert row["legacy"] == '{"positive":1,"neutral":2,"negative":3}'


def test_format_tally(spark):
    df = spark.createDataFrame([("5", 2, 1, 0), (None, 0, 0, 0)], "id STRING, p BIGINT, n BIGINT, g BIGINT")
    got = [r[0] for r in df.select(formats.format_tally(F.col("id"), F.col("p"), F.col("n"), F.col("g"))).collect()]
    assert got == ["5:\nPositive: 2\nNeutral: 1\nNegative: 0\n", "null:\nPositive: 0\nNeutral: 0\nNegative: 0\n"]


# Credentials below are made up for the test.
@pytest.mark.parametrize(
    "argv, problem",
    [
        (["--mongo-db", "a", "--mongo-collection", "b", "--mongo-host", "h"], None),
        (["--mongo-db", "a", "--mongoCollection", "b", "--mongoConnStr", "mongodb://h"], None),
        (["--mongo-collection", "b", "--mongo-host", "h"], "no_database"),
        (["--mongo-db", "a", "--mongo-host", "h"], "no_collection"),
        (["--mongo-db", "a", "--mongo-collection", "b"], "no_address"),
        (["--mongo-db", "a", "--mongo-collection", "b", "--mongo-host", "h", "--mongo-user", "u"], "no_password"),
        (["--mongo-db", "a", "--mongo-collection", "b", "--mongo-host", "h", "--mongo-port", "70000"], "bad_port"),
        (["--mongo-db", "a", "--mongo-collection", "b", "--mongo-host", "h", "--mongo-port"], None),
        (["--mongo-db", "--mongo-collection", "b", "--mongo-host", "h"], "no_database"),
        (["--mongo-db", "a", "--mongo-db", "--mongo-collection", "b", "--mongo-host", "h"], "no_database"),
    ],
)
def test_store_options(argv, problem):
    assert store_options_from_argv(argv).problem() == problem


def test_options_never_show_secrets():
    options = StoreOptions(database="d", collection="c", host="h", user="u", password="s3cret-made-up")
    assert "s3cret" not in repr(options) and "s3cret" not in str(options)
    with pytest.raises(StoreOptionsError) as err:
        StoreOptions(collection="c", host="h", user="u", password="s3cret-made-up").validate()
    assert "s3cret" not in str(err.value)


def test_batch_writer_is_idempotent_per_batch(spark, tmp_path):
    from murmur.sinks.documents import batch_document_writer

    start = dt.datetime(2024, 1, 1, 12, 0)
    batch = spark.createDataFrame(
        [(start, start + dt.timedelta(minutes=15), 1, 2, 3)],
        "window_start TIMESTAMP, window_end TIMESTAMP, positive BIGINT, neutral BIGINT, negative BIGINT",
    )
    options = StoreOptions(database="db", collection="windows", uri=f"file:{tmp_path}")
    write = batch_document_writer(options)
    write(batch, 7)
    write(batch, 7)
    docs = spark.read.json(str(tmp_path / "db" / "windows")).collect()
    assert len(docs) == 1 and docs[0]["window_start"] == "2024-01-01T12:00:00.000Z"


def test_document_key_names_the_window(spark):
    from murmur.sinks.documents import document_key

    start = dt.datetime(2024, 1, 1, 12, 0)
    df = spark.createDataFrame([(start, start + dt.timedelta(minutes=15))], "s TIMESTAMP, e TIMESTAMP")
    assert df.select(document_key(F.col("s"), F.col("e"))).first()[0] == "2024-01-01T12:00:00.000Z/2024-01-01T12:15:00.000Z"


# Login made up for the test.
@pytest.mark.parametrize(
    "given, uri",
    [
        ({"host": "db1"}, "mongodb://db1/"),
        ({"host": "db1", "port": "27018", "user": "me", "password": "a:b@c"}, "mongodb://me:a%3Ab%40c@db1:27018/"),
        ({"uri": "mongodb://other/", "host": "db1"}, "mongodb://other/"),
    ],
)
def test_connector_gets_address_and_login(given, uri):
    from murmur.sinks.documents import batch_document_writer, connector_options

    options = StoreOptions(database="d", collection="c", **given)
    assert connector_options(options)["connection.uri"] == uri
    with pytest.raises(StoreOptionsError, match="no connector"):
        batch_document_writer(options)
