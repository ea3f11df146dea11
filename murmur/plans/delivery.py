"""Delivering the rolling sentiment to the stores that launch command lines name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.plans.launch import SENTIMENT_JOB, sink_problem, store_options_from_argv
from murmur.plans.rolling import rolling_sentiment
from murmur.session import fresh_dir, ship_package
from murmur.sinks import file_store
from murmur.sinks.documents import StoreOptions, connector_options, deliver
from murmur.sinks.tables import saved
from murmur.sources import read_launch_args

REPORT = "run_id BIGINT, access STRING, host STRING, port INT, database STRING, collection STRING, documents BIGINT"


def access_of(options: StoreOptions) -> tuple[str, str | None, int | None]:
    """How a launch reaches its store, with the host and port that it names: a URI goes before a login, and that before a host alone."""
    if options.uri is not None:
        return "uri", None, None
    return "host" if options.user is None else "login", options.host, None if options.port is None else int(options.port)


def store_delivery(spark: SparkSession, data_dir: str, connector: str | None = None, **settings: str) -> DataFrame:
    """Deliver the rolling sentiment documents to the store of every valid launch, and count what each store then holds.

    Launches with invalid store options are refused before any window is computed. Windows are computed once for all launches.
    ``connector`` names the store's data source; without one the documents go to a store kept in files
    (:mod:`murmur.sinks.file_store`), which takes the same options, so launches can be tried without a database.
    """
    if connector is None:
        ship_package(spark)
        spark.dataSource.register(file_store.FileStore)
        connector, settings = file_store.FORMAT, {"root": fresh_dir(spark, "document-store"), **settings}
    launches = read_launch_args(spark, data_dir).where(F.col("job") == SENTIMENT_JOB)
    valid = launches.where(sink_problem(F.col("argv"), F.col("job")).isNull()).select("run_id", "argv").collect()
    runs = [(run.run_id, store_options_from_argv(run.argv)) for run in valid]
    if not runs:
        return spark.createDataFrame([], REPORT)
    windows = saved(rolling_sentiment(spark, data_dir), "window-documents")
    for _, options in runs:
        deliver(windows, options, connector, **settings)
    counts: dict[tuple[str, ...], int] = {}
    rows = []
    for run_id, options in runs:
        target = tuple(connector_options(options).values())
        if target not in counts:
            counts[target] = spark.read.format(connector).options(**connector_options(options), **settings).load().count()
        rows.append((run_id, *access_of(options), options.database, options.collection, counts[target]))
    return spark.createDataFrame(rows, REPORT)
