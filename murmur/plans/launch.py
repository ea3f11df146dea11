"""Checking launch command lines for the store options the sentiment job needs.

A flag's value is the token after it unless that token is absent or starts with ``--``
(then the flag counts as missing); when a flag repeats, its last occurrence decides.
Aliases name the same option. The check reads the argument arrays with array functions
only, and its output never carries an option value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.sinks import documents as D
from murmur.sources import read_launch_args

SENTIMENT_JOB = "rolling_sentiment"

# Store flags and their aliases, as typed on the command line.
DATABASE_FLAGS = ("--mongo-db",)
COLLECTION_FLAGS = ("--mongo-collection", "--mongoCollection")
URI_FLAGS = ("--mongoConnstr", "--mongoConnStr")
HOST_FLAGS = ("--mongo-host",)
PORT_FLAGS = ("--mongo-port",)
USER_FLAGS = ("--mongo-username", "--mongo-user")
PASSWORD_FLAGS = ("--mongo-pass",)


def flag_value(argv: Column, flags: tuple[str, ...]) -> Column:
    """The value of the last occurrence of any of ``flags`` in ``argv``, or null when missing."""
    positions = F.sequence(F.lit(1), F.greatest(F.size(argv), F.lit(1)))
    last = F.aggregate(
        positions,
        F.lit(0),
        lambda acc, i: F.when(F.try_element_at(argv, i).isin(*flags), i).otherwise(acc),
    )
    following = F.when((last > 0) & (last < F.size(argv)), F.try_element_at(argv, last + 1))
    return F.when(following.isNotNull() & ~following.startswith("--"), following)


def sink_problem(argv: Column, job: Column) -> Column:
    """The first store-option problem of a launch, or null when it may start."""
    database = flag_value(argv, DATABASE_FLAGS)
    collection = flag_value(argv, COLLECTION_FLAGS)
    uri = flag_value(argv, URI_FLAGS)
    host = flag_value(argv, HOST_FLAGS)
    port = flag_value(argv, PORT_FLAGS)
    user = flag_value(argv, USER_FLAGS)
    password = flag_value(argv, PASSWORD_FLAGS)
    port_ok = port.rlike(r"^[0-9]+\z") & port.try_cast("int").between(1, 65535)
    problem = (
        F.when(database.isNull(), F.lit(D.NO_DATABASE))
        .when(collection.isNull(), F.lit(D.NO_COLLECTION))
        .when(uri.isNull() & host.isNull(), F.lit(D.NO_ADDRESS))
        .when(user.isNotNull() & password.isNull(), F.lit(D.NO_PASSWORD))
        .when(port.isNotNull() & ~F.coalesce(port_ok, F.lit(False)), F.lit(D.BAD_PORT))
    )
    return F.when(job == F.lit(SENTIMENT_JOB), problem)


def validate_sink_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launch with whether the sentiment job's store options allow it to start."""
    launches = read_launch_args(spark, data_dir)
    checked = launches.select("run_id", "job", sink_problem(F.col("argv"), F.col("job")).alias("problem"))
    return checked.select("run_id", "job", F.col("problem").isNull().alias("valid"), "problem")


def store_options_from_argv(argv: list[str]) -> D.StoreOptions:
    """Store options from one command line, by the same rules (used at launch)."""

    def value(flags: tuple[str, ...]) -> str | None:
        found = None
        for i, token in enumerate(argv):
            if token in flags:
                nxt = argv[i + 1] if i + 1 < len(argv) else None
                found = nxt if nxt is not None and not nxt.startswith("--") else None
        return found

    return D.StoreOptions(
        database=value(DATABASE_FLAGS),
        collection=value(COLLECTION_FLAGS),
        uri=value(URI_FLAGS),
        host=value(HOST_FLAGS),
        port=value(PORT_FLAGS),
        user=value(USER_FLAGS),
        password=value(PASSWORD_FLAGS),
    )
