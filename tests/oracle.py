"""Comparing a Spark job with its reference DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("feed_messages", "lexicon_terms", "labeled_sentences", "stored_windows", "launch_args")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> int:
    """Spark rows equal the statement's rows as multisets (columns in the DataFrame's order)."""
    cols = ", ".join(spark_df.columns)
    expected = normalized(con.execute(f"SELECT {cols} FROM ({sql})").fetchall())
    actual = normalized(spark_df.collect())
    if actual != expected:
        only_a = [r for r in actual if r not in set(expected)][:5]
        only_e = [r for r in expected if r not in set(actual)][:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected\nonly in job: {only_a}\nonly expected: {only_e}"
        )
    return len(actual)
