"""Launch-argument checks in Spark agree with a plain Python reading of the same rules."""

from __future__ import annotations


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.plans.launch import sink_problem, store_options_from_argv, validate_sink_args

FLAGS = ["--mongo-db", "--mongo-collection", "--mongoCollection", "--mongoConnstr", "--mongoConnStr", "--mongo-host",
         "--mongo-port", "--mongo-username", "--mongo-user", "--mongo-pass", "--parallelism"]
VALUES = ["x", "27017", "0", "65536", "12a", "--", "y"]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FLAGS + VALUES), max_size=12), min_size=1, max_size=25))
def test_spark_matches_python_rules(spark, argvs):
    rows = [(i, "rolling_sentiment", argv) for i, argv in enumerate(argvs)]
    df = spark.createDataFrame(rows, "run_id BIGINT, job STRING, argv ARRAY<STRING>")
    got = {r["run_id"]: r["p"] for r in df.select("run_id", sink_problem(F.col("argv"), F.col("job")).alias("p")).collect()}
    want = {i: store_options_from_argv(argv).problem() for i, argv in enumerate(argvs)}
    assert got == want


def test_count_job_always_valid(spark, sf_small):
    out = validate_sink_args(spark, sf_small).collect()
    assert out and all(r["valid"] and r["problem"] is None for r in out if r["job"] == "rolling_post_counts")
    assert all(r["valid"] == (r["problem"] is None) for r in out)
