"""Each job with a reference statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from murmur.plans import catalog
from murmur.plans.sql import jobs, statement
from tests.oracle import assert_same_rows, duck

# These run as streams only.
STREAMS = {"revised_window_counts"}


@pytest.mark.parametrize("job", [job for job in jobs() if job not in STREAMS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, folder):
    data_dir = f"{data_root}/{folder}"
    df = catalog.JOBS[job](spark, data_dir)
    assert_same_rows(df, duck(data_dir), statement(job))


WORD_LIST_JOBS = [
    "sentence_scores",
    "post_tallies",
    "post_tallies_folded",
    "rolling_sentiment",
    "lexicon_coverage",
    "lexicon_label_agreement",
    "model_sentiment",
    "model_rolling_sentiment",
]
