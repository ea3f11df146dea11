"""Token counts of a corpus from an exact histogram of its documents' lengths.

The histogram has one row per length that occurs, however many documents there are. Sums
over the rows of greater length answer, for every context limit, how many documents and
tokens fit, how many are cut, and which limit covers a given share of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.encoding import LibraryEncoder, tokenizer_path, worker_encoder
from murmur.llm.storage import map_arrow, materialize

SPAN = 4096


def length_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The number of documents of each length in tokens: n_tokens, n_docs. Null text has length 0.

    Tasks count their own documents first, so only distinct lengths are shuffled.
    """
    path = tokenizer_path(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(LibraryEncoder, path)
        for batch in batches:
            found = [np.diff(bounds) for _, _, _, bounds in encoder.encode(batch["text"])]
            lengths, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(counts)], ["n_tokens", "n_docs"])

    rows = map_arrow(docs.select("text"), count, "n_tokens long, n_docs long")
    return rows.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, for the limits at which the answer changes.

    ``histogram`` has n_tokens and n_docs. Adds, with ``n_tokens`` as the limit:

    * docs_longer, tokens_longer: the documents above the limit and their tokens
    * tokens_kept: all tokens left when every document is cut at the limit
    * share_within: the share of documents that fit, which is the limit's quantile

    A limit between two rows keeps ``tokens_kept + (limit - n_tokens) * docs_longer`` of the row
    below it. The sums run within spans of lengths and over the spans' totals, so no task orders all lengths.
    """
    span = F.floor(F.col("n_tokens") / SPAN)
    rows = histogram.withColumn("tokens", F.col("n_tokens") * F.col("n_docs")).withColumn("span", span)
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    spans = spans.select(
        "span",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
    )
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.agg(F.sum("n_docs").alias("all_docs"), F.sum("tokens").alias("all_tokens"))
    return (
        rows.join(F.broadcast(spans), "span")
        .withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above"))
        .withColumn("tokens_longer", F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above"))
        .join(F.broadcast(totals))
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_kept"),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within"),
        )
    )


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The length histogram of ``docs`` (text) with the totals for every context limit."""
    return context_limits(materialize(length_counts(docs, tokenizer), "length-counts"))
