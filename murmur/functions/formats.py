"""Rendering tallies and window totals as text and JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Window bounds in documents: UTC, milliseconds always shown, e.g. 2024-01-01T12:00:00.000Z.
DOCUMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
DOCUMENT_JSON_OPTIONS = {"timestampFormat": DOCUMENT_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"}


def format_tally(key: Column, positive: Column, neutral: Column, negative: Column) -> Column:
    """A tally as four lines: ``<key>:``, ``Positive: n``, ``Neutral: n``, ``Negative: n``.

    Each line ends in a line feed; a null key is written as ``null``.
    """
    return F.format_string(
        "%s:\nPositive: %d\nNeutral: %d\nNegative: %d\n",
        F.coalesce(key, F.lit("null")),
        positive,
        neutral,
        negative,
    )


def window_document(window_start: Column, window_end: Column, positive: Column, neutral: Column, negative: Column) -> Column:
    """The stored result document: window bounds first, then the three counters."""
    return F.to_json(
        F.struct(
            window_start.alias("window_start"),
            window_end.alias("window_end"),
            positive.alias("positive"),
            neutral.alias("neutral"),
            negative.alias("negative"),
        ),
        DOCUMENT_JSON_OPTIONS,
    )


def counters_document(positive: Column, neutral: Column, negative: Column) -> Column:
    """The original document of three counters with no window bounds."""
    return F.to_json(F.struct(positive.alias("positive"), neutral.alias("neutral"), negative.alias("negative")))
