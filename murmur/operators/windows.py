"""Sliding-window aggregation by panes.

A sliding window of ``size`` moving by ``slide`` is the union of ``size / slide``
consecutive panes of length ``slide``. Rows are first aggregated per pane -- a partial
aggregate on the map side, so a hot account or a burst in one minute collapses to one
row per task before the shuffle -- and only the small pane table is expanded into the
windows that contain it and merged again. Each measure merges with itself only
(counts add to counts, positives to positives), so the result is the same as putting
every row in its windows directly, whatever the order or grouping of merges.

Windows are ``[start, start + size)`` with starts at whole multiples of ``slide`` since
the epoch; a window exists only when at least one pane of it has rows, and nothing is
filled in for empty windows.

Long windows with a small step, such as 30 days moving by a minute, would copy each pane into thousands of windows. Their sums come from running
totals instead: a window is the total up to its end less the total up to its start.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.timeparts import duration_micros, floor_to, shift

WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "1 minute"

# Windows of more panes than this are summed by running totals.
LONG_WINDOW_PANES = 240
# Panes in a block of running totals.
BLOCK_PANES = 1440

# How a pane measure merges into a window: the aggregate applied to the pane values.
MERGES = {
    "sum": lambda c: F.sum(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "hll": lambda c: F.hll_union_agg(c, True),
}


def panes_per_window(size: str | int, slide: str | int) -> int:
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us <= 0 or slide_us <= 0 or size_us % slide_us:
        raise ValueError("window size must be a positive whole multiple of the slide")
    return size_us // slide_us


def pane_aggregate(
    rows: DataFrame,
    time_col: str | Column,
    slide: str | int,
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
    pane_col: str = "pane_start",
) -> DataFrame:
    """One row per (keys, pane) with the given aggregate measures."""
    ts = F.col(time_col) if isinstance(time_col, str) else time_col
    aggs = [expr.alias(name) for name, expr in measures.items()]
    return rows.where(ts.isNotNull()).groupBy(*keys, floor_to(ts, slide).alias(pane_col)).agg(*aggs)


def roll_panes(
    panes: DataFrame,
    size: str | int,
    slide: str | int,
    merges: Mapping[str, str],
    keys: Sequence[str] = (),
    pane_col: str = "pane_start",
) -> DataFrame:
    """Merge pane rows into the sliding windows that contain them.

    ``merges`` maps each measure to ``sum``, ``min``, ``max`` or ``hll``. Output:
    ``*keys, window_start, window_end, *measures``.
    """
    count = panes_per_window(size, slide)
    slide_us = duration_micros(slide)
    size_us = duration_micros(size)
    back = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("_back")
    expanded = panes.select(*keys, pane_col, *merges.keys(), back)
    expanded = expanded.withColumn("window_start", shift(F.col(pane_col), -F.col("_back").cast("bigint") * F.lit(slide_us).cast("bigint")))
    merged = expanded.groupBy(*keys, "window_start").agg(
        *[MERGES[how](F.col(name)).alias(name) for name, how in merges.items()]
    )
    return merged.select(
        *keys, "window_start", shift(F.col("window_start"), size_us).alias("window_end"), *merges.keys()
    )


def roll_long_sums(
    panes: DataFrame, size: str | int, slide: str | int, sums: Sequence[str], keys: Sequence[str] = (), pane_col: str = "pane_start"
) -> DataFrame:
    """The same rows as :func:`roll_panes` for whole-number sums, with two look-ups per window whatever its length.

    Time is cut into blocks of panes. Totals run within each block, and over the blocks' own totals, so no task holds all panes. Every
    slide between a key's first and last pane takes part, whether it has rows or not.
    """
    count, slide_us = panes_per_window(size, slide), duration_micros(slide)
    names = {c: f"_{i}" for i, c in enumerate(keys)}
    present = [F.struct(F.col(c)).alias(names[c]) for c in keys]  # a struct is never null, so null keys join too
    own, measures = list(names.values()), [*sums, "_rows"]
    place = F.floor(F.unix_micros(pane_col) / F.lit(slide_us))
    numbered = panes.select(*present, place.alias("_at"), *sums, F.lit(1).alias("_rows"))
    block = F.floor(F.col("_at") / BLOCK_PANES)
    totals = numbered.groupBy(*own, block.alias("_block")).agg(*[F.sum(c).alias(c) for c in measures])
    ends = numbered.groupBy(*own).agg((F.min("_at") - count).alias("_first"), (F.max("_at") + count).alias("_last"))
    ends = ends.where("_first is not null")
    blocks = ends.select(*own, F.explode(F.sequence(F.floor(F.col("_first") / BLOCK_PANES), F.floor(F.col("_last") / BLOCK_PANES))).alias("_block"))
    earlier = Window.partitionBy(*own).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.join(totals, [*own, "_block"], "left").select(*own, "_block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in measures])
    grid = blocks.withColumn("_at", F.explode(F.sequence(F.col("_block") * BLOCK_PANES, F.col("_block") * BLOCK_PANES + BLOCK_PANES - 1)))
    inside = Window.partitionBy(*own, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    running = [(F.col(f"{c}_before") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(c) for c in measures]
    running = grid.join(numbered, [*own, "_at"], "left").select(*own, "_at", *running)
    until = running.select(*own, (F.col("_at") - count).alias("_at"), *[F.col(c).alias(f"{c}_end") for c in measures])
    windows = running.join(until, [*own, "_at"]).where("_rows_end > _rows")
    start = F.timestamp_micros(F.col("_at") * slide_us)
    return windows.select(
        *[F.col(names[c])[c].alias(c) for c in keys],
        start.alias("window_start"),
        shift(start, duration_micros(size)).alias("window_end"),
        *[(F.col(f"{c}_end") - F.col(c)).alias(c) for c in sums],
    )


def sliding_counts(
    rows: DataFrame,
    time_col: str = "arrival_ts",
    size: str | int = WINDOW_SIZE,
    slide: str | int = WINDOW_SLIDE,
    keys: Sequence[str] = (),
    count_name: str = "post_count",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Row count (and column sums) per sliding window, optionally per key."""
    measures = {count_name: F.count(F.lit(1))}
    measures.update({c: F.sum(c) for c in sums})
    panes = pane_aggregate(rows, time_col, slide, measures, keys)
    if panes_per_window(size, slide) > LONG_WINDOW_PANES:
        out = roll_long_sums(panes, size, slide, list(measures), keys)
    else:
        out = roll_panes(panes, size, slide, {name: "sum" for name in measures}, keys)
    return out.select(
        *keys, "window_start", "window_end", *[F.col(n).cast("bigint").alias(n) for n in measures]
    )


def pane_totals(
    rows: DataFrame,
    time_col: str = "arrival_ts",
    slide: str | int = WINDOW_SLIDE,
    count_name: str = "posts",
    sums: Sequence[str] = (),
    keys: Sequence[str] = (),
    start_name: str = "minute_start",
) -> DataFrame:
    """Tumbling (non-overlapping) totals: row count and sums per pane."""
    measures = {count_name: F.count(F.lit(1))}
    measures.update({c: F.sum(c) for c in sums})
    panes = pane_aggregate(rows, time_col, slide, measures, keys, pane_col=start_name)
    return panes.select(*keys, start_name, *[F.col(n).cast("bigint").alias(n) for n in measures])
