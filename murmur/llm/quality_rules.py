"""Quality rules: fixed limits on counts, and a classifier trained on labelled documents.

The classifier is a logistic regression on hashed words, word pairs and runs of four bytes of
the whole text. It is trained on a bounded sample of labelled rows, calibrated on rows that it wasn't
trained on, and scores all documents in Arrow batches against a fixed probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import map_arrow
from murmur.llm.words import find_words, hash_windows, hash_words, mix, rows_of, text_slices

#: Labelled documents used for training and calibration, the first ones by a hash of doc_id.
TRAINING_BYTES = 1 << 17
TRAINING_ROWS = 3000
FEATURE_BITS = 18
GRAM_BYTES = 4
SCALE = 50.0
#: A document is rejected if it is good with less than this probability.
LEAST_GOOD = 0.5
LEAST_WORDS = 50
REPEAT_WORDS = 3
SYMBOLS = b"#*$%&|<>"


def repeated_spans(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have an equal one in the same row, and which have an equal one before them."""
    order = np.lexsort((hashes, rows))
    same = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again, later = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def text_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The counts that the fixed rules use, per row, and the words' hashes and bounds."""
    n = len(offsets) - 1
    starts, ends, bounds = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    rows = rows_of(bounds)

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets]).astype(np.int64)

    table = np.zeros((3, 256), np.int32)
    table[0, 33:128] = table[0, 0xC0:] = table[0, :9] = table[0, 14:32] = 1  # first bytes of characters that aren't white space
    table[1, list(SYMBOLS)] = 1
    breaks = np.flatnonzero(data == 10)
    # Lines start at rows and after line feeds; a line feed that ends a row opens an empty line, which doesn't count.
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_ends[:0]
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    _, later = repeated_spans(line_rows, hash_words(data, line_starts, line_ends))

    windows = hash_windows(words, REPEAT_WORDS)
    inside = np.flatnonzero(rows[: len(windows)] == rows[REPEAT_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    again, _ = repeated_spans(rows[inside], windows[inside])
    covered = np.zeros(len(words), bool)
    for k in range(REPEAT_WORDS):
        covered[inside[again] + k] = True
    counts = {
        "n_words": np.diff(bounds).astype(np.int64),
        "word_chars": per_row(table[0][data]),
        "n_symbols": per_row(table[1][data]),
        "n_dup_lines": np.bincount(line_rows[later], minlength=n).astype(np.int64),
        "n_repeat_words": np.bincount(rows[covered], minlength=n).astype(np.int64),
    }
    return counts, words, bounds


def hashed_features(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature numbers, and where those of each row start and end: words, word pairs and byte runs.

    Pairs and runs that reach into the next row lie between one row's end and the next one's start.
    """

    def inside(edges: np.ndarray, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.minimum(edges[:-1], count)
        return starts, np.maximum(starts, edges[1:] - (width - 1))

    shift = np.uint64(64 - FEATURE_BITS)
    yield (words >> shift).astype(np.int32), *inside(bounds, 1, len(words))
    pairs = hash_windows(words, 2)
    yield (pairs >> shift).astype(np.int32), *inside(bounds, 2, len(pairs))
    count = max(0, len(data) - GRAM_BYTES + 1)
    grams = data[:count].astype(np.uint32)
    for k in range(1, GRAM_BYTES):
        grams |= data[k : k + count].astype(np.uint32) << np.uint32(8 * k)
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    yield grams.astype(np.int32), *inside(offsets, GRAM_BYTES, count)


@dataclass
class QualityModel:
    """Weights of hashed features, and the calibration of their sum to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, data: np.ndarray, offsets: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total, n = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for features, first, end in hashed_features(data, offsets, words, bounds):
            sums = np.concatenate(([0.0], np.cumsum(self.weights[features], dtype=np.float64)))
            total += sums[end] - sums[first]
            n += end - first
        return SCALE * total / np.maximum(n, 1)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit_logistic(values: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (value, label), by Newton's method with a weak prior."""
    design, theta = np.stack((values, np.ones(len(values))), 1), np.zeros(2)
    # Labels are drawn in a little, so that a perfect separation has a finite slope.
    up, down = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (up + 1) / (up + 2), 1 / (down + 2))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        theta = theta - np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * theta)
    return float(theta[0]), float(theta[1])


def fit_quality_model(texts: pa.Array, labels: np.ndarray, rounds: int = 60) -> QualityModel | None:
    """Train on three quarters of the rows and calibrate on the others; None if a part lacks good or bad rows."""
    held = np.arange(len(labels)) % 4 == 3
    if any(len(np.unique(labels[part])) < 2 for part in (held, ~held)):
        return None
    numbers, counts, sizes = [], [], []
    for first, end, data, offsets in text_slices(texts):
        starts, ends, bounds = find_words(data, offsets)
        parts = list(hashed_features(data, offsets, hash_words(data, starts, ends), bounds))
        for r in range(end - first):
            found, n = np.unique(np.concatenate([f[a[r] : b[r]] for f, a, b in parts]), return_counts=True)
            found, n = (found, n) if len(found) else (np.zeros(1, np.int32), np.zeros(1))
            numbers.append(found)
            counts.append((SCALE * n / max(1, n.sum())).astype(np.float32))
            sizes.append(len(found))
    flat, share = np.concatenate(numbers), np.concatenate(counts)
    opens = np.cumsum(sizes) - sizes
    # Both classes weigh the same, so a rare one is learnt as well.
    weight = np.where(held, 0, np.where(labels > 0, 0.5 / max(1, (labels[~held] > 0).sum()), 0.5 / max(1, (labels[~held] == 0).sum())))
    weights, mean, square, bias = (np.zeros(1 << FEATURE_BITS) for _ in range(3)), None, None, 0.0
    weights, mean, square = weights
    for k in range(1, rounds + 1):
        margins = np.add.reduceat(weights[flat] * share, opens) + bias
        error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels) * weight
        gradient = np.bincount(flat, np.repeat(error, sizes) * share, minlength=len(weights)) + 1e-5 * weights
        bias -= error.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights = weights - 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
    margins = np.add.reduceat(weights[flat] * share, opens)
    return QualityModel(weights.astype(np.float32), *fit_logistic(margins[held], labels[held]))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit the classifier on up to ``rows`` labelled documents (labels: doc_id, quality 0 or 1).

    Labels without a value are left out; of several for one document the lowest counts, and of several texts the least. Texts of more than
    ``TRAINING_BYTES`` aren't trained on, so the sample that the driver receives is bounded in bytes too.
    """
    clean = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = clean.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    short = docs.select("doc_id", "text").where(F.octet_length(F.coalesce("text", F.lit(""))) <= TRAINING_BYTES)
    labelled = short.join(F.broadcast(sample), "doc_id")
    texts = labelled.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality")).toArrow()
    if not texts.num_rows:
        return None
    order = np.argsort(mix(texts["doc_id"].to_numpy().astype(np.uint64)), kind="stable")
    texts = texts.take(pa.array(order))
    return fit_quality_model(texts["text"].combine_chunks(), (texts["quality"].to_numpy() > 0).astype(np.int64))


def judge(text: pa.Array, model: QualityModel | None, least_good: float) -> pa.RecordBatch:
    """All counts and verdicts for a text column; null reads as the empty text."""
    parts = []
    for first, end, data, offsets in text_slices(text):
        counts, words, bounds = text_counts(data, offsets)
        n = counts["n_words"]
        failed = (n < LEAST_WORDS) | (100 * counts["n_repeat_words"] > 50 * n)
        good = model.probabilities(model.margins(data, offsets, words, bounds)) if model else np.ones(end - first)
        parts.append(pa.RecordBatch.from_pydict({**counts, "base_failed": failed, "kept": ~failed & (good >= least_good), "p_good": good}))
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if parts else None


def score_quality(docs: DataFrame, model: QualityModel | None, least_good: float = LEAST_GOOD) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text) over its whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (the
    fixed rules reject it), kept and p_good, the classifier's probability. Without a model only the fixed rules decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = judge(batch["text"], shared.value, least_good)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns], ["doc_id", *found.schema.names])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), score, f"doc_id long, {counts}, base_failed boolean, kept boolean, p_good double")


def keep_quality(docs: DataFrame, model: QualityModel | None, least_good: float = LEAST_GOOD) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all of their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(judge(batch["text"], shared.value, least_good)["kept"])

    return map_arrow(docs, keep, docs.schema)
