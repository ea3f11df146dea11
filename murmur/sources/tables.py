"""Table readers.

The feed is landed as Parquet (``msg_seq, msg_key, arrival_ts, value``): one row per
delivered message with its arrival time. Raw JSON lines can be read too
(:func:`text_messages`); they get the file's modification time as arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from murmur.functions.decode import account_key

FEED_SCHEMA = "msg_seq BIGINT, msg_key STRING, arrival_ts TIMESTAMP, value STRING"
LEXICON_SCHEMA = "term STRING, weight INT"
LABELED_SCHEMA = "sentence_id BIGINT, text STRING, label STRING, annotator STRING, labeled_at TIMESTAMP"
STORED_SCHEMA = (
    "doc_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, post_count BIGINT, "
    "positive BIGINT, neutral BIGINT, negative BIGINT, written_at TIMESTAMP"
)
LAUNCH_SCHEMA = "run_id BIGINT, job STRING, argv ARRAY<STRING>, submitted_at TIMESTAMP"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed: ``msg_seq, msg_key, arrival_ts, value``."""
    return read_table(spark, data_dir, "feed_messages").select("msg_seq", "msg_key", "arrival_ts", "value")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment word list: ``term, weight``."""
    return read_table(spark, data_dir, "lexicon_terms").select("term", "weight")


def read_labeled_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_sentences")


def read_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_windows")


def read_launch_args(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "launch_args")


def stream_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files as a stream. Files are taken oldest first, so land them in arrival order."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def raw_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Each line of text files as ``value``. Only a line feed ends a line; a carriage return belongs to it, and an empty line is an empty value."""
    return reader.option("lineSep", "\n").text(path)


def text_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON lines (one message per line) as ``msg_seq, msg_key, arrival_ts, value``.

    Arrival time is the file's modification time. ``msg_seq`` numbers all lines by file and place, so every
    run over the same files gives the same numbers. Standing jobs land raw lines with :mod:`murmur.streaming.raw`.
    """
    at = F.monotonically_increasing_id().alias("at")
    file = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_block_start", "file_modification_time")]
    lines = raw_lines(spark.read, path).select("value", at, *file)
    block = ["file_path", "file_block_start"]
    blocks = lines.groupBy(block).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(*block)) - F.col("n")
    placed = lines.join(blocks.select(*block, (before - F.col("first")).alias("shift")), block)
    return placed.select(
        (F.col("at") + F.col("shift")).alias("msg_seq"), account_key(F.col("value")).alias("msg_key"), F.col("file_modification_time").alias("arrival_ts"), "value"
    )


def stamp_arrival(messages: DataFrame, column: str = "arrival_ts") -> DataFrame:
    """Give messages without an arrival time the time they are processed.

    ``current_timestamp()`` is one value per query or micro-batch, so replays of stamped
    data are not reproducible; prefer a supplied arrival column wherever one exists.
    """
    if column in messages.columns:
        return messages
    return messages.withColumn(column, F.current_timestamp())
