"""Sentence ends learned from the text: words that nearly always carry a full stop are abbreviations, not ends.

Every word is judged by how often it stands before a full stop. Its counts are compared under two assumptions: that it is an abbreviation, which
nearly always has one, and that it has one as often as words in general. Frequent words are decided by that alone. They also show how
common abbreviations are among words of each length, and with this a rare word is judged: one that ended its only sentence is no abbreviation if words
of its length hardly ever are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as T

#: How often an abbreviation has its full stop.
ABBREVIATION_RATE = 0.99
#: Least doubled log-likelihood ratio that decides by itself: chance alone exceeds it for about one word in a thousand.
LEAST_RATIO = 10.8

#: Before any word of a length is known, one in twenty counts as an abbreviation, with the force of so many words.
SMOOTHING = 0.1


def word_type(word: Column) -> Column:
    """A word without the punctuation after it, in lower case."""
    return F.lower(F.regexp_replace(word, r"[.!?,;:]+\z", ""))


def has_full_stop(word: Column) -> Column:
    """Whether exactly one full stop ends the word."""
    return word.rlike(r"[^.!?]\.\z")


def log_likelihood(stops: Column, total: Column, rate: Column) -> Column:
    return stops * F.log(rate) + (total - stops) * F.log(1 - rate)


def learn_abbreviations(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The abbreviations of ``texts``, one row per ``abbreviation``, in lower case and without the last full stop."""
    words = texts.select(F.explode(F.split(T.normalize_space(F.col(text_col)), " ")).alias("word"))
    typed = words.select(word_type(F.col("word")).alias("abbreviation"), has_full_stop(F.col("word")).alias("stop")).where("abbreviation <> ''")
    counts = typed.groupBy("abbreviation").agg(F.count("*").alias("n"), F.count_if("stop").alias("stops"))
    everything = counts.agg(F.sum("n").alias("all_n"), F.sum("stops").alias("all_stops"))
    usual = ((F.col("all_stops") + 1) / (F.col("all_n") + 2)).alias("usual")
    judged = counts.join(everything.select(usual))  # one row, so no pairs are formed
    n, stops = F.col("n"), F.col("stops")
    ratio = 2 * (log_likelihood(stops, n, F.lit(ABBREVIATION_RATE)) - log_likelihood(stops, n, F.col("usual")))
    judged = judged.withColumn("ratio", ratio).withColumn("length", F.length("abbreviation"))
    sure, ruled_out = F.count_if(F.col("ratio") >= LEAST_RATIO), F.count_if(stops * 2 < n)
    lengths = judged.groupBy("length").agg(((sure + SMOOTHING) / (ruled_out + SMOOTHING * 20)).alias("odds"))
    return judged.join(lengths, "length").where((stops * 2 > n) & (F.col("ratio") + 2 * F.log("odds") > 0)).select("abbreviation")


def sentences_with_abbreviations(posts: DataFrame, abbreviations: DataFrame, key: str = "msg_seq", text_col: str = "text") -> DataFrame:
    """``key``, pos and sentence: texts cut as :func:`murmur.functions.text.split_sentences` does, but not after an abbreviation."""
    parts = posts.select(key, F.posexplode(T.split_sentences(F.col(text_col))).alias("part", "sentence"))
    last = F.element_at(F.split("sentence", " "), -1)
    parts = parts.withColumn("abbreviation", F.when(has_full_stop(last), word_type(last)))
    marked = parts.join(abbreviations.withColumn("goes_on", F.lit(True)), "abbreviation", "left")
    gathered = marked.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("part", "sentence", F.coalesce("goes_on", F.lit(False)).alias("goes_on")))).alias("parts"))
    joined = F.expr(
        "aggregate(parts, struct(cast(array() as array<string>) as done, cast(null as string) as open), (s, p) -> "
        "struct(if(p.goes_on, s.done, concat(s.done, array(concat_ws(' ', s.open, p.sentence)))) as done, "
        "if(p.goes_on, concat_ws(' ', s.open, p.sentence), cast(null as string)) as open), "
        "s -> if(s.open is null, s.done, concat(s.done, array(s.open))))"
    )
    return gathered.select(key, F.posexplode(joined).alias("pos", "sentence"))
