"""Groups spelling variants: frequent words and the rare words that differ from them by one character.

Words are compared by asymmetric chunks. One word gives two disjoint chunks, its halves. The other one, of the same length or
one shorter, gives the runs of characters that can lie there, shifted by one at most. One edit touches one half only, so near words
always share the other; an equi-join finds them, and the edit distance confirms them.

A half that very many words share, such as a common beginning, is split further: the rest of each word is
halved again and joined by both parts, until few words are left per chunk. Nothing is lost, since the edit spares half of any rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word is the form of a near word if it occurs at least so many times as often.
FORM_FACTOR = 5
#: Chunks that more words share are split further. A word's last character can't be split, so this exceeds the number of letters.
CHUNK_WORDS = 200
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def runs_of_letters(text: Column) -> Column:
    """All maximal runs of Latin letters, with only A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(LETTERS), F.lit(0))


def word_counts(words: DataFrame) -> DataFrame:
    """word and n of the long and frequent ones among ``words`` (word)."""
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def halve(entries: DataFrame) -> DataFrame:
    """Fix the first or the second half of what is open of each word; ``size`` is the length of the word that gives the chunks.

    Partners then share ``chunk``: ``head`` characters at the start and ``tail`` at the end.
    """
    half = F.expr("(size - head - tail) div 2")
    first = F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"))
    second = F.struct(F.col("head").alias("head"), (F.col("size") - F.col("head") - half).alias("tail"))
    halved = entries.select("word", "gives_chunks", "size", F.explode(F.array(first, second)).alias("ends"))
    halved = halved.select("word", "gives_chunks", "size", "ends.head", "ends.tail")
    return halved.withColumn("chunk", F.expr("concat(left(word, head), ' ', right(word, tail))"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, other), in both orders, that differ by exactly one inserted, deleted or replaced character."""
    length = F.length("word")
    chunks = words.select("word", F.lit(True).alias("gives_chunks"), length.alias("size"))
    grams = words.select("word", F.lit(False).alias("gives_chunks"), F.explode(F.array(length, length + 1)).alias("size"))
    entries = halve(chunks.union(grams).withColumn("head", F.lit(0)).withColumn("tail", F.lit(0)))
    place, found = ["size", "head", "tail", "chunk"], []
    while True:
        entries = materialize(entries, "chunks")
        counts = entries.groupBy(place).agg(F.count("*").alias("n"), F.min("word").alias("low"), F.max("word").alias("high")).where("low < high")
        is_open = (F.col("n") > CHUNK_WORDS) & (F.col("size") - F.col("head") - F.col("tail") > 1)
        entries = entries.join(counts.select(*place, is_open.alias("is_open")), place)
        small = entries.where("not is_open")
        other = small.where("not gives_chunks").select(*place, F.col("word").alias("other"))
        once = "length(word) > length(other) or word < other"  # words of one length meet in both roles
        pairs = small.where("gives_chunks").join(other, place).where(once).where("levenshtein(word, other, 1) = 1")
        found.append(materialize(pairs.select("word", "other"), "near-words"))
        entries = entries.where("is_open")
        if entries.isEmpty():
            break
        entries = halve(entries)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("p")).select("p.*").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: the last word that the forms of ``forms`` (word, form) lead to.

    Every step doubles the distance looked ahead. Forms are ever more frequent, so chains are short.
    """
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(ahead, "root").select("word", F.col("next").alias("root"), (F.col("root") != F.col("next")).alias("moved")), "forms")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """The frequent words among ``words`` (word), each row one occurrence, with the words that they are variants of.

    Returns word, n (its occurrences), n_near (words one character away), form (the most frequent of these, if it occurs at least
    ``FORM_FACTOR`` times as often; ties go to the first by code points), form_n, and root, the word that forms lead to in the end. Null words don't count.
    """
    counts = materialize(word_counts(words), "words")
    ranked = F.struct(-F.col("n"), F.col("other").alias("form"))
    near = near_words(counts).join(counts.select(F.col("word").alias("other"), "n"), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(ranked).alias("best"), F.max("n").alias("best_n"))
    is_form = F.col("best_n") >= FORM_FACTOR * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, F.col("best_n")).alias("form_n"),
    )
    forms = materialize(forms, "variants")
    return forms.join(follow_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
