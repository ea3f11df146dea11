"""Word-list sentiment scoring.

A sentence's score is the sum of the weights of its tokens that equal a term; each
occurrence counts and other tokens add 0. Only terms that are runs of a-z can ever match
a token, so terms with a space, hyphen or apostrophe are ignored.

The word list is a small dimension table. It is folded into the plan as one ``IN`` set per weight; Catalyst turns
each into a hash set, so scoring is a JVM-side projection with no join and no shuffle, and the
per-post tally never has to regroup sentences. A plan can hold ``MAX_INLINE_TERMS`` terms; for longer lists batch jobs
can be told to score with a join (:func:`murmur.operators.sentiment.score_sentences_by_join`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most terms that are folded into a plan.
MAX_INLINE_TERMS = 50_000
MATCHABLE_TERM = r"^[a-z]+\z"

# Labels, from most negative to most positive.
VERY_NEGATIVE = "Very negative"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
POSITIVE = "Positive"
VERY_POSITIVE = "Very positive"
LABELS = (VERY_NEGATIVE, NEGATIVE, NEUTRAL, POSITIVE, VERY_POSITIVE)


class LexiconTooLarge(ValueError):
    """The word list has more terms than a plan can hold."""


def label_for_score(score: Column) -> Column:
    """At most -5 Very negative; -4..-1 Negative; 0 Neutral; 1..4 Positive; at least 5 Very positive."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score <= -5, F.lit(VERY_NEGATIVE))
        .when(score <= -1, F.lit(NEGATIVE))
        .when(score == 0, F.lit(NEUTRAL))
        .when(score <= 4, F.lit(POSITIVE))
        .otherwise(F.lit(VERY_POSITIVE))
    )


def matchable_terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("term").rlike(MATCHABLE_TERM))


class Lexicon:
    """A term -> weight mapping usable as a column expression."""

    def __init__(self, weights: Mapping[str, int]):
        self.weights = {t: int(w) for t, w in weights.items() if t is not None and w is not None}
        by_weight: dict[int, list[str]] = {}
        for term, weight in sorted(self.weights.items()):
            by_weight.setdefault(weight, []).append(term)
        self._by_weight = by_weight

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_terms: int = MAX_INLINE_TERMS) -> Lexicon:
        """Read a ``term, weight`` table after checking that it fits the inline bound."""
        rows = matchable_terms(lexicon).select("term", "weight").limit(max_terms + 1).collect()
        if len(rows) > max_terms:
            raise LexiconTooLarge(
                f"the word list has more than {max_terms} terms, too many for a plan; set spark.murmur.scoring to join for batch jobs"
            )
        weights: dict[str, int] = {}
        for row in rows:
            if row["term"] is not None and row["weight"] is not None:
                weights[row["term"]] = weights.get(row["term"], 0) + int(row["weight"])
        return cls(weights)

    def __len__(self) -> int:
        return len(self.weights)

    # The lookups are written as one SQL expression so that the whole word list reaches
    # the JVM in a single parse instead of one call per literal. Terms are plain a-z
    # runs, so they need no quoting beyond the surrounding single quotes.

    @staticmethod
    def _in_list(terms) -> str:
        return ", ".join(f"'{t}'" for t in terms)

    def weight_sql(self, token: str) -> str:
        """SQL for the weight of the token named ``token`` (0 when it is not a term)."""
        if not self.weights:
            return "0"
        branches = " ".join(
            f"WHEN {token} IN ({self._in_list(terms)}) THEN {weight}" for weight, terms in sorted(self._by_weight.items())
        )
        return f"(CASE WHEN NOT {token} IN ({self._in_list(self.weights)}) THEN 0 {branches} ELSE 0 END)"

    def score_sql(self, tokens: str) -> str:
        """SQL summing token weights over the array expression ``tokens``."""
        return f"aggregate({tokens}, 0, (acc, tok) -> acc + {self.weight_sql('tok')})"

    def matched_sql(self, tokens: str) -> str:
        """SQL counting the tokens of ``tokens`` that equal a term."""
        if not self.weights:
            return "0"
        return f"aggregate({tokens}, 0, (acc, tok) -> acc + IF(tok IN ({self._in_list(self.weights)}), 1, 0))"

    def score_tokens(self, tokens_col: str) -> Column:
        """Sum of token weights over the token-array column ``tokens_col`` (0 when empty)."""
        return F.expr(self.score_sql(f"`{tokens_col}`"))

    def matched_tokens(self, tokens_col: str) -> Column:
        """Number of tokens of the token-array column ``tokens_col`` that equal a term."""
        return F.expr(self.matched_sql(f"`{tokens_col}`"))

    def contains(self, token_col: str) -> Column:
        """True when the string column ``token_col`` equals a term."""
        if not self.weights:
            return F.lit(False)
        return F.expr(f"`{token_col}` IN ({self._in_list(self.weights)})")

    def sentence_scores_sql(self, sentences: str) -> str:
        """SQL scoring each sentence of the string-array expression ``sentences``."""
        tokens = "regexp_extract_all(lower(sent), '[a-z]+', 0)"
        return f"transform({sentences}, sent -> {self.score_sql(tokens)})"
