"""Score tone by counting positive and negative words from a finance dictionary, ignoring context."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.functions import text
from tickerchorus.operators.sentiment.model import TokenizedComment


def get_tone_words(dictionary: DataFrame) -> DataFrame:
    """Return one row per upper-cased word flagged ``is_positive``, ``is_negative`` or both."""
    is_positive = F.col("positive") > 0
    is_negative = F.col("negative") > 0
    return (
        dictionary.filter(F.col("word").isNotNull() & (is_positive | is_negative))
        .groupBy(F.upper("word").alias("word"))
        .agg(
            (F.count_if(is_positive) > 0).alias("is_positive"),
            (F.count_if(is_negative) > 0).alias("is_negative"),
        )
    )


def expand_inflections(words: DataFrame) -> DataFrame:
    """Pair each word with every ``token`` that equals it or could stem to it, and that token's ``stem``."""
    inflections = F.array(
        *(F.concat("word", F.lit(suffix)) for suffix in ("", *text.SUFFIXES))
    )
    return words.withColumn("token", F.explode(inflections)).withColumn(
        "stem", text.strip_suffix(F.col("token"))
    )


def net_tone(positive: Column, negative: Column) -> Column:
    """Return ``(positive - negative) / (positive + negative)``, or 0 if there are no hits."""
    return F.coalesce(
        F.try_divide(positive - negative, positive + negative), F.lit(0.0)
    )


@dataclass(frozen=True)
class DictionaryModel:
    """Adds ``positive``, ``negative``, ``dictionary_hits`` and ``normalized_sentiment_score``.

    Tokens are stemmed but the dictionary is not, so LOSSES matches the entry LOSS while LOSS itself
    stems to LOS and does not match. With ``stem=False`` tokens are matched without stemming.
    """

    name: ClassVar[str] = "dictionary"
    score_column: ClassVar[str] = "normalized_sentiment_score"

    stem: bool = True

    def entries(self, lexicon: DataFrame) -> DataFrame:
        """Precompute every matching token to avoid stemming the corpus."""
        token = F.col("token")
        matches_word = F.col("stem" if self.stem else "token") == F.col("word")
        return (
            expand_inflections(get_tone_words(lexicon))
            .filter(matches_word & text.is_full_match(token, text.LETTER_RUN_PATTERN))
            .select(F.lower(token).alias("word"), "is_positive", "is_negative")
        )

    def tally(self, comment: TokenizedComment) -> Column:
        """Count positive and negative hits, including repeats. This model splits tokens on apostrophes."""

        def count_hits(flag: str) -> Column:
            return F.array_size(
                F.filter(comment.words_and_parts, lambda match: match["entry"][flag])
            ).cast("long")

        return F.array(count_hits("is_positive"), count_hits("is_negative"))

    def results(self, comment: TokenizedComment, tally: Column) -> dict[str, Column]:
        """Return the hit counts and the net tone score."""
        positive, negative = tally[0], tally[1]
        return {
            "positive": positive,
            "negative": negative,
            "dictionary_hits": positive + negative,
            self.score_column: net_tone(positive, negative),
        }
