"""Score mean word polarity using a general-purpose lexicon, with intensifiers and negation.

The rules follow De Smedt and Daelemans (JMLR 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.functions import text
from tickerchorus.functions.arrays import array_sum
from tickerchorus.functions.numeric import finite, round_half_even
from tickerchorus.operators.sentiment.model import TokenizedComment


@dataclass(frozen=True)
class PolarityModel:
    """Adds ``polarity_hits`` and ``polarity_score``."""

    name: ClassVar[str] = "polarity"
    score_column: ClassVar[str] = "polarity_score"

    negation_factor: float = -0.5

    def entries(self, lexicon: DataFrame) -> DataFrame:
        """Average each word's polarity and intensity across its senses."""
        return (
            lexicon.filter(text.is_full_match(F.col("word"), text.WORD_PATTERN))
            .groupBy("word")
            .agg(
                F.avg(finite(F.col("polarity"))).alias("polarity"),
                F.avg(finite(F.col("intensity"))).alias("intensity"),
                F.bool_or("negator").alias("negates_polarity"),
            )
        )

    def tally(self, comment: TokenizedComment) -> Column:
        """Return the adjusted polarity of each hit. Negation applies across one intensifier, as in "not very good"."""

        def score_word(word: Column, index: Column) -> Column:
            def lag_entry(offset: int) -> Column:
                candidate = F.get(comment.words, index - offset)
                return F.when(
                    candidate["position"] == word["position"] - offset,
                    candidate["entry"],
                )

            previous = lag_entry(1)
            intensity = lag_entry(1)["intensity"]
            is_negated = previous["negates_polarity"] | (
                intensity.isNotNull() & lag_entry(2)["negates_polarity"]
            )
            negation = F.when(is_negated, self.negation_factor).otherwise(1.0)
            return (
                word["entry"]["polarity"] * F.coalesce(intensity, F.lit(1.0)) * negation
            )

        return F.array_compact(F.transform(comment.words, score_word))

    def results(self, comment: TokenizedComment, tally: Column) -> dict[str, Column]:
        """Return the hit count and the mean polarity, clamped to [-1, 1]."""
        hit_count = F.array_size(tally).cast("long")
        mean = F.coalesce(F.try_divide(array_sum(tally), hit_count), F.lit(0.0))
        clamped = F.greatest(F.lit(-1.0), F.least(mean, F.lit(1.0)))
        return {
            "polarity_hits": hit_count,
            self.score_column: round_half_even(clamped, 12),
        }
