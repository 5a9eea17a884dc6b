"""Valence scoring with a social-media lexicon, adjusted for emphasis, negation and contrast.

The rules and their default coefficients follow VADER (Hutto and Gilbert, ICWSM 2014).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerchorus.functions import text
from tickerchorus.functions.arrays import array_sum, evaluate_once
from tickerchorus.functions.numeric import (
    SUM_DECIMALS,
    finite,
    is_finite,
    round_half_even,
)
from tickerchorus.operators.sentiment.model import TokenizedComment


@dataclass(frozen=True)
class ValenceModel:
    """Rule-based model that adds ``valence_hits`` and ``compound``. ``shares`` adds ``pos``, ``neu`` and ``neg``."""

    name: ClassVar[str] = "valence"
    score_column: ClassVar[str] = "compound"

    capitals_boost: float = 0.733
    # Number of preceding tokens that can boost or negate a word.
    reach: int = 3
    negation_factor: float = -0.74
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation_boost: float = 0.292
    max_exclamations: int = 4
    # Normalization constant: larger values make the score approach -1 or 1 more slowly.
    saturation: float = 15.0
    shares: bool = False

    def entries(self, lexicon: DataFrame) -> DataFrame:
        """Return the lexicon entries that match the token pattern, treating zero valence as null."""
        valence = F.col("valence")
        return lexicon.filter(
            text.is_full_match(F.col("word"), text.WORD_PATTERN)
        ).select(
            "word",
            F.when(is_finite(valence) & (valence != 0), valence).alias("valence"),
            finite(F.col("boost")).alias("boost"),
            F.col("negator").alias("negates_valence"),
            "contrast",
        )

    def tally(self, comment: TokenizedComment) -> Column:
        """Return an array with the adjusted valence of each lexicon match."""
        words = comment.words

        def score_word(word: Column, index: Column, context: Column) -> Column:
            valence = word["entry"]["valence"]
            token = word["token"]
            position = word["position"]
            preceding = [
                F.get(words, index - offset) for offset in range(1, self.reach + 1)
            ]
            nearby_entries = [
                F.when(prev["position"] >= position - self.reach, prev["entry"])
                for prev in preceding
            ]
            has_caps_emphasis = context["mixed_case"] & (token == F.upper(token))
            boosts = [
                F.coalesce(entry["boost"], F.lit(0.0)) for entry in nearby_entries
            ]
            emphasis = reduce(
                add,
                boosts,
                F.when(has_caps_emphasis, self.capitals_boost).otherwise(0.0),
            )
            negated = reduce(
                or_, (entry["negates_valence"] for entry in nearby_entries)
            )
            adjusted = (valence + F.signum(valence) * emphasis) * F.when(
                negated, self.negation_factor
            ).otherwise(1.0)
            contrast_factor = (
                F.when(context["turn"] > position, self.before_contrast)
                .when(context["turn"] < position, self.after_contrast)
                .otherwise(1.0)
            )
            # Most matches have no nearby modifier or all-caps emphasis and can skip those adjustments.
            needs_adjustment = valence.isNotNull() & (
                nearby_entries[0].isNotNull() | has_caps_emphasis
            )
            return (
                F.when(needs_adjustment, adjusted).otherwise(valence) * contrast_factor
            )

        comment_context = F.struct(
            comment.body.rlike("[a-z]").alias("mixed_case"),
            F.get(F.filter(words, lambda word: word["entry"]["contrast"]), 0)[
                "position"
            ].alias("turn"),
        )
        return F.array_compact(
            evaluate_once(
                comment_context,
                lambda ctx: F.transform(
                    words, lambda word, i: score_word(word, i, ctx)
                ),
            )
        )

    def results(self, comment: TokenizedComment, valences: Column) -> dict[str, Column]:
        """Sum the valences, apply the exclamation boost and normalize the total to (-1, 1)."""
        exclamation_count = F.octet_length(comment.body) - F.octet_length(
            F.replace(comment.body, F.lit("!"))
        )
        emphasis = (
            F.least(exclamation_count, F.lit(self.max_exclamations))
            * self.exclamation_boost
        )
        valence_sum = round_half_even(array_sum(valences), SUM_DECIMALS)
        total = valence_sum + F.signum(valence_sum) * emphasis
        results = {
            "valence_hits": F.array_size(valences).cast("long"),
            self.score_column: round_half_even(
                total / F.sqrt(F.pow(total, 2) + self.saturation), 4
            ),
        }
        return results | (
            _sentiment_proportions(text.words(comment.body), valences)
            if self.shares
            else {}
        )


def _sentiment_proportions(tokens: Column, valences: Column) -> dict[str, Column]:
    """Compute a comment's positive, neutral and negative proportions, weighting each match by 1 + abs(valence)."""
    positive = F.filter(valences, lambda x: x > 0)
    negative = F.filter(valences, lambda x: x < 0)
    weights = {
        "pos": F.size(positive) + array_sum(positive),
        "neu": F.size(tokens) - F.size(positive) - F.size(negative),
        "neg": F.size(negative) - array_sum(negative),
    }
    total = reduce(add, weights.values())
    return {
        name: F.coalesce(F.try_divide(weight, total), F.lit(0.0))
        for name, weight in weights.items()
    }
