"""The sentiment model interface and its input type."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class TokenizedComment:
    """A comment's ``body`` and the tokens that match at least one lexicon.

    Both arrays hold ``position``, ``token`` and ``entry``. ``words`` keeps "isn't" as one token, and
    adjacent words have consecutive positions. ``words_and_parts`` also includes "isn" and "t".
    """

    body: Column
    words: Column
    words_and_parts: Column


class SentimentModel(Protocol):
    """Interface for models that score a tokenized comment."""

    name: ClassVar[str]
    score_column: ClassVar[str]

    def entries(self, lexicon: DataFrame) -> DataFrame:
        """Transform the raw lexicon into a lower-case ``word`` key and columns unique to this model."""

    def tally(self, comment: TokenizedComment) -> Column:
        """Compute the intermediate value for :meth:`results` in a single pass over the tokens."""

    def results(self, comment: TokenizedComment, tally: Column) -> dict[str, Column]:
        """Return the output columns, including the score and ``<name>_hits``."""
